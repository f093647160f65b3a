"""Session settings and the shared work folder used for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job relies on: UTC wall clock for NTZ parsing, adaptive
# execution (partition coalescing and skew-join splitting) and RocksDB state for streams.
# An invoice line takes some 7 bytes in a Parquet file and 200 in memory. Scan tasks are therefore
# small, so that a task can combine its lines before a shuffle without spilling them. After one, a
# task takes at most 24 MB of compressed lines, some 700,000, for the same reason; there are many
# partitions to choose from, and those of small tables are put together.
JOB_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster ``master`` stays ``None`` so the launcher decides. The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config(
        "spark.ui.showConsoleProgress", "false")
    for key, value in JOB_SQL_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options of :data:`JOB_SQL_CONF` on an existing session."""
    for key, value in JOB_SQL_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from the session's checkpoint directory.

    A cluster names it in ``spark.checkpoint.dir``. Only when nothing is set and the session
    runs in local mode (one machine, so a local folder is shared by every task) is a fresh
    private folder created and registered as the checkpoint dir; a cluster session without
    the setting is an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="ledgerlens-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def published_dir(spark: SparkSession, name: str) -> str:
    """The lasting place of a published table: the same in every session that names its shared
    folder in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return "/".join([root.rstrip("/"), "published", name])


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run of ``job``."""
    return "/".join([shared_dir(spark), "outputs", job, uuid.uuid4().hex])
