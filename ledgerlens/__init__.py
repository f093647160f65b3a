"""ledgerlens: Spark-native analytics for retail invoice lines and transit service records.

The package is organised by what each part does:

* ``functions`` - ``Column -> Column`` helpers (parsing, text normalisation, date arithmetic).
* ``sources``   - reading and writing tables, CSV exports, spreadsheet workbooks, views.
* ``operators`` - composable ``DataFrame -> DataFrame`` steps (cleaning, audits, customer,
  cohort, product, sequence, segmentation and service-performance measures).
* ``plans``     - the batch jobs built from the operators, each taking ``(spark, data_dir)``.
* ``streaming`` - incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"
