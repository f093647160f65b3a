import numpy as np
import pytest


@pytest.fixture()
def rng():
    return np.random.default_rng(1)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with null and repeated rows, null ids and a column named like an output."""
    text = "The quick brown fox jumps over the lazy dog and runs away from it all day long, " * 2
    rows = [(1, text, "en", "a", 7), (1, text, "en", "a", 7), (2, None, "en", "a", 7),
            (3, "", None, None, None), (None, text + "again", "en", None, 7), (None, None, None, None, 1),
            (4, " \n\t ", "en", "b", 7), (5, "word", "en", "b", 7), (6, "héé ßü\n\n漢字 x", "de", "b", 7),
            (7, "long " * 5000, "en", "b", 7), (8, "!!! ### 123", "en", "c", 7)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, score long").repartition(3)
