"""Small invented corpora for the tests, odd rows included."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_rows():
    """Nulls in every column, empty and blank texts, a very long one, repeated rows and ids."""
    long = prose(1, 30_000, 5000)
    return [(None, prose(2, 60), "en", "a"), (1, None, "en", "a"), (2, "", None, "a"), (3, " \n\t ", "de", None),
            (4, long, "en", "b"), (5, "one", "en", "b"), (6, prose(3, 80), "en", "a"), (6, prose(3, 80), "en", "a"),
            (6, prose(4, 80), "en", None), (7, "ünï\u00a0code ★", "de", "b"), (None, None, None, None)]


def table(spark, rows):
    """The rows with extra columns named like ones that operators add."""
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.withColumns({c: F.lit("own") for c in ("n", "size", "key", "shard", "score", "bits", "rank", "component_id", "_row", "features")})
