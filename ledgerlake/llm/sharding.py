"""A reproducible shuffle of all rows into shards, in which each row's place can be computed.

Rows are numbered from 0 in the order of a hash of their id. A Feistel network permutes the numbers
below the next power of four; numbers that fall outside the table are permuted again until they
fall inside (cycle walking). Place p of the shuffle is slot p / shards of shard p mod shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.llm.wordhash import mix

ROUNDS = 6
BUCKET_ROWS = 50_000


def _network(numbers: np.ndarray, half: int, keys: list[int], back: bool) -> np.ndarray:
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = numbers >> shift, numbers & mask
    for key in reversed(keys) if back else keys:
        if back:
            left, right = right ^ (mix(left + np.uint64(key)) & mask), left
        else:
            left, right = right, left ^ (mix(right + np.uint64(key)) & mask)
    return left << shift | right


def permuted(numbers: np.ndarray, rows: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """The shuffled place of row numbers below `rows`; with `back`, the row number of places."""
    half = max(1, -(-max(0, rows - 1).bit_length() // 2))
    keys = [int(x) for x in np.random.default_rng(seed).integers(0, 2**62, ROUNDS)]
    places = _network(numbers.astype(np.uint64), half, keys, back)
    while len(outside := np.flatnonzero(places >= rows)):
        places[outside] = _network(places[outside], half, keys, back)
    return places.astype(np.int64)


def numbered(docs: DataFrame, rows: int) -> DataFrame:
    """The rows with a column row_number from 0 to rows - 1.

    Rows are dealt into buckets of about BUCKET_ROWS by a hash of id and text, and numbered inside
    their bucket; the buckets' sizes give the number that each begins with. Equal rows are
    interchangeable, so the numbering is the same in every run.
    """
    text = F.xxhash64("text")
    hashed = docs.withColumns({"__tmp_text": text, "__tmp_bucket": F.pmod(F.xxhash64("doc_id", text), F.lit(1 + rows // BUCKET_ROWS))})
    begin = (hashed.groupBy("__tmp_bucket").count()
             .withColumn("__tmp_begin", F.sum("count").over(Window.orderBy("__tmp_bucket")) - F.col("count")).drop("count"))
    inside = F.row_number().over(Window.partitionBy("__tmp_bucket").orderBy("doc_id", "__tmp_text"))
    return (hashed.withColumn("__tmp_inside", inside).join(F.broadcast(begin), "__tmp_bucket")  # one row per BUCKET_ROWS
            .withColumn("row_number", F.col("__tmp_begin") + F.col("__tmp_inside") - 1).drop("__tmp_text", "__tmp_bucket", "__tmp_inside", "__tmp_begin"))


def sharded(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """All rows with their shard (0 to shards - 1) and slot (from 0, without gaps).

    Shards differ by one row at most. Needs doc_id and text; both may be null, and repeated rows
    each get a slot. Existing columns named row_number, shard or slot are replaced.
    """
    docs = docs.drop("row_number", "shard", "slot")
    rows = docs.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), rows, seed))

    return (numbered(docs, rows).withColumn("__tmp_place", place("row_number"))
            .withColumns({"shard": (F.col("__tmp_place") % shards).cast("int"), "slot": F.floor(F.col("__tmp_place") / shards)})
            .drop("row_number", "__tmp_place"))
