"""Quality rules for documents: text statistics, and lines that many documents of a host share.

A line is compared by its words, in lower case and with every digit as 0. The rule counts how many
documents of each host have a line, takes lines above a share of the host's documents for
boilerplate, removes them, and rejects documents of which too little is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.wordhash import BYTE_CODES, FOLDED_CODES, WordBlock, mix, range_hashes, window_hashes, word_blocks
from ledgerlake.sources.staging import staged

LINE_SHARE = 5  # percent of a host's documents that may share a line
LINE_DOCUMENTS = 5  # so many may share it in any host, however small
KEPT_SHARE = 50  # percent of a document's words that must lie in other lines
REPEAT_WIDTH = 3

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE_CODES = FOLDED_CODES.copy()
_LINE_CODES[ord("0"):ord("9") + 1] = FOLDED_CODES[ord("0")]
_OWNER = np.uint64(0x9E3779B97F4A7C15)
_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + (owner.astype(np.uint64) + np.uint64(1)) * _OWNER)


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])


def text_statistics(block: WordBlock) -> dict[str, np.ndarray]:
    """The base statistics of each text."""
    data, owner, texts = block.data, block.owner(), len(block.first) - 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[block.starts] += 1
    inside[block.ends] -= 1
    solid = np.cumsum(inside[:-1], dtype=np.int8) > 0 if len(data) else np.zeros(0, bool)
    if len(block.ends):  # neighbouring texts may touch, where the two marks cancel out
        solid[block.starts] = True
    found = {"n_words": block.counts(), "word_chars": _per_text(solid & (data & 0xC0 != 0x80), block.texts),
             "n_symbols": _per_text(_SYMBOLS[data], block.texts)}

    at = block.windows(REPEAT_WIDTH)
    words = block.hashes()
    _, inverse, counts = np.unique(_within(window_hashes(words, at, REPEAT_WIDTH), owner[at]), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for k in range(REPEAT_WIDTH):
        repeated[at[counts[inverse] > 1] + k] = True
    found["n_repeat_words"] = _per_text(repeated, block.first)

    breaks, word = text_lines(block)
    filled = np.flatnonzero(np.diff(word))
    begin, end = breaks[filled], breaks[filled + 1]
    end = end - (data[end - 1] == 10)
    line_owner = owner[word[filled]]
    exact = _within(range_hashes(BYTE_CODES[data], begin, end), line_owner)
    later = np.ones(len(exact), bool)
    later[np.unique(exact, return_index=True)[1]] = False
    return found | {"n_dup_lines": np.bincount(line_owner[later], minlength=texts)}


def text_lines(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """The byte where each line of the texts begins, and its first word; both with the end."""
    breaks = np.union1d(np.flatnonzero(block.data == 10) + 1, block.texts)
    return breaks, np.searchsorted(block.starts, breaks)


def line_hashes(block: WordBlock, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number, text and hash of each line that has words."""
    filled = np.flatnonzero(np.diff(word))
    folded = range_hashes(_LINE_CODES[block.data], block.starts, block.ends)
    return filled, block.owner()[word[filled]], range_hashes(folded, word[filled], word[filled + 1])


def without_lines(block: WordBlock, common: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, dict[int, str]]:
    """The words in common lines of each text, and what is left of the texts that have such lines.

    `common` holds hashes of lines, each to be removed from the text that `owner` names.
    """
    breaks, word = text_lines(block)
    line, line_owner, hashes = line_hashes(block, word)
    hit = np.isin(_within(hashes, line_owner), _within(common, owner))
    gone = np.zeros(len(breaks), bool)
    gone[line[hit]] = True
    words = np.bincount(line_owner[hit], np.diff(word)[line[hit]], len(block.texts) - 1).astype(np.int64)
    left = {}
    for k in np.unique(line_owner[hit]):
        start, end = block.texts[k], block.texts[k + 1]
        flags = gone[np.searchsorted(breaks, start):np.searchsorted(breaks, end)]
        lines = block.data[start:end].tobytes().split(b"\n")  # an empty one follows a final newline
        left[int(k)] = b"\n".join(x for x, lost in zip_longest(lines, flags, fillvalue=False) if not lost).decode()
    return words, left


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            _, owner, hashes = line_hashes(block, text_lines(block)[1])
            _, sample = np.unique(_within(hashes, owner), return_index=True)  # a line's repeats in a text count as one
            sample.sort()
            rows = batch.slice(block.row, len(block.first) - 1)
            edges = pa.array(np.searchsorted(owner[sample], np.arange(len(rows) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row_key"), rows.column("host_key"), pa.ListArray.from_arrays(edges, pa.array(hashes[sample].view(np.int64)))],
                ["row_key", "host_key", "line_hash"])


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            rows = batch.slice(block.row, len(block.first) - 1)
            common = rows.column("common")
            hashes = common.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            sizes = pc.fill_null(pc.list_value_length(common), 0).to_numpy(zero_copy_only=False)
            words, left = without_lines(block, hashes, np.repeat(np.arange(len(rows)), sizes))
            changed = np.zeros(len(rows), bool)
            changed[list(left)] = True
            text = rows.column("text")
            found = text_statistics(block)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pc.replace_with_mask(text, pa.array(changed), pa.array(left.values(), text.type)),
                 *(pa.array(found[c].astype(np.int64)) for c in _BASE), pa.array(words)],
                ["doc_id", "kept_text", *_BASE, "line_words"])


def line_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: doc_id, kept_text, the statistics, line_words, base_failed and kept.

    kept_text is the text without the lines that more than LINE_SHARE percent of the host's
    documents have, and more than LINE_DOCUMENTS of them; line_words is the number of words in
    these lines. The statistics are those of the text as given. base_failed holds for texts under
    50 words or with over half of their words in repeated 3-word runs. A null host is a host of its
    own; null texts stay null and fail.
    """
    host_name = F.coalesce(F.col(host).cast("string"), F.lit("\0"))
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(host_name).alias("host_key"),
                       F.xxhash64("doc_id", "text", host_name).alias("row_key"))
    read = staged(docs.select("row_key", "host_key", "text").mapInArrow(_hashed, "row_key long, host_key long, line_hash array<long>"), "document-lines")
    hosts = read.groupBy("host_key").agg(F.count("*").alias("documents"))
    lines = read.select("row_key", "host_key", F.explode("line_hash").alias("line_hash"))
    common = (lines.groupBy("host_key", "line_hash").count().where(F.col("count") > LINE_DOCUMENTS).join(hosts, "host_key")
              .where(100 * F.col("count") > LINE_SHARE * F.col("documents")).select("host_key", "line_hash"))
    lost = lines.join(common, ["host_key", "line_hash"]).groupBy("row_key").agg(F.collect_set("line_hash").alias("common"))
    numbers = ", ".join(f"{c} long" for c in (*_BASE, "line_words"))
    judged = docs.join(lost, "row_key", "left").select("doc_id", "text", "common").mapInArrow(_judged, f"doc_id long, kept_text string, {numbers}")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("line_words")
    return judged.select("*", failed.alias("base_failed"), (~failed & (left * 100 >= F.col("n_words") * KEPT_SHARE)).alias("kept"))
