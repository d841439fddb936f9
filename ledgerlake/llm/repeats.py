"""Removal of passages that occur more than once in a corpus.

Every run of 35 words is looked up among all runs of the corpus. Runs travel in bundles:
consecutive runs that contain the same rarest-hashed 4-word gram form one row, keyed by that gram.
Equal runs contain the same gram, so they meet in the task of that key. Before that, each batch of
documents settles the runs that repeat inside it and sends one witness for all of them, so a
passage in a third of all documents reaches its task about once per batch.

A phrase that many documents have in different surroundings gives one gram very many rows. Its task
judges up to `GROUP_ROWS` of them at once; beyond that it passes them on run by run, and these meet
by the hash of the whole run, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.llm.wordhash import window_hashes, word_blocks
from ledgerlake.sources.staging import staged

WIDTH = 35
GRAM = 4
GROUP_ROWS = 100_000  # rows of one gram that a task holds, about 30 MB

_BUNDLES = "gram long, row_key long, start int, length int, runs binary"
_SPANS = "run long, row_key long, start int, length int"


def _least_gram(words: np.ndarray, width: int) -> np.ndarray:
    """For each word position, the smallest gram hash inside the run of `width` words from there."""
    grams = window_hashes(words, np.arange(max(0, len(words) - GRAM + 1)), GRAM)
    covered, wanted = 1, width - GRAM + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        grams = np.minimum(grams[:max(0, len(grams) - step)], grams[step:])
        covered += step
    return grams


def _repeated(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which runs occur twice or more, and one witness for all equal ones of these."""
    order = np.argsort(runs)
    ordered = runs[order]
    before, after = np.zeros((2, len(runs)), bool)
    before[1:] = ordered[1:] == ordered[:-1]
    after[:-1] = before[1:]
    repeated, witness = np.zeros((2, len(runs)), bool)
    repeated[order] = before | after
    witness[order] = after & ~before
    return repeated, witness


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for block in word_blocks(batch.column("text")):
            words, at = block.hashes(), block.windows(WIDTH)
            if len(at):
                owner = block.owner()[at]
                parts.append((window_hashes(words, at, WIDTH), _least_gram(words, WIDTH)[at],
                              (owner + block.row).astype(np.int32), (at - block.first[owner]).astype(np.int32)))
        if not parts:
            continue
        runs, grams, owner, start = map(np.concatenate, zip(*parts))
        del parts
        repeated, witness = _repeated(runs)
        keys = batch.column("row_key").to_numpy()
        for chosen, settled, known in ((np.flatnonzero(~repeated), False, False), (np.flatnonzero(witness), False, True),
                                       (np.flatnonzero(repeated), True, True)):
            if not len(chosen):
                continue
            new = (np.diff(chosen) != 1) | (np.diff(owner[chosen]) != 0)
            if not settled:
                new |= grams[chosen][1:] != grams[chosen][:-1]
            first = np.r_[0, np.flatnonzero(new) + 1]
            head, length = chosen[first], np.diff(np.r_[first, len(chosen)])
            row_key = keys[owner[head]]
            content = pa.nulls(len(head), pa.binary())
            if not settled:
                offsets = np.r_[first, len(chosen)].astype(np.int64) * 8
                content = pa.Array.from_buffers(pa.large_binary(), len(head), [None, pa.py_buffer(offsets), pa.py_buffer(runs[chosen])]).cast(pa.binary())
            # a settled span has no one to meet: its row key spreads it over the tasks
            yield pa.RecordBatch.from_arrays(
                [pa.array(row_key if settled else grams[head].view(np.int64)), pa.array(row_key),
                 pa.array(np.where(known and not settled, -1, start[head]).astype(np.int32)), pa.array(length.astype(np.int32)), content],
                ["gram", "row_key", "start", "length", "runs"])


def _judged(table: pa.Table) -> pa.RecordBatch:
    """The spans of runs that occur twice, among bundles that hold all rows of their grams."""
    gone = table.column("runs").is_null()
    settled = table.filter(gone).combine_chunks()
    table = table.filter(pc.invert(gone)).combine_chunks()
    runs = np.frombuffer(b"".join(table.column("runs").to_pylist()), np.uint64)
    length = table.column("length").to_numpy()
    start = table.column("start").to_numpy()
    witness = np.repeat(start < 0, length)
    hit = np.flatnonzero(_repeated(runs)[0] & ~witness)
    bundle = np.repeat(np.arange(len(length)), length)[hit]
    first = np.r_[0, np.flatnonzero((np.diff(hit) != 1) | (np.diff(bundle) != 0)) + 1][:len(hit)]
    head = hit[first]
    offset = head - (np.cumsum(length) - length)[bundle[first]]
    return _with_settled(settled, None, table.column("row_key").to_numpy()[bundle[first]], start[bundle[first]] + offset, np.diff(np.r_[first, len(hit)]))


def _with_settled(settled: pa.Table, run: np.ndarray | None, row_key: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    """The given spans and the settled ones; a span with a run is still to be judged."""
    runs = pa.nulls(len(row_key), pa.int64()) if run is None else pa.array(run.view(np.int64))
    found = {"row_key": pa.array(row_key, pa.int64()), "start": pa.array(start.astype(np.int32)), "length": pa.array(length.astype(np.int32))}
    both = [pa.concat_arrays([x, *settled.column(c).chunks]) for c, x in found.items()]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([runs, pa.nulls(len(settled), pa.int64())]), *both], ["run", *found])


def _single_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each run of the bundles as a row of its own, still to be judged; witnesses start at -1."""
    table = pa.Table.from_batches([batch])
    gone = table.column("runs").is_null()
    settled, table = table.filter(gone), table.filter(pc.invert(gone))
    length = table.column("length").to_numpy()
    start = np.repeat(table.column("start").to_numpy(), length)
    place = np.arange(len(start)) - np.repeat(np.cumsum(length) - length, length)
    return _with_settled(settled, np.frombuffer(b"".join(table.column("runs").to_pylist()), np.uint64),
                         np.repeat(table.column("row_key").to_numpy(), length), np.where(start < 0, -1, start + place), np.ones(len(start)))


def _spans(batches: Iterator[pa.RecordBatch], group_rows: int) -> Iterator[pa.RecordBatch]:
    """Judge bundles sorted by gram, holding back the last gram until its rows are complete.

    The rows of a gram with over `group_rows` of them are passed on as single runs.
    """
    held: list[pa.RecordBatch] = []
    large = None
    for batch in batches:
        grams = batch.column("gram").to_numpy()
        if large is not None:
            rest = int(np.searchsorted(grams, large, "right"))
            if rest:
                yield _single_runs(batch.slice(0, rest))
            batch, grams = batch.slice(rest), grams[rest:]
        if not len(grams):
            continue
        large = None
        last = int(np.searchsorted(grams, grams[-1]))
        if last:
            yield _judged(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        elif held and held[-1].column("gram")[0].as_py() != grams[0]:
            yield _judged(pa.Table.from_batches(held))
            held = []
        held.append(batch.slice(last))
        if sum(map(len, held)) > group_rows:
            large = grams[-1]
            yield from map(_single_runs, held)
            held = []
    if held:
        yield _judged(pa.Table.from_batches(held))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = (text or "").encode().split()
            left = words
            if spans:
                edges = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    edges[span["start"]] += 1
                    edges[span["start"] + span["length"] + WIDTH - 1] -= 1
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text.

    A word goes when a run of 35 words around it also starts anywhere else, in the same document
    or another; so no copy of a repeated passage is left. Runs are judged on the texts as given.
    The kept words are joined by one blank. A null or empty text has no words; a repeated row
    counts as another document and loses all text of 35 words or more. `group_rows` bounds a
    task's memory and leaves the result as it is.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = staged(docs.select("row_key", "text").mapInArrow(_bundles, _BUNDLES)
                   .repartition("gram").sortWithinPartitions("gram").mapInArrow(partial(_spans, group_rows=group_rows), _SPANS), "repeated-runs")
    same = Window.partitionBy("run").orderBy("start", "row_key")
    twice = F.lag("run").over(same).isNotNull() | F.lead("run").over(same).isNotNull()
    single = found.where("run IS NOT NULL").withColumn("twice", twice).where("twice AND start >= 0").drop("twice")
    spans = found.where("run IS NULL").union(single).groupBy("row_key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return docs.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept_text string")
