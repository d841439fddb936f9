"""Documents that contain benchmark items, found by greedy string tiling.

A document and an item are compared where they share a seed of `SEED` words. From the seeds, the
longest common run of words is marked in both, then the longest among what is unmarked, and so
on. An item is leaked if the marked runs cover most of it, in whatever order they appear. Words
are compared in lower case and without ASCII punctuation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.wordhash import window_hashes, word_blocks

SEED = 5
COVERAGE = 0.7
BENCHMARK_BYTES = 32 << 20  # of item text that a task holds at once

_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LEAK = "item_id long, coverage double, tiles int, item_words int"


def _free_runs(free: np.ndarray, length: int) -> np.ndarray:
    """The starts of all runs of `length` free words."""
    marked = np.concatenate(([0], np.cumsum(~free)))
    return np.flatnonzero(marked[length:] == marked[:-length])


def tiled(text: np.ndarray, free: np.ndarray, item: np.ndarray, width: int) -> tuple[int, int]:
    """Words of the item that tiles of `width` or more words cover, and the number of tiles.

    Texts are word hashes; of `text`, only `free` words are matched. Each pass finds the greatest
    length that any unmarked run shares with the item, by hashing all runs of a length, and marks
    the runs of that length from left to right. Memory follows the lengths of both texts, not the
    number of places where they agree.
    """
    free, open_places = free.copy(), np.ones(len(item), bool)
    tiles, longest = 0, min(len(text), len(item))

    def shared(length: int) -> tuple[np.ndarray, ...]:
        at, places = _free_runs(free, length), _free_runs(open_places, length)
        runs, spots = window_hashes(text, at, length), window_hashes(item, places, length)
        in_both, found = np.isin(runs, spots), np.isin(spots, runs)
        return at[in_both], runs[in_both], places[found], spots[found]

    while longest >= width:
        low, high, best = width, longest, None
        probe = high  # often all of the item is there
        while low <= high:
            matches = shared(probe)
            if len(matches[0]):
                best, longest, low = matches, probe, probe + 1
            else:
                high = probe - 1
            probe = (low + high) // 2
        if best is None:
            break
        at, runs, places, spots = best
        left = defaultdict(list)
        for run, place in zip(spots[::-1].tolist(), places[::-1].tolist()):
            left[run].append(place)
        end = 0
        for word, run in zip(at.tolist(), runs.tolist()):
            if word < end or run not in left:
                continue
            while left[run] and not open_places[left[run][-1] : left[run][-1] + longest].all():
                left[run].pop()
            if left[run]:
                place, end = left[run].pop(), word + longest
                free[word:end] = open_places[place : place + longest] = False
                tiles += 1
            else:
                del left[run]
                if not left:
                    break
        longest -= 1
    return int(np.count_nonzero(~open_places)), tiles


class _Seeds:
    """Where the runs of `width` words of some items stand, by their hash."""

    def __init__(self, width: int, hashes: np.ndarray, places: np.ndarray):
        order = np.lexsort((places, hashes))
        self.width, self.places = width, places[order]
        self.hashes, first = np.unique(hashes[order], return_index=True)
        self.first = np.append(first, len(places))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are seeds, and the number of each seed found."""
        number = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = np.flatnonzero(self.hashes[number] == hashes)
        return hit, number[hit]

    def places_of(self, numbers: np.ndarray) -> np.ndarray:
        """All places of these seeds, in order."""
        numbers = np.unique(numbers)
        counts = self.first[numbers + 1] - self.first[numbers]
        skipped = self.first[numbers] - np.cumsum(counts) + counts
        return np.sort(self.places[np.repeat(skipped, counts) + np.arange(counts.sum())])


class Items:
    """The words and seeds of some benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        blocks = list(word_blocks(pa.array(texts, pa.large_string()), _GAPS))
        self.ids, self.words = ids, np.concatenate([b.hashes() for b in blocks])
        self.sizes = np.concatenate([b.counts() for b in blocks])
        self.first = np.concatenate(([0], np.cumsum(self.sizes)))
        self.seeds = []
        for width in range(1, SEED + 1):  # an item shorter than a seed is one seed
            sized = self.sizes >= SEED if width == SEED else self.sizes == width
            room = np.repeat(np.where(sized, self.first[1:] - width, -1), self.sizes)
            places = np.flatnonzero(np.arange(len(self.words)) <= room)
            if len(places):
                self.seeds.append(_Seeds(width, window_hashes(self.words, places, width), places))

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item_id, coverage, tiles, words of the item) of each leak in a text column."""
        for block in word_blocks(texts, _GAPS):
            words, owner = block.hashes(), block.owner()
            for seeds in self.seeds:
                at = block.windows(seeds.width)
                hit, numbers = seeds.find(window_hashes(words, at, seeds.width))
                at = at[hit]
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(owner[at])) + 1) if len(at) else ():
                    text = int(owner[at[part[0]]])
                    for item, covered, tiles in self._leaked(words[block.first[text] : block.first[text + 1]], at[part] - block.first[text], seeds, numbers[part]):
                        yield block.row + text, self.ids[item], covered / int(self.sizes[item]), tiles, int(self.sizes[item])

    def _leaked(self, words: np.ndarray, at: np.ndarray, seeds: _Seeds, numbers: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, words covered, tiles) of the items in one text that has these seeds at these places."""
        places = seeds.places_of(numbers)
        items = np.searchsorted(self.first, places, "right") - 1
        starts = np.flatnonzero(np.diff(items, prepend=-1))
        reach = np.minimum(np.diff(places, append=places[-1] + seeds.width), seeds.width)
        possible = items[starts][np.add.reduceat(reach, starts) >= COVERAGE * self.sizes[items[starts]]]
        if len(possible):  # words outside all seeds match nothing; one of them is left as a gap
            edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + seeds.width, minlength=len(words) + 1)
            inside = np.cumsum(edges[:-1]) > 0
            near = np.flatnonzero(inside | np.concatenate(([False], inside[:-1])))
            for item in possible.tolist():
                covered, tiles = tiled(words[near], inside[near], self.words[self.first[item] : self.first[item + 1]], seeds.width)
                if covered >= COVERAGE * self.sizes[item]:
                    yield item, covered, tiles


def _item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in parts of a bounded size, each of which every document is compared with."""
    benchmark = benchmark.selectExpr("cast(item_id as long) item_id", "text").where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // BENCHMARK_BYTES)
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        if rows:
            yield Items([r.item_id for r in rows], [r.text for r in rows])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: doc_id, item_id, coverage (share of the item's words inside tiles), tiles and
    item_words. Null or wordless texts and items leak nothing; repeated rows are each reported.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    spark = docs.sparkSession
    found = [spark.createDataFrame([], f"doc_id long, {_LEAK}")]
    for items in _item_blocks(benchmark.withColumn("text", F.lower("text"))):
        shared = spark.sparkContext.broadcast(items)

        def leaks(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(shared.value.leaks(batch.column("text")))
                columns = [*zip(*rows)] or [()] * 5
                types = (pa.int64(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), *(pa.array(c, t) for c, t in zip(columns[1:], types))],
                    ["doc_id", "item_id", "coverage", "tiles", "item_words"])

        found.append(docs.mapInArrow(leaks, f"doc_id long, {_LEAK}"))
    return reduce(DataFrame.union, found[1:] or found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    for items in _item_blocks(benchmark.withColumn("text", F.lower("text"))):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in shared.value.leaks(pc.utf8_lower(batch.column("text")))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
