"""Groups of documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

The join runs in three narrowing steps, each of which keeps every pair that can still link:

1. Tiles. Sets of similar size fall into one size band. A band cuts the range of shingle hashes
   into tiles of about three shingles, and a document offers the content hash of its first
   `TILES` tiles. Linked sets of n shingles differ in at most 2n/9 of them, so many of their tiles
   are identical; documents that share only a passage agree on whole tiles rarely. Sets of up to
   `SMALL` shingles offer single shingles instead: the lowest fifth, which linked sets must share.
2. Bitmaps. Each set has a bitmap with 16 to 32 bits a shingle. Bits that differ bound the
   overlap from above, which leaves few pairs below the threshold. The bitmaps are first laid
   over themselves, so that most pairs are discarded by an eighth of the bits.
3. The sorted shingle arrays are intersected.

Sets of up to about 240 shingles cannot lose a link; a longer pair right at the threshold
agrees on none of its 64 tiles with a probability below 1e-12.

Documents with equal sets are one class throughout. Pairs are first tried between each class and
the first one it met at a tile; only classes that this leaves in different components are then
compared with each other, so a large group of copies costs one comparison a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.wordhash import WordBlock, mix, window_hashes, word_blocks
from ledgerlake.sources.staging import staged

WIDTH = 5
PERCENT = 80
TILES = 64
SMALL = 32
BAND_GROWTH = 1.5
TILE_LOAD = 3
BITS_PER_SHINGLE = 16
TASKS_PER_GROUP = 8
PART_SETS = 4096  # sets of one group that a task holds at once
_BANDS = np.unique((SMALL * BAND_GROWTH ** np.arange(40)).astype(np.int64))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(block: WordBlock) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = block.hashes(fold_case=True)
    at = block.windows(WIDTH)
    hashes = window_hashes(words, at, WIDTH)
    first = np.searchsorted(at, block.first)
    for k, count in enumerate(block.counts()):
        if count >= WIDTH:
            yield np.unique(hashes[first[k]:first[k + 1]])
        elif count:
            yield window_hashes(words, block.first[k:k + 1], int(count)) + np.uint64(count)
        else:
            yield hashes[:0]


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    """What a set offers: two sets that may link have at least one key in common."""
    n, keys = len(shingles), []
    if 0 < n <= SMALL * 100 // PERCENT:
        keys.append(mix(shingles[:n - -(-n * PERCENT // 100) + 1]))
    if n * 100 >= SMALL * PERCENT:
        own = int(np.searchsorted(_BANDS, n, "right")) - 1
        spread = mix(shingles + _ODD)
        for band in (own, own + 1):
            if band < 0 or band > own and n * 100 < _BANDS[band] * PERCENT:
                continue
            step = np.uint64((1 << 64) // max(TILES, int(_BANDS[band]) // TILE_LOAD) + 1)
            tile = shingles // step
            tile = tile[:np.searchsorted(tile, TILES)]
            if len(tile):
                starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
                content = np.add.reduceat(spread[:len(tile)], starts)
                keys.append(mix(content + (tile[starts] + np.uint64(band * TILES + 1)) * _ODD))
    return np.concatenate(keys) if keys else shingles[:0]


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit per hash value, flipped by each shingle."""
    bits = max(64, BITS_PER_SHINGLE << int(len(shingles) - 1).bit_length())
    flips = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(bool), bitorder="little").view(np.uint64)


def _folded(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of one length: halves of the longer ones are laid over each other."""
    words = min(map(len, bitmaps))
    return np.stack([np.bitwise_xor.reduce(x.reshape(-1, words), axis=0) for x in bitmaps])


def may_link(sizes_a, bitmaps_a, sizes_b, bitmaps_b) -> np.ndarray:
    """Whether the largest overlap that the differing bits allow reaches the threshold."""
    both = sizes_a + sizes_b
    overlap = (both - np.bitwise_count(bitmaps_a ^ bitmaps_b).sum(axis=-1, dtype=np.int64)) // 2
    overlap = np.minimum(overlap, np.minimum(sizes_a, sizes_b))
    return overlap * 100 >= (both - overlap) * PERCENT


_SIGNATURES = "doc_id long, text_key long, n_shingles long, set_id long, keys array<long>"
_SETS = "set_id long, n long, bits binary, shingles array<long>"


def _longs(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            sets = list(shingle_sets(block))
            rows = batch.slice(block.row, len(sets))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) for s in sets], pa.int64()), _longs([tile_keys(s) for s in sets])],
                ["doc_id", "text_key", "n_shingles", "set_id", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            sets = list(shingle_sets(block))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([bitmap(s).tobytes() for s in sets], pa.binary()), _longs(sets)],
                ["set_id", "n", "bits", "shingles"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by key."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table.column("key").to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            part = table.slice(start, end - start)
            if held and start == 0 and held[0].column("key")[0] != part.column("key")[0]:
                yield pa.concat_tables(held)
                held = []
            if start > 0 and held:
                yield pa.concat_tables(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_tables(held)


COMPARED_AT_ONCE = 256


def _pairs_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a key's sets that lie in different components and pass the bitmap bound.

    Where a key's rows come from two parts of a group, only pairs across the parts are looked at.
    """
    seen: set[tuple[int, int]] = set()
    for group in _groups(batches):
        sets, component, part, sizes = (group.column(c).to_numpy() for c in ("set_id", "component", "part", "n"))
        bits = _folded([np.frombuffer(x, np.uint64) for x in group.column("bits").to_pylist()])
        order = np.argsort(sizes, kind="stable")
        sets, component, part, sizes, bits = sets[order], component[order], part[order], sizes[order], bits[order]
        one_part = part.min() == part.max()
        coarse = bits if bits.shape[1] < 8 else np.bitwise_xor.reduce(bits.reshape(len(bits), 8, -1), axis=1)
        found = []
        for start in range(0, len(sets), COMPARED_AT_ONCE):  # a tile of the pair matrix at a time
            rows = slice(start, start + COMPARED_AT_ONCE)
            reach = int(np.searchsorted(sizes, sizes[rows][-1] * 100 // PERCENT, "right"))
            for other in range(start, reach, COMPARED_AT_ONCE):
                columns = slice(other, min(other + COMPARED_AT_ONCE, reach))
                a, b = np.nonzero((component[rows, None] != component[None, columns]) & (one_part | (part[rows, None] != part[None, columns])))
                a, b = a + start, b + other
                a, b = a[a < b], b[a < b]
                for level in (coarse, bits):
                    keep = may_link(sizes[a], level[a], sizes[b], level[b])
                    a, b = a[keep], b[keep]
                found += zip(sets[a].tolist(), sets[b].tolist())
        found = [p for p in dict.fromkeys(found) if p not in seen]
        if len(seen) > 1_000_000:  # only spares repeated pairs, which the caller drops anyway
            seen.clear()
        seen.update(found)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _pairs_that_may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
        bits = [[np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("bits_a", "bits_b")]
        keep = [bool(may_link(n, p[0], m, p[1])) for n, m, p in
                zip(*sizes, (_folded([x, y]) for x, y in zip(*bits)))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose shingle arrays really overlap enough."""
    one, other = (sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"shingles_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(one, "a").join(other, "b")
            .select("a", "b", shared.alias("shared"), (F.size("shingles_a") + F.size("shingles_b")).alias("both"))
            .where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * PERCENT).select("a", "b"))


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def similar_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles and component_id.

    `docs` has doc_id and text. component_id is the smallest doc_id that links lead to; a document
    without words keeps its own. Repeated rows and repeated ids are separate documents that
    share an id; a null id never becomes a component_id while its group has another.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key"))
    signatures = staged(docs.mapInArrow(_signatures, _SIGNATURES), "signatures")
    filled = signatures.where("n_shingles > 0")
    one_each = staged(filled.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key", "keys")).alias("sample")).select("set_id", "sample.*"), "one-each")
    # small sides of joins are tables of their own: only then can Spark split the other side's hot keys
    offers = one_each.select("set_id", F.explode("keys").alias("key"))
    met = staged(offers.groupBy("key").agg(F.min("set_id").alias("met"), F.count("*").alias("members")).where("members > 1"), "met")
    meetings = staged(offers.join(met, "key"), "meetings")

    wanted = one_each.join(meetings.select("set_id").distinct(), "set_id", "left_semi").select("doc_id", "text_key")
    texts = docs.join(wanted, docs.text_key.eqNullSafe(wanted.text_key) & docs.doc_id.eqNullSafe(wanted.doc_id), "left_semi")
    sets = staged(texts.select("text").mapInArrow(_sets, _SETS).dropDuplicates(["set_id"]), "sets")

    bits = {c: sets.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab"}
    tried = (meetings.where("met != set_id").select(F.col("met").alias("a"), F.col("set_id").alias("b")).distinct()
             .join(bits["a"], "a").join(bits["b"], "b").mapInArrow(_pairs_that_may_link, "a long, b long"))
    links = staged(_links(tried, sets), "links")
    grouped = staged(connected_components(links), "first-components")

    # where only two sets met, the pair has been tried
    placed = (meetings.where("members > 2").select("key", "set_id").join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    split = staged(placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.ceil(F.count("*") / PART_SETS).alias("parts")).where("low != high"), "split")
    # a large group is cut into parts, and every two parts meet in a cell of their own
    cells = (placed.select("key", "set_id", "component").join(split.drop("high"), "key")
             .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("cell", F.least("part", "other") * F.col("parts") + F.greatest("part", "other")))
    # two sets may meet at many keys; the keys of a group share few tasks, which report a pair once
    rest = (cells.join(sets.select("set_id", "n", "bits"), "set_id")
            .repartition("low", F.pmod("key", F.lit(TASKS_PER_GROUP)), "cell")
            .select(F.xxhash64("key", "cell").alias("key"), "set_id", "component", "part", "n", "bits")
            .sortWithinPartitions("key").mapInArrow(_pairs_across, "a long, b long").distinct())
    grouped = staged(connected_components(grouped.toDF("a", "b").union(_links(rest, sets))), "components")

    labelled = (signatures.join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    least = staged(labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least")), "least")
    return labelled.join(least, "component", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, less those similar to one with a smaller doc_id.

    Of several rows with a group's smallest doc_id, one with the smallest text hash stays; rows that
    are equal in id and text count as one. Documents without words are similar to nothing.
    """
    groups = similar_groups(docs).where("n_shingles > 0")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    gone = (groups.join(first, groups.component_id.eqNullSafe(first.component_id))
            .where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))))
            .select(F.xxhash64("doc_id", "text_key").alias("__tmp_row")).distinct())
    again = groups.groupBy("doc_id", "text_key").count().where("count > 1")
    keyed = docs.withColumn("__tmp_row", F.xxhash64(F.col("doc_id").cast("long"), text_key(F.col("text"))))
    kept = keyed.join(gone, "__tmp_row", "left_anti")
    repeated = again.select(F.xxhash64("doc_id", "text_key").alias("__tmp_row"))
    single = kept.join(repeated, "__tmp_row", "left_anti")
    return single.unionByName(kept.join(repeated, "__tmp_row", "left_semi").dropDuplicates(["__tmp_row"])).drop("__tmp_row")
