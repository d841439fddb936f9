"""The tree of shared beginnings of conversations.

Each distinct sequence of first turns is a node, from the textless root down to whole
conversations. Conversations with equal turns are merged first; the distinct ones are sorted, cut
into ranges of bounded size, and compared with their neighbour: the number of turns they share is
the LCP. The conversations below a node stand side by side, as far as no LCP falls below the
node's depth. A sparse table of range minima lets every candidate search both ends of its run by
itself, and running sums over the sorted conversations then give the figures of the whole subtree.
Nodes that reach over the edge of a range get their figures from each range and are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.sources.staging import staged

RANGE_CONVERSATIONS = 100_000  # distinct conversations that one task holds
DIGEST = 32  # characters that stand for a turn
NOTHING = hashlib.sha256().hexdigest()

_RUNS = "path string, conv_id long, n long, ids string, sizes array<long>"
_CLASSES = "path string, conv_id long, n long, ends string, sizes array<long>"
_NODES = ("node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


class RangeMinimum:
    """Minima of any range of an array from two overlapping power-of-two ranges."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The outermost positions around `at` that values of at least `depth` connect.

        Value i connects positions i - 1 and i.
        """
        left, right = at.copy(), at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            step, minima = 1 << k, self.levels[k]
            begin = left - step + 1
            left = np.where((begin > 0) & (minima[np.maximum(begin, 0)] >= depth), left - step, left)
            fits = right + step < len(self.levels[0])
            right = np.where(fits & (minima[np.where(fits, right + 1, 0)] >= depth), right + step, right)
        return left, right


def shared_turns(one: str, other: str) -> int:
    """How many first turns two paths share."""
    longest = min(len(one), len(other))
    at = 0
    while at < longest and one[at:at + DIGEST] == other[at:at + DIGEST]:
        at += DIGEST
    return at // DIGEST


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours with equal paths as one row, with their ids as text."""
    for batch in batches:
        if not len(batch):
            continue
        paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()
        edges = [0, *(k for k in range(1, len(paths)) if paths[k] != paths[k - 1]), len(paths)]
        first = pa.array(edges[:-1])
        yield pa.RecordBatch.from_arrays([
            batch.column("path").take(first), batch.column("conv_id").take(first), pa.array(np.diff(edges)),
            pa.array([",".join(map(str, ids[a:b])) for a, b in pairwise(edges)]), batch.column("sizes").take(first)],
            ["path", "conv_id", "n", "ids", "sizes"])


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path; its ids run through the digest, so a class of any size fits."""
    def batch_of(rows: list[list]) -> pa.RecordBatch:
        columns = list(zip(*([*row[:3], row[3].hexdigest(), row[4]] for row in rows)))
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "conv_id", "n", "ends", "sizes"])

    rows: list[list] = []
    for batch in batches:
        for path, conv_id, n, ids, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and rows[-1][0] == path:
                rows[-1][2] += n
                rows[-1][3].update(f",{ids}".encode())
            else:
                rows.append([path, conv_id, n, hashlib.sha256(ids.encode()), sizes])
        if len(rows) > 1:
            yield batch_of(rows[:-1])
            rows = rows[-1:]
    if rows:
        yield batch_of(rows)


def _edge_names(path: str, turns: int) -> np.ndarray:
    """A name for each beginning of a path with 0 to `turns` turns; none below 0."""
    names, digest = [], hashlib.md5()
    for depth in range(turns + 1):
        names.append(digest.hexdigest())
        digest.update(path[depth * DIGEST:(depth + 1) * DIGEST].encode())
    return np.array(names, object)


def _nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range of sorted distinct paths.

    Rows with n = 0 are the neighbours outside the range. A node that they belong to as well has a
    name, and its figures cover this range only.
    """
    table = table.sort_by("path")
    paths, n = table.column("path").to_pylist(), table.column("n").to_numpy()
    before = shared_turns(paths[0], paths[1]) if n[0] == 0 else -1
    after = shared_turns(paths[-2], paths[-1]) if n[-1] == 0 else -1
    own = np.flatnonzero(n > 0)
    table, n, paths = table.take(own), n[own], [paths[k] for k in own]
    ids, ends = table.column("conv_id").to_numpy(), np.array(table.column("ends").to_pylist(), object)
    length = np.array([len(p) // DIGEST for p in paths])
    shared = np.array([-1, *(shared_turns(a, b) for a, b in pairwise(paths))])

    sizes = [np.cumsum([0, *s]) for s in table.column("sizes").to_pylist()]
    offset, sizes = np.cumsum([0, *map(len, sizes)])[:-1], np.concatenate(sizes)

    def size(at: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return sizes[offset[at] + np.maximum(turns, 0)]

    def summed(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    every, lcp, least = np.arange(len(paths)), RangeMinimum(shared), RangeMinimum(ids)
    members = summed(n)
    leaves = summed(np.r_[shared[1:], after] < length)
    repeated = summed((n - 1) * size(every, length) + size(every, np.r_[before, shared[1:]]))

    # a run of conversations and the deepest node that all of them are below
    at, deepest = np.r_[every, every[1:]], np.r_[length, shared[1:]]
    left, right = lcp.extents(at, deepest)
    _, chosen, group = np.unique(np.stack([left, deepest]), axis=1, return_index=True, return_inverse=True)
    forks = np.bincount(group.ravel()[len(every):], minlength=len(chosen))
    left, right, deepest = left[chosen], right[chosen], deepest[chosen]
    above = np.maximum(shared[left], np.r_[shared, -1][right + 1])  # the depth where the run joins a longer one
    outer_left, outer_right = lcp.extents(left, above)
    parents = least.over(outer_left, outer_right)

    # the nodes between the two depths have the same conversations
    nodes = np.repeat(np.arange(len(chosen)), deepest - above)
    depth = above[nodes] + 1 + np.arange(len(nodes)) - np.repeat(np.cumsum(deepest - above) - (deepest - above), deepest - above)
    top = depth == above[nodes] + 1
    parent = np.where(top, parents[nodes], least.over(left, right)[nodes])
    a, b = left[nodes], right[nodes]
    starts = (a > 0) | (depth > before)
    upper = size(a, depth - 1)
    first = size(a, np.where(a > 0, shared[a], before))
    saved = repeated[b + 1] - repeated[a] - first + np.where(starts, upper, first) - (members[b + 1] - members[a]) * upper
    children = ((length[a] > depth) & ((a > 0) | (depth + 1 > before))) + np.where(depth == deepest[nodes], forks[nodes], 0)

    names, up = np.full(len(nodes), None, object), np.full(len(nodes), None, object)
    for path, turns, touches, touches_up in ((paths[0], before, a == 0, np.where(top, outer_left[nodes], a) == 0),
                                             (paths[-1], after, b == len(paths) - 1, np.where(top, outer_right[nodes], b) == len(paths) - 1)):
        known = _edge_names(path, turns)
        for target, here in ((names, touches & (depth <= turns)), (up, touches_up & (depth > 0) & (depth - 1 <= turns))):
            target[here] = known[depth[here] - (target is up)] if here.any() else None
    return pa.table({
        "node": pa.array(names, pa.string()), "parent": pa.array(up, pa.string()), "conv_id": least.over(a, b), "depth": depth,
        "parent_conv_id": pa.array(parent, pa.int64(), mask=depth == 0), "n_convs": members[b + 1] - members[a],
        "n_children": children, "n_leaves": leaves[b + 1] - leaves[a], "saved_tokens": saved,
        "ends_sha256": pa.array(np.where(length[a] == depth, ends[a], None), pa.string())})


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of turns, in ranges of neighbours.

    `path` has a digest for each turn, `sizes` the bytes of its text, `ends` the SHA-256 of the ids.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("placed"), F.col("turn").cast("long").alias("turn"),
                    F.md5(F.concat_ws(":", F.octet_length(role), role, text)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
             .select(F.array_join("entries.digest", "").alias("path"), "conv_id", F.col("entries.size").alias("sizes")))
    runs = staged(whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_runs, _RUNS), "runs")
    ranges = 1 + runs.count() // RANGE_CONVERSATIONS
    classes = runs.repartitionByRange(ranges, "path").sortWithinPartitions("path", "conv_id").mapInArrow(_classes, _CLASSES)
    return staged(classes.withColumn("range", F.spark_partition_id()), "distinct-conversations")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation.

    `turns` has conv_id, turn, role and text. A conversation's turns are ordered by `turn`, null
    first, and those with equal numbers by a hash. Null roles and texts are empty; rows without a
    conv_id are left out; repeated rows are separate turns. `conversations` may name conversations
    (conv_id) without turns, which are members of the root only. No conversation gives no row.

    conv_id is a node's smallest member, depth its number of turns, parent_conv_id the smallest
    member of the node one turn shorter. n_convs counts members, n_children the nodes one turn
    longer, n_leaves the childless nodes of the subtree. saved_tokens is what storing each
    node of the subtree once saves: the UTF-8 bytes of its last text for every member but one.
    ends_sha256 is the digest of the ids, in order and joined by commas, that end at the node.
    A conversation's digests, 32 bytes a turn, have to fit one row.
    """
    classes = distinct_conversations(turns, conversations)
    order = Window.orderBy("range")  # one row for each range
    edges = classes.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    outside = edges.select("range", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("outside")).select("range", F.explode("outside").alias("path"))
    rows = classes.unionByName(outside.where("path is not null").withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
    nodes = staged(rows.groupBy("range").applyInArrow(_nodes, _NODES), "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    across = staged(nodes.where("node is not null").groupBy("node", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *sums), "edge-nodes")
    inside = nodes.where("node is null")
    known = across.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = (inside.where("parent is not null").drop("parent_conv_id").unionByName(across.where("parent is not null"))
             .join(known, "parent"))
    roots = across.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (inside.where("parent is null").unionByName(below).unionByName(roots)
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
