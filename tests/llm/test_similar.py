import random
import re

import numpy as np
import pytest

from corpora import odd_rows, prose, table
from ledgerlake.llm import similar
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.similar import one_of_each_group, similar_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def by_brute_force(rows):
    sets = [shingles(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), ids[g] if s else r[0]) for r, s, g in zip(rows, sets, group)), key=str)


def edited(text, changes, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("part_sets", [similar.PART_SETS, 2])
def test_groups_match_brute_force(spark, monkeypatch, part_sets):
    monkeypatch.setattr(similar, "PART_SETS", part_sets)
    rows = odd_rows()
    for base in range(12):  # copies around the threshold, of short and long texts
        text = prose(100 + base, 12 * 2 ** (base % 7), 3000)
        rows += [(1000 + 20 * base + k, edited(text, k * len(text.split()) // 100, k), "en", "a") for k in range(6)]
    rows += [(9000, "Four words only here", "en", "a"), (9001, "four WORDS only here", "en", "a"), (9002, "four words only there", "en", "a")]
    found = similar_groups(table(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == by_brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    text = prose(5, 100)
    rows = [(3, text, "en", "a"), (2, text, "en", "a"), (2, text, "en", "a"), (8, prose(6, 50), "en", "a"), (9, None, "en", "a"), (10, "", "en", "a")]
    kept = one_of_each_group(table(spark, rows))
    assert kept.columns == table(spark, rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 8, 9, 10]


def test_empty_table(spark):
    assert similar_groups(table(spark, [])).count() == 0


def test_bit_counts_never_discard_a_link():
    rng = np.random.default_rng(7)
    for n in (5, 40, 700):
        shared, own = rng.integers(0, 2**63, n, np.uint64), rng.integers(0, 2**63, n // 5, np.uint64)
        a, b = np.unique(shared), np.unique(np.r_[shared, own])
        bits = similar._folded([similar.bitmap(a), similar.bitmap(b)])
        assert similar.may_link(np.int64(len(a)), bits[0], np.int64(len(b)), bits[1])
        assert np.intersect1d(similar.tile_keys(a), similar.tile_keys(b)).size


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 50)] + [(200 + k, 200 + (k + 1) % 9) for k in range(9)] + [(300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: n // 100 * 100 for edge in edges[:-1] for n in edge}
