import pytest

from corpora import odd_rows, prose, table
from ledgerlake.llm import mixing


def targets(sizes, weights=(5, 2, 1), passes=3):
    """Share by weight, cap, share the excess again, until no target is above its cap."""
    capped, names = {}, sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    while True:
        rest = [s for s in names if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        found = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: passes * sizes[s] for s in rest if found[s] > passes * sizes[s]}
        if not over:
            return found | capped
        capped |= over


def test_sources_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 15)
    rows = odd_rows() + [(100 + k, prose(k, 20 + k), "en", "abcdefg"[k * k % 7]) for k in range(150)] + [(999, "small source", "en", "aa")]
    docs = table(spark, rows)
    found = mixing.mixed(docs).collect()
    assert len(found) == len(rows)
    sizes = {}
    for row in found:
        assert row.size == len((row.text or "").encode().split())
        assert all(0 < c.taken <= row.size for c in row.copies) and len(row.copies) <= 3
        sizes[row.source] = sizes.get(row.source, 0) + row.size
    want = targets(sizes)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(want[source]) and {r.target for r in own} == {own[0].target} and {r.source_size for r in own} == {sizes[source]}
        assert abs(sum(c.taken for r in own for c in r.copies) - want[source]) <= 1
    again = mixing.mixed(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    finish = [r.finish for r in mixing.in_mix_order(mixing.mixed(docs)).collect()]
    assert finish == sorted(finish) and len(finish) == sum(len(r.copies) for r in found)


def test_tables_without_words(spark):
    assert mixing.mixed(table(spark, [])).count() == 0
    assert [r.copies for r in mixing.mixed(table(spark, [(1, None, "en", None), (2, "", "en", "a")])).collect()] == [[], []]
