import random

import numpy as np
import pyarrow as pa

from corpora import odd_rows, prose, table
from ledgerlake.llm import benchmark_leaks as leaks


def test_finds_whole_and_reordered_items_only(spark, monkeypatch):
    item = prose(50, 40, 100_000).split()
    other = prose(51, 40, 100_000)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, other), (3, None), (4, ""), (5, "tiny item")], "item_id long, text string")
    around = prose(52, 200, 100_000)
    rows = odd_rows() + [
        (100, f"{around} {' '.join(item)} {around}", "en", "a"),
        (101, f"{' '.join(item[25:])} {around} {' '.join(item[10:25])}, {' '.join(item[:10]).upper()}!", "en", "a"),
        (102, f"{around} {' '.join(item[:20])}", "en", "a"),  # half an item
        (103, " ".join(reversed(item)), "en", "a"), (104, "a tiny item here", "en", "a")]
    for size in (leaks.BENCHMARK_BYTES, 300):  # in one part and in several
        monkeypatch.setattr(leaks, "BENCHMARK_BYTES", size)
        found = {(r.doc_id, r.item_id): r for r in leaks.benchmark_leaks(table(spark, rows), benchmark).collect()}
        assert set(found) == {(100, 1), (101, 1), (104, 5)}
        assert found[100, 1].tiles == 1 and found[101, 1].tiles == 3 and found[101, 1].coverage == 1
        kept = leaks.without_leaks(table(spark, rows), benchmark)
        assert kept.columns == table(spark, rows).columns
        assert kept.count() == len(rows) - 3


def slowly_tiled(text, item, width):
    """Greedy string tiling as it is defined: the longest unmarked match of all, again and again."""
    text, item, tiles = list(text), list(item), 0
    marked = 0
    while True:
        best = (0, 0, 0)
        for word in range(len(text)):
            for place in range(len(item)):
                k = 0
                while word + k < len(text) and place + k < len(item) and text[word + k] == item[place + k] is not None:
                    k += 1
                best = max(best, (k, -word, -place))
        length, word, place = best[0], -best[1], -best[2]
        if length < width:
            return marked, tiles
        text[word : word + length] = item[place : place + length] = [None] * length
        marked, tiles = marked + length, tiles + 1


def test_tiles_equal_those_of_a_full_search():
    rng = random.Random(8)
    for _ in range(300):
        letters = rng.choice(["a", "ab", "abcd"])
        text, item = ("".join(rng.choices(letters, k=rng.randrange(1, 40))) for _ in range(2))
        if rng.random() < 0.5:  # a copy with its halves swapped
            text += item[len(item) // 2 :] + "x" + item[: len(item) // 2]
        hashes = [np.frombuffer(t.encode(), np.uint8).astype(np.uint64) * np.uint64(leaks.SEED * 2**40 + 1) for t in (text, item)]
        width = rng.randrange(1, 6)
        assert leaks.tiled(hashes[0], np.ones(len(text), bool), hashes[1], width) == slowly_tiled(text, item, width), (text, item, width)


def test_leaks_equal_those_of_a_full_search():
    rng = random.Random(9)
    items = [" ".join(rng.choices("abcdef"[: rng.randrange(1, 7)], k=rng.randrange(1, 25))) for _ in range(40)]
    texts = [" ".join([*rng.choices("abcdef", k=rng.randrange(30)), *rng.choice(items).split()[rng.randrange(4) :], *rng.choices("abcdef", k=rng.randrange(30))]) for _ in range(40)]
    expected = set()
    for row, text in enumerate(texts):
        for item_id, item in enumerate(items):
            words = item.split()
            covered, tiles = slowly_tiled(text.split(), words, min(leaks.SEED, len(words)))
            if covered >= leaks.COVERAGE * len(words):
                expected.add((row, item_id, covered / len(words), tiles, len(words)))
    assert expected and set(leaks.Items(list(range(40)), items).leaks(pa.array(texts))) == expected


def test_a_million_equal_words():
    found = list(leaks.Items([1, 2, 3], ["a " * 200, "a " * 199 + "b", "b " * 9]).leaks(pa.array(["a " * 1_000_000])))
    assert found == [(0, 1, 1.0, 1, 200), (0, 2, 199 / 200, 1, 200)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.benchmark_leaks(table(spark, odd_rows()), none).count() == 0
    assert leaks.without_leaks(table(spark, odd_rows()), none).count() == len(odd_rows())
