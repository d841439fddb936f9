import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpora import odd_rows, table
from ledgerlake.llm.language import UNKNOWN, LanguageModel, id_bucket, train, with_language

SYLLABLES = {"aa": ["tion", "the", "ing", "er"], "bb": ["ung", "sch", "keit", "ü"]}  # two invented languages


def text(lang, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(12))


def test_held_out_texts_get_their_language(spark):
    rows = [(k, text(lang, k), lang, "a") for k in range(300) for lang in [("aa", "bb")[k % 2]]]
    docs = table(spark, rows)
    held_out = id_bucket(F.col("doc_id")) == 0
    found = with_language(docs.where(held_out), train(docs.where(~held_out))).collect()
    assert len(found) > 30 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)


def test_odd_texts(spark):
    rows = odd_rows() + [(50, "123 ★ !!", "en", "a"), (51, "漢字", "en", "a"), (52, "x" * 5000, "en", "a")]
    model = train(table(spark, rows))
    found = with_language(table(spark, rows), model)
    assert found.columns == [*(c for c in table(spark, rows).columns if c != "score"), "lang_pred", "score", "surprise"]
    for row in found.collect():
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred in model.languages) == lettered and (row.lang_pred == UNKNOWN) != lettered and 0 <= row.score <= 1


def test_no_labels(spark):
    rows = [(1, "text", None, "a")]
    assert with_language(table(spark, rows), train(table(spark, rows))).first().lang_pred == UNKNOWN


def all_cuts(word, chances):
    """The probability of a word by listing every way to cut it."""
    return 1.0 if not word else sum(chances[word[:k]] * all_cuts(word[k:], chances) for k in range(1, len(word) + 1) if word[:k] in chances)


@pytest.mark.parametrize("word", [b"a", b"abab", b"abcabcabcab", b"abababababab", b"c" * 20])
def test_forward_sum_is_the_sum_over_all_segmentations(word):
    pieces = [b"a", b"b", b"c", b"ab", b"ba", b"abc", b"abcabcabc", b"cccccccccc"]
    model = LanguageModel(["x", "y"], set(pieces))
    model.chances = np.random.default_rng(5).random((len(pieces), 2)) / 8
    number = {}
    for p in pieces:
        letters = np.frombuffer(p, np.uint8)[None]
        number[p] = next(int(piece[0]) for start, end, _, piece in model._cuts(letters) if (start, end) == (0, len(p)))
    expected = [all_cuts(word, {p: model.chances[n, k] for p, n in number.items()}) for k in range(2)]
    letters = np.frombuffer(word.ljust(64, b"\0"), np.uint8)[None]
    assert np.allclose(model.forward(letters)[len(word), 0], expected, rtol=1e-9)
    assert np.allclose(model.log_chances(letters, np.array([len(word)]))[0], np.log(expected), rtol=1e-9)


def test_texts_in_other_languages_surprise(spark):
    rows = [(k, text(("aa", "bb")[k % 2], k), ("aa", "bb")[k % 2], "a") for k in range(300)]
    rng = random.Random(3)
    others = [" ".join("".join(rng.choices(["qu", "zio", "ello", "gli"], k=3)) for _ in range(12)) for _ in range(20)]
    docs = table(spark, rows)
    found = with_language(docs.unionByName(table(spark, [(1000 + k, t, None, "a") for k, t in enumerate(others)])), train(docs)).collect()
    assert max(r.surprise for r in found if r.lang) < 1.5 < min(r.surprise for r in found if not r.lang)
