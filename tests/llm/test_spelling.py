import random
from collections import Counter

import pytest

from corpora import odd_rows, table
from ledgerlake.llm import spelling as module
from ledgerlake.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_brute_force(occurrences, letters, count):
    words = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= letters and n >= count}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


@pytest.mark.parametrize("list_words, letters", [(1, 5), (3, 2), (1000, 5)])
def test_against_brute_force(spark, monkeypatch, list_words, letters):
    monkeypatch.setattr(module, "LIST_WORDS", list_words)
    rng = random.Random(list_words)
    words = ["".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(400)] + ["a" * 40, "a" * 41, "a" * 39 + "b"] * 3
    occurrences = [w for w in words for _ in range(rng.choice([1, 3, 4, 9, 40]))] + [None, ""] * 5
    frame = spark.createDataFrame([(w, "own", 1) for w in occurrences], "word string, entry string, n long")
    found = [tuple(r) for r in spelling_variants(frame, letters).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_brute_force(occurrences, letters, 3)


def test_runs_of_letters(spark):
    """Only A to Z are lower-cased; digits, signs and other scripts end a run."""
    docs = table(spark, [(1, "Été ÉTÉ it's x2y naïve-Straße Жar", "fr", "a"), (2, None, None, None), *odd_rows()])
    assert [r.word for r in letter_runs(docs.where("doc_id = 1 and lang = 'fr'")).collect()] == \
        ["Été", "ÉtÉ", "it", "s", "x", "y", "naïve", "straße", "ar"]
    assert letter_runs(docs.where("text is null")).count() == 0
    assert spelling_variants(letter_runs(docs.where("false"))).count() == 0
