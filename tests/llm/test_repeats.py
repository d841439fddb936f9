from collections import Counter

from corpora import odd_rows, prose, table
from ledgerlake.llm.repeats import WIDTH, without_repeats


def by_brute_force(rows):
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    runs = Counter(tuple(w[k:k + WIDTH]) for _, w in texts for k in range(len(w) - WIDTH + 1))
    found = []
    for doc_id, words in texts:
        gone = {i for k in range(len(words) - WIDTH + 1) if runs[tuple(words[k:k + WIDTH])] > 1 for i in range(k, k + WIDTH)}
        found.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(found, key=str)


def test_repeated_passages_go_everywhere(spark):
    passage, short = prose(20, 50), prose(21, WIDTH - 1)
    rows = odd_rows() + [(100 + k, f"{prose(30 + k, 40)} {passage}\n{prose(60 + k, k)} {short}", "en", "a") for k in range(20)]
    rows += [(200, f"{passage} x {passage}", "en", "a"), (201, "same " * 100, "en", "a"), (202, prose(22, WIDTH), "en", "a"), (203, prose(22, WIDTH), "en", "a")]
    for batch in ("3", "10000"):  # repeats inside a batch and between batches
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        assert sorted(map(tuple, without_repeats(table(spark, rows)).collect()), key=str) == by_brute_force(rows)


def test_a_frequent_phrase_in_different_surroundings(spark):
    phrase = prose(40, 6)
    rows = odd_rows() + [(100 + k, f"{prose(100 + k // 2, 50)} {phrase} {prose(200 + k // 3, 50)}", "en", "a") for k in range(60)]
    rows += [(200 + k, f"{prose(300 + k, 40)} {phrase} {prose(400 + k, 40)}", "en", "a") for k in range(40)]
    for batch in ("1", "7", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        assert sorted(map(tuple, without_repeats(table(spark, rows), group_rows=1).collect()), key=str) == by_brute_force(rows)


def test_empty_table(spark):
    assert without_repeats(table(spark, [])).count() == 0
