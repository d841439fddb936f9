import re
from collections import Counter

from corpora import odd_rows, prose, table
from ledgerlake.llm.line_quality import LINE_DOCUMENTS, line_quality


def base(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + i for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_python(spark):
    rows = odd_rows() + [(50, "a b c a b c\na b c\n\n a b c\na b c\r\na b c\n", "en", "a"), (51, "# <b>x</b>\n# ü\x0b★\n# ü\x0b★", "en", "a"), (52, "\n", "en", "a")]
    found = line_quality(table(spark, rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == Counter(base(r[0], r[1]) for r in rows)


def test_shared_lines_deplete_documents_of_their_host_only(spark):
    line, n = prose(1, 60, 5000), LINE_DOCUMENTS + 1
    rows = [(k, f"{line.upper()}\n{prose(100 + k, 30, 5000)}", "en", "busy") for k in range(n)]
    rows += [(1000, f"{line}\n{line}\n{prose(2, 200, 5000)}", "en", "busy"), (1001, line, "en", "quiet")]
    found = {r.doc_id: r for r in line_quality(table(spark, rows)).collect()}
    assert not any(found[k].kept for k in range(n)) and found[0].line_words == 60
    assert found[1000].kept and found[1000].line_words == 120
    assert found[1001].kept and found[1001].line_words == 0


def test_the_limit_follows_the_size_of_the_host(spark):
    line = prose(1, 60, 5000)
    rows = [(k, line if k < 10 else f"own{k}", "en", "small") for k in range(40)]
    rows += [(1000 + k, line if k < 60 else f"own{k}", "en", "large") for k in range(2000)]
    found = {r.doc_id: r for r in line_quality(table(spark, rows)).collect()}
    assert all(found[k].line_words == 60 and not found[k].kept for k in range(10))
    assert all(found[1000 + k].line_words == 0 and found[1000 + k].kept for k in range(60))


def test_common_lines_are_removed_from_the_text(spark):
    forms = ["Share  page 12\nown {}\n\nshare page 34\n", "own {}\nSHARE page 56", "own ü {0}\n\nshare page {0}\n", "share page 99"]
    rows = [(k, forms[k % 4].format("x" * k), "en", "a") for k in range(28)] + [(100, None, "en", "a"), (101, "share page 10", "en", "b")]
    found = {r.doc_id: r.kept_text for r in line_quality(table(spark, rows)).collect()}
    left = ["own {}\n\n", "own {}", "own ü {0}\n\nshare page {0}\n", ""]
    assert found == {k: left[k % 4].format("x" * k) for k in range(28)} | {100: None, 101: "share page 10"}


def test_empty_table(spark):
    assert line_quality(table(spark, [])).count() == 0
