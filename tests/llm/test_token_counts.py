import os

import pytest
from corpora import odd_rows, prose, table
from ledgerlake.llm.token_counts import token_counts


def test_counts_match_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = odd_rows() + [(50, "a<|endoftext|>b <|endoftext|><|endoftext|>", "en", "a"), (51, "aaaa" * 900, "en", "a"),
                         (52, "it's WE'LL  don't\n\n  x \u3000\x85\x1c ", "en", "a"), (53, "漢字 ١٢٣ e\u0301 👩‍👩‍👧", "en", "a"), (54, prose(1, 1025), "en", "a")]
    found = sorted(map(tuple, token_counts(table(spark, rows), path).collect()), key=str)
    want = [(r[0], len((r[1] or "").encode()), n := len(library.encode(r[1] or "", add_special_tokens=False).ids), n > 1024) for r in rows]
    assert found == sorted(want, key=str)


def test_empty_table(spark):
    assert token_counts(table(spark, [])).count() == 0
