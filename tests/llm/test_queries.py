"""The columns that the corpus jobs derive from their operators, on odd rows."""

import hashlib
import re
import zlib

import pytest

from corpora import odd_rows, prose, table
from ledgerlake.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [r for r in odd_rows() if r[0] is not None]
    rows = [(k, *r[1:]) for k, r in enumerate(rows)] + [(50, f"{prose(7, 50)} x {prose(7, 50)}", "de", "b")]
    table(spark, rows).withColumnsRenamed({"n": "target", "key": "copies"}).write.parquet(f"{folder}/documents.parquet")
    return folder, {r[0]: r[1] for r in rows}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_derived_columns(spark, folder):
    folder, texts = folder
    shards = {r.doc_id: r for r in queries.document_shards(spark, folder).collect()}
    assert {k: (r.size, r.text_crc32, r.law) for k, r in shards.items()} == \
        {k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows") for k, t in texts.items()}
    languages = {r.doc_id: r.held_out for r in queries.document_languages(spark, folder).collect()}
    assert languages == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in texts}
    mix = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    assert {k: r["size"] for k, r in mix.items()} == {k: len(words(t)) for k, t in texts.items()}
    assert abs(sum(r.taken for r in mix.values()) - sum(r["size"] for r in mix.values())) <= 3
    kept = {r.doc_id: r for r in queries.repeated_passage_removal(spark, folder).collect()}
    assert kept[50].n_removed == 100 and kept[50].kept_sha256 == hashlib.sha256(b"x").hexdigest()
    assert queries.document_quality(spark, folder).columns == \
        ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "line_words"]
