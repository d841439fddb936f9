"""The stages of the corpus pipeline on a small invented corpus."""

import os
import random
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from corpora import odd_rows, prose, table

SYLLABLES = {"aa": ["tion", "the", "ing", "er", "wh", "an"], "bb": ["ung", "sch", "keit", "ü", "en", "ich"],
             "other": ["qu", "zio", "ello", "gli"], "another": ["sj", "ö", "kv", "åll"]}
COLUMNS = ("target", "source_size", "copies", "size", "finish", "score", "surprise", "lang_pred", "component_id")


def invented(lang, seed, words=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    rows = [(k, invented(lang, k), lang, "a") for k in range(60) for lang in [("aa", "bb")[k % 2]]]
    near = rows[4][1] + " end"
    leaked = invented("aa", "test item", 40)
    foreign = [(100 + k, invented(("other", "another")[k % 2], k), None, "a") for k in range(10)]
    return rows + foreign + [(200, near, "aa", "a"), (201, f"{invented('aa', 1)} {leaked} {invented('aa', 2)}", "aa", "a")], leaked


def write(folder, docs, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.sparkSession.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_run(spark, workdir, corpus):
    """Foreign texts, near copies and leaks go; the rest stays with all its own columns."""
    rows, leaked = corpus
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({c: F.concat(F.lit("own "), "doc_id") for c in COLUMNS})
    write(workdir, docs, [leaked])
    found = corpus_pipeline.run(spark, workdir)
    assert found.columns == [*docs.columns, "shard", "slot"]
    result = found.collect()
    assert {r.doc_id for r in result} == set(range(60))
    assert all(r[c] == f"own {r.doc_id}" for r in result for c in COLUMNS)
    assert len({(r.shard, r.slot) for r in result}) == len(result)


def test_each_stage_on_odd_rows(spark, workdir, corpus):
    docs = table(spark, [*odd_rows(), *corpus[0]])
    write(workdir, docs, [prose(9, 20), None, ""])
    for frame in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, frame, workdir)
            assert set(frame.columns) - {"shard"} <= set(result.columns), name
            assert result.count() <= 3 * frame.count(), name
