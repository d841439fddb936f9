import numpy as np
import pytest

from corpora import odd_rows, prose, table
from ledgerlake.llm import sharding


@pytest.mark.parametrize("rows", [1, 2, 5, 64, 1000, 65537])
def test_permutation_and_its_inverse(rows):
    numbers = np.arange(rows)
    places = sharding.permuted(numbers, rows, seed=3)
    assert sorted(places) == numbers.tolist()
    assert (sharding.permuted(places, rows, seed=3, back=True) == numbers).all()


def test_shards_are_even_and_reproducible(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 20)
    docs = table(spark, odd_rows() + [(k, prose(k, 5), "en", "a") for k in range(100, 200)])
    found = [sorted(map(str, sharding.sharded(d, shards=7).select("doc_id", "text", "shard", "slot").collect())) for d in (docs, docs.repartition(5))]
    assert found[0] == found[1]
    places = sorted((r.slot, r.shard) for r in sharding.sharded(docs, shards=7).collect())
    assert places == [(k // 7, k % 7) for k in range(docs.count())]


def test_empty_table(spark):
    assert sharding.sharded(table(spark, [])).count() == 0
