"""Filer sketches and the trace from wanted quarters to lines, against plain counts."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import audits, inputs


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_running_filers_are_close_to_exact_counts(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    found = audits.filer_sketches_by_quarter(spark, tables).orderBy("year", "quarter").collect()
    filers, so_far = {}, set()
    for row in inputs.valid_lines(spark, tables).select("year", "quarter", "entity_id").distinct().collect():
        filers.setdefault((row.year, row.quarter), set()).add(row.entity_id)
    assert len(found) == inputs.consolidated(spark, tables).select("year", "quarter").distinct().count()
    for row in found:
        here = filers.get((row.year, row.quarter), set())
        so_far |= here
        assert row.filers == pytest.approx(len(here), rel=0.05)
        assert row.running_filers == pytest.approx(len(so_far), rel=0.05)


def test_a_later_quarter_leaves_stored_sketches_alone(spark, tmp_path):
    def lines(quarter, keys):
        return spark.createDataFrame([(2024, quarter, k) for k in keys], "year int, quarter int, entity_id string")

    path = str(tmp_path / "sketches")
    audits.store_filer_sketches(lines(1, ["1", "2", "2.0", "N/D"]), path)
    audits.store_filer_sketches(lines(2, ["2", "3"]), path)
    audits.store_filer_sketches(lines(3, [None]), path)
    found = audits.running_filers(spark.read.parquet(path)).orderBy("quarter").collect()
    assert [(r.filers, r.running_filers) for r in found] == [(2, 2), (2, 3), (0, 3)]
