"""Jobs on a star that is already loaded: replayed requests and newer operator attributes."""

from pyspark.sql import functions as F

from ledgerlake.plans import replay, serving, warehouse

REGISTRY = "entity_id string, tax_id string, legal_name string, modality string, state string, tax_id_valid boolean"


def test_replayed_requests_agree_with_the_answers(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = replay.replay_requests_on_star(spark, tables).collect()
    assert len(found) == len({r.request_id for r in found}) == serving.read_table(spark, tables, "api_requests").count()
    pages = {r.request_id: r["count"] for r in serving.answer_search_requests(spark, tables).groupBy("request_id").count().collect()}
    rejected = {r.request_id for r in serving.reject_invalid_requests(spark, tables).collect()}
    operators = {r.request_id for r in serving.answer_lookup_requests(spark, tables).collect()}
    for r in found:
        if r.route == serving.LIST_ROUTE:
            assert (r.status, r.records) == ((500, 0) if r.request_id in rejected else (200, pages.get(r.request_id, 0)))
            assert (r.matches is None) == (r.request_id in rejected)
        elif r.route == serving.LOOKUP_ROUTE:
            assert (r.status, r.records) == ((200, 1) if r.request_id in operators else (400, 0))
        else:
            assert r.status == 200 and r.matches is None


def test_newer_registry_changes_operators_once_and_survives_a_stop(spark, data_root):
    tables = f"{data_root}/sf0.001"
    warehouse.load_star(spark, tables)
    path = warehouse.table_path(spark, tables, "entities")
    before = {r.entity_id: r for r in spark.read.parquet(path).collect()}
    # made up for the test: two rows for one stored operator, one for an operator without lines
    newer = spark.createDataFrame([("300117", None, "Novo Nome", None, "SP", False), ("300117", None, "Outro Nome", "A", "SP", False),
                                   ("999999999", "1", "Sem Linhas", "A", "RJ", False)], REGISTRY)
    found = {r.entity_id: r for r in warehouse.update_entities(spark, tables, newer).collect()}
    assert [k for k, r in found.items() if r.changed] == ["300117"] and found.keys() == before.keys()
    assert found["300117"][:5] == ("300117", None, "Novo Nome", "Desconhecida", "SP")
    stored = {r.entity_id: r for r in spark.read.parquet(path).collect()}
    assert all(stored[k] == (before[k] if k != "300117" else found[k][:5]) for k in before)

    # a stop while the new table takes the old one's place: half of it is missing, the mark is set
    spark.read.parquet(path).limit(3).checkpoint().write.mode("overwrite").parquet(path)
    spark.createDataFrame([(True,)], "unfinished boolean").write.mode("overwrite").parquet(warehouse.table_path(spark, tables, "entities_state"))
    again = warehouse.update_entities(spark, tables, newer)
    assert again.count() == len(before) and again.filter(F.col("changed")).isEmpty()
