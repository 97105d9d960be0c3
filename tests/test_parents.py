"""Large tables: rows of one key are shared out, and tasks do not grow with the tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starledger.operators import parents
from starledger.plans import buying, loads, orders, validation
from starledger.sources.schemas import ORDER_CONTRACTS
from tests import builders


@pytest.fixture
def large(monkeypatch):
    """Limits so low that a few rows are a large table."""
    monkeypatch.setattr(parents, "TASK_ROWS", 1)
    monkeypatch.setattr(parents, "SMALL_ROWS", 0)


def forty_lines(spark):
    return builders.orders(
        spark, [builders.line(i, 1, 1 + i % 2) for i in range(40)], headers=[{"order_id": i, "status": "Open"} for i in range(40)],
        customers=[{"customer_id": 1, "customer_name": "Ann", "region_id": 1}], managers=[{"region_id": 1, "region": "East"}],
        products=[{"product_id": p, "product_name": n} for p, n in ((1, "Pen"), (2, "Ink"))])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_a_frequent_key_are_shared_out_and_meet_every_parent(spark, large, how):
    rows = spark.createDataFrame([(1, i) for i in range(30)] + [(2, 1), (3, 1), (None, 1)], "k long, v long")
    few = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, name string")
    found = parents.with_parents(rows, few, "k", rows, how)
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(few, "k", how).collect()))
    most = found.where("k = 1").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most < 30


def test_wide_lines_do_not_gather_by_customer(spark, large):
    found = orders.order_lines_enriched(forty_lines(spark))
    assert found.groupBy(F.spark_partition_id()).count().count() > 2


@pytest.mark.parametrize("analysis, key", [(buying.products_bought_together, "order_id")])
def test_partitions_follow_the_number_of_lines(spark, large, analysis, key):
    plan = analysis(forty_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\({key}#\d+L?, 40\)", plan)


def test_rows_with_missing_parts_of_the_key_get_every_rule(spark, large):
    t = forty_lines(spark)
    lines = builders.table(spark, "order_lines", [builders.line(*ids) for ids in ((1, 1, 1), (2, None, 9), (3, 1, 2), (3, 1, 2), (99, 7, 1))])
    known = {n: getattr(t, n) for n in ("order_headers", "customers", "products")}
    found = validation.judged(lines, ORDER_CONTRACTS["order_lines"], known)
    assert sorted((r.order_id, sorted(r.rules)) for r in found.collect()) == [
        (1, []), (2, ["key", "orphan_product_id"]), (3, ["key"]), (3, ["key"]), (99, ["orphan_customer_id", "orphan_order_id"])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastExchange.*\n.*_has_", plan)


def test_rows_with_sound_keys_and_references_are_not_shuffled(spark, large):
    t = forty_lines(spark)
    lines = t.order_lines.unionByName(builders.table(spark, "order_lines", [builders.line(1, 1, 2), builders.line(2, 7, 1)])).coalesce(1)
    known = {n: getattr(t, n) for n in ("order_headers", "customers", "products")}
    found = validation.judged(lines, ORDER_CONTRACTS["order_lines"], known)
    assert found.where(F.size("rules") > 0).count() == 3 and found.count() == 42
    assert found.where(F.size("rules") == 0).groupBy(F.spark_partition_id()).count().count() == 1


def test_decided_lines_lie_in_files_of_a_bounded_number_of_lines(spark, large, tmp_path):
    t = forty_lines(spark)
    load = loads.IncrementalLineLoad(spark, str(tmp_path), t)
    assert load.run(t.order_lines).count() == 40
    assert len(list(tmp_path.glob("decided/1/part-*.parquet"))) > 20
