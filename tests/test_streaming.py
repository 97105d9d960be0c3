"""Streaming jobs over a landing folder the test fills with made-up arrival files."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from starledger.streaming.order_stream import (
    customer_sales,
    customer_sales_stream,
    quality_report,
    quarantine,
    read_arrivals,
    stream_quality,
)
from starledger.streaming.weekly_sales import late_lines, weekly_sales, weekly_sales_stream
from tests.builders import D, day, line, orders as order_tables


def _land(spark, folder, rows, name):
    """Add one arrival file (``name`` only labels the call site)."""
    order_tables(spark, lines=rows).order_lines.coalesce(1).write.mode("append").parquet(folder)


def _report(spark, out):
    return {r.rule: r.violations for r in quality_report(spark, out).collect()}


def test_stream_quality_counts_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    first = [line(1, 100, 7), line(1, 100, 7), line(2, 100, 7, priority="Urgent"),
             line(3, 100, 7, ship_mode="")]
    _land(spark, landing, first, "a")
    stream_quality(read_arrivals(spark, landing), out, ckpt)
    assert _report(spark, out) == {"key": 2, "domain_priority": 1, "clean": 1}

    # A restart sees only the new file; the key (3, 100, 7) now repeats.
    _land(spark, landing, [line(3, 100, 7, sales="2000000"), line(4, 100, 7)], "b")
    stream_quality(read_arrivals(spark, landing), out, ckpt)
    assert _report(spark, out) == {"key": 4, "domain_priority": 1, "precision_sales": 1,
                                   "clean": 1}
    stream_quality(read_arrivals(spark, landing), out, ckpt)   # nothing new: same counts
    assert _report(spark, out)["key"] == 4
    # The quarantine also holds both lines of (3, 100, 7), which came in different batches.
    assert sorted((r.order_id, r.batch, sorted(r.rules)) for r in quarantine(spark, out).collect()) == [
        (1, 0, ["key"]), (1, 0, ["key"]), (2, 0, ["domain_priority"]),
        (3, 0, ["key"]), (3, 1, ["key", "precision_sales"])]
    arrived = spark.read.parquet(f"{out}/lines").where("failed = 'true'")
    assert arrived.count() == 4


def test_a_key_that_came_before_fails_on_arrival(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    for rows in ([line(1, 100, 7), line(2, 100, 7)], [line(1, 100, 7), line(3, 100, 7)]):
        _land(spark, f"{root}/landing", rows, "any")
        stream_quality(read_arrivals(spark, f"{root}/landing"), f"{root}/out", f"{root}/checkpoint")
    failed = spark.read.parquet(f"{root}/out/lines").where("failed = 'true'")
    assert [(r.order_id, r.batch, r.rules) for r in failed.collect()] == [(1, 1, ["key"])]
    assert _report(spark, f"{root}/out") == {"key": 2, "clean": 2}


def test_customer_sales_stream_keeps_running_totals(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    customers = order_tables(spark, lines=[], customers=[
        dict(customer_id=100, customer_name="Ann"), dict(customer_id=101, customer_name="Ann"),
        dict(customer_id=102, customer_name=None)]).customers
    batches = [[line(1, 100, 7, sales=10), line(1, 102, 7, sales=5)],
               [line(2, 101, 7, sales=1), line(3, 999, 7, sales=50)],
               [line(4, 100, 7, sales=None)]]
    for i, rows in enumerate(batches):
        _land(spark, landing, rows, f"f{i}")
        customer_sales_stream(read_arrivals(spark, landing), customers, out, ckpt)
    got = {r.customer_name: (r.lines, r.total_sales) for r in customer_sales(spark, out).collect()}
    assert got == {"Ann": (3, D("11.00")), None: (1, D("5.00"))}


def test_stream_quality_agrees_with_a_batch_count(spark, sf001):
    from starledger.operators.quality import blank_to_null, failed_rules, row_checks
    from starledger.sources.schemas import ORDER_CONTRACTS
    from starledger.sources.tables import scan

    root = tempfile.mkdtemp(prefix="stream-")
    lines = scan(spark, sf001, "order_lines")
    lines.repartition(4).write.parquet(f"{root}/landing")
    stream_quality(read_arrivals(spark, f"{root}/landing", files_per_batch=1), f"{root}/out", f"{root}/ckpt")
    got = _report(spark, f"{root}/out")

    contract = ORDER_CONTRACTS["order_lines"]
    judged = blank_to_null(lines).withColumn("rules", failed_rules(row_checks(contract)))
    expected = Counter()
    for r in judged.select("rules").collect():
        expected.update(r.rules)
    for rule, n in expected.items():
        assert got[rule] == n
    clean = judged.where(F.size("rules") == 0)
    keys = ["order_id", "customer_id", "product_id"]
    once = lines.groupBy(*keys).count().where("count = 1").dropna(subset=keys)
    assert got["key"] == lines.count() - once.count()
    assert got["clean"] == clean.join(once, keys, "left_semi").count()
    assert quarantine(spark, f"{root}/out").count() == lines.count() - got["clean"]


def test_customer_sales_stream_sums_a_hot_customer_exactly(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    customers = order_tables(spark, lines=[], customers=[
        dict(customer_id=100, customer_name="Hot"), dict(customer_id=101, customer_name="Cold")]
    ).customers
    hot = [line(i, 100, 7, sales=1) for i in range(1, 301)]
    _land(spark, landing, hot[:150] + [line(900, 101, 7, sales=None)], "a")
    _land(spark, landing, hot[150:] + [line(901, 101, 7, sales=None)], "b")
    customer_sales_stream(read_arrivals(spark, landing), customers, out, ckpt, buckets=3)
    got = {r.customer_name: (r.lines, r.total_sales) for r in customer_sales(spark, out).collect()}
    assert got == {"Hot": (300, D("300.00")), "Cold": (2, None)}


def test_stream_quality_quarantines_null_key_parts_on_arrival(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    _land(spark, landing, [line(None, 100, 7), line(None, 100, 7), line(5, None, 7),
                           line(6, 100, 7)], "a")
    stream_quality(read_arrivals(spark, landing), out, ckpt)
    assert _report(spark, out) == {"key": 3, "clean": 1}
    quarantined = quarantine(spark, out)
    assert sorted(r.order_id or 0 for r in quarantined.collect()) == [0, 0, 5]


def test_weekly_sales_are_issued_once_and_late_lines_kept_apart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    monday, closes = day(2011, 5, 2), day(2011, 6, 8)
    batches = [
        [line(1, 1, 1, order_date=monday, loaded_at=monday, sales=5), line(2, 1, 1, order_date=day(2011, 5, 8, 23), loaded_at=day(2011, 5, 9), sales=None)],
        [line(3, 1, 1, order_date=monday, loaded_at=day(2011, 6, 7, 23), sales=7), line(4, 1, 1, order_date=None, loaded_at=closes)],
        [line(5, 1, 1, order_date=monday, loaded_at=day(2011, 6, 9), sales=11), line(6, 1, 1, order_date=day(2011, 4, 25), loaded_at=day(2011, 6, 9), sales=1),
         line(7, 1, 1, order_date=day(2011, 6, 9), loaded_at=day(2011, 6, 9), sales=2)]]
    week = (monday.date(), 3, D("12.00"))
    expected = [set(), {(*week, 0, None)}, {(*week, 1, D("11.00")), (dt.date(2011, 4, 25), 0, None, 1, D("1.00"))}]
    for rows, result in zip(batches, expected):
        _land(spark, landing, rows, "weekly")
        for _ in range(2):  # the second call finds nothing new
            weekly_sales_stream(read_arrivals(spark, landing), out, ckpt)
            assert {tuple(r) for r in weekly_sales(spark, out).collect()} == result
    assert {r.order_id for r in late_lines(spark, out).collect()} == {5, 6}


def test_weekly_sales_do_not_depend_on_the_batches(spark):
    rows = [line(i, 1, 1, order_date=day(2011, 1, 1 + i % 28), loaded_at=day(2011, 1 + i // 12, 1 + i % 12), sales=i) for i in range(120)]
    found = []
    for step in (120, 40):
        root = tempfile.mkdtemp(prefix="stream-")
        for at in range(0, 120, step):
            _land(spark, f"{root}/landing", rows[at:at + step], "part")
            weekly_sales_stream(read_arrivals(spark, f"{root}/landing"), f"{root}/out", f"{root}/checkpoint")
        found.append({tuple(r) for r in weekly_sales(spark, f"{root}/out").collect()})
    assert found[0] == found[1] and found[0]
