"""Operators checked against brute-force versions and exact round trips."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import dec, table
from unitledger.jobs import profit
from unitledger.jobs.export import PROFIT_FILTERS, tables
from unitledger.plans import profit as gp
from unitledger.operators import documents as doc
from unitledger.operators.trees import tree_descendants
from unitledger.operators.windows import (
    asof_last_value,
    day_hour_bucket,
    month_bucket,
    segmented_lag,
    segmented_running_sum,
)


def _events(spark, n=600, seed=7):
    """Made-up ledger-like events; one key holds most rows, some days hold many."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.6 else f"K{rnd.randint(1, 5)}"
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 20))
        rows.append((key, day, f"{rnd.randint(0, 23):02d}:00", f"E{i:04d}", dec(rnd.randint(-5, 9)), dec(rnd.randint(0, 99))))
    return spark.createDataFrame(rows, "k string, d date, t string, name string, qty decimal(18,6), v decimal(18,6)")


def test_segmented_lag_equals_plain_window(spark):
    df = _events(spark)
    order = ["d", "t", "name"]
    got = segmented_lag(df, ["k"], "d", order, "v", "prev").select("name", "prev")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("name", F.lag("v").over(w).alias("prev"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_segmented_lag_splits_long_keys_only(spark):
    df = _events(spark)
    order = ["d", "t", "name"]
    lag = segmented_lag(df, ["k"], "d", order, "v", "prev", split_above=100)
    want = df.select("name", F.lag("v").over(Window.partitionBy("k").orderBy(*order)).alias("prev"))
    assert sorted(lag.select("name", "prev").collect()) == sorted(want.collect())
    assert lag.columns == [*df.columns, "prev"]


def test_segmented_running_sum_equals_plain_window(spark):
    df = _events(spark)
    order = ["d", "t", "name"]
    got = segmented_running_sum(df, ["k"], "d", order, {"run": "qty"}).select("name", "run")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("name", F.sum("qty").over(w).alias("run"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_hour_buckets_equal_plain_window(spark):
    """Made-up rows whose time texts include NULL, unpadded hours and hours that
    share a day, so buckets and text order must agree."""
    rnd = random.Random(11)
    times = [None, "9:05:00", "10:00:00", "00:00:01", "23:59:59", "07:30:00", "07:45:00", "7:00:00", ""]
    rows = [
        (rnd.choice(["HOT", "HOT", "K1"]), rnd.choice([None, dt.date(2024, 1, 1), dt.date(2024, 1, 2)]),
         rnd.choice(times), f"E{i:04d}", dec(rnd.randint(-5, 9)))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, d date, t string, name string, v decimal(18,6)")
    order = ["d", "t", "name"]
    bucketed = df.withColumn("b", day_hour_bucket("d", "t"))
    w = Window.partitionBy("k").orderBy(*order)
    lag = segmented_lag(bucketed, ["k"], "b", order, "v", "prev").select("name", "prev")
    assert sorted(lag.collect()) == sorted(df.select("name", F.lag("v").over(w).alias("prev")).collect())
    run = segmented_running_sum(bucketed, ["k"], "b", order, {"run": "v"}).select("name", "run")
    want = df.select("name", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert sorted(run.collect()) == sorted(want.collect())


def test_asof_equals_brute_force(spark):
    events = _events(spark)
    rnd = random.Random(3)
    probes = spark.createDataFrame(
        [(f"P{i}", rnd.choice(["HOT", "K1", "K2", "K9"]), dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 25)),
          f"{rnd.randint(0, 23):02d}:00") for i in range(150)],
        "probe string, k string, d date, t string",
    )
    got = asof_last_value(probes, events, ["k"], "d", ["d", "t"], ["name"], "v", "last_v")
    got = {r["probe"]: r["last_v"] for r in got.collect()}
    ev = events.collect()
    for p in probes.collect():
        before = [e for e in ev if e["k"] == p["k"] and (e["d"], e["t"]) <= (p["d"], p["t"])]
        want = max(before, key=lambda e: (e["d"], e["t"], e["name"]))["v"] if before else None
        assert got[p["probe"]] == want, p
    cut = asof_last_value(probes, events, ["k"], "d", ["d", "t"], ["name"], "v", "last_v", split_above=20)
    assert {r["probe"]: r["last_v"] for r in cut.collect()} == got


def test_apply_changes_latest_change_wins(spark):
    base = spark.createDataFrame([("A", "x", 1), ("B", "y", 2), ("C", "z", 3), ("E", "v", 5), ("F", "w", 7)], "name string, f string, g int")
    changes = spark.createDataFrame(
        [
            ("A", "update", 1, None, None, ["f"]),
            ("A", "update", 2, "x2", None, ["f"]),
            ("B", "delete", 1, None, None, []),
            ("C", "update", 1, None, None, ["g"]),
            ("D", "insert", 1, "new", 4, ["f", "g"]),
            ("E", "update", 1, "old", None, ["f"]),
            ("E", "delete", 2, None, None, []),
            ("E", "insert", 3, None, 6, ["g"]),
            ("F", "delete", 1, None, None, []),
            ("F", "update", 2, "late", None, ["f"]),
        ],
        "name string, op string, seq long, f string, g int, fields array<string>",
    )
    got = sorted(tuple(r) for r in doc.apply_changes(base, changes).collect())
    assert got == [("A", "x2", 1), ("C", "z", None), ("D", "new", 4), ("E", None, 6)]


def test_nest_then_flatten_round_trip(spark):
    heads = spark.createDataFrame([("H1",), ("H2",)], "name string")
    kids = spark.createDataFrame([("H1", 2, "b"), ("H1", 1, "a")], "parent string, idx int, v string")
    nested = doc.nest_documents(heads, kids, ["idx", "v"])
    got = {r["name"]: [(c["idx"], c["v"]) for c in r["lines"]] for r in nested.collect()}
    assert got == {"H1": [(1, "a"), (2, "b")], "H2": []}
    flat = doc.flatten_documents(nested, "lines")
    assert sorted((r["parent"], r["idx"], r["v"]) for r in flat.collect()) == [("H1", 1, "a"), ("H1", 2, "b")]


def test_tree_closure_depths(spark):
    nodes = spark.createDataFrame([("R", None), ("A", "R"), ("B", "A"), ("C", "R")], "name string, parent_node string")
    got = {(r["ancestor"], r["node"]): r["depth"] for r in tree_descendants(nodes).collect()}
    assert got[("R", "B")] == 2 and got[("A", "B")] == 1 and got[("B", "B")] == 0 and ("C", "B") not in got
    assert len(got) == 4 + 3 + 1


def test_naming_series_continues_counters(spark):
    docs = spark.createDataFrame(
        [(f"D{i}", dt.datetime(2024, 3, 1 + i % 3, 10, i)) for i in range(5)], "name string, creation timestamp_ntz"
    )
    counters = spark.createDataFrame([("SR-24-03-", 7)], "prefix string, current int")
    named = doc.assign_names(docs, "SR-.YY.-.MM.-.###", "creation", ["creation", "name"], counters)
    got = [r["new_name"] for r in named.orderBy("creation", "name").collect()]
    assert got == [f"SR-24-03-{n:03d}" for n in range(8, 13)]


def test_serial_text_is_split_on_every_separator(spark):
    # Made-up serial text with the separators the export uses.
    lines = table(spark, "sales_invoice_item", [{"name": "L1", "idx": 1, "serial_no": "a1,b2\r\nC3, d4\n\n"}])
    got = [(r["pos"], r["serial_no"]) for r in doc.explode_serials(lines).orderBy("pos").collect()]
    assert got == [(1, "a1"), (2, "b2"), (3, "C3"), (4, "d4")]


def test_costing_keeps_one_row_per_line(spark, data_dir):
    source = str(data_dir / "sf0.001")
    t = tables(spark, source)
    facts = gp.invoice_lines(t.sales_invoice, t.sales_invoice_item, t.item, PROFIT_FILTERS)
    costed = profit.gross_profit_line_costing(spark, source)
    assert costed.count() == facts.count() == costed.select("line").distinct().count()


def test_batch_plans_have_no_python_udfs_and_prune_columns(spark, data_dir):
    source = str(data_dir / "sf0.001")
    plan = profit.end_customer_report(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "sales_invoice_item.parquet" in line and "ReadSchema" in line]
    assert scans and all("serial_no" not in line.split("ReadSchema")[1] for line in scans)


def test_month_buckets_equal_plain_window(spark):
    """Made-up rows over several months and two years, some without a date."""
    rnd = random.Random(5)
    days = [None, dt.date(2023, 11, 30), dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 11, 2)]
    rows = [(rnd.choice(["HOT", "HOT", "K1"]), rnd.choice(days), f"E{i:04d}", dec(rnd.randint(-5, 9))) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, d date, name string, v decimal(18,6)")
    lag = segmented_lag(df.withColumn("b", month_bucket("d")), ["k"], "b", ["d", "name"], "v", "prev").select("name", "prev")
    want = df.select("name", F.lag("v").over(Window.partitionBy("k").orderBy("d", "name")).alias("prev"))
    assert sorted(lag.collect()) == sorted(want.collect())


def test_unit_costs_of_some_vouchers_still_follow_the_whole_ledger(spark, data_dir):
    ledger = tables(spark, str(data_dir / "sf0.001")).stock_ledger_entry
    every = gp.ledger_unit_cost(ledger, PROFIT_FILTERS.company)
    some = gp.ledger_unit_cost(ledger, PROFIT_FILTERS.company, ["Delivery Note"])
    assert sorted(some.collect(), key=str) == sorted(every.where("voucher_type = 'Delivery Note'").collect(), key=str)
