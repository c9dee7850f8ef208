"""Stock reports on small ledgers made for the tests, and the forecast against later demand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tests.helpers import day, dec, table
from unitledger.jobs import stock
from unitledger.jobs.export import tables
from unitledger.plans import stock as st


def test_wide_balances_have_a_column_group_per_quarter(spark):
    entries = [("2023-12-31", 5, 50), ("2024-02-10", 3, 36), ("2024-11-01", -4, -44)]
    ledger = table(spark, "stock_ledger_entry", [
        {"name": str(n), "item_code": "I", "warehouse": "W", "posting_date": day(d), "actual_qty": dec(q), "stock_value_difference": dec(v)}
        for n, (d, q, v) in enumerate(entries)
    ])
    (row,) = st.stock_balance_wide(ledger, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()
    assert [int(row[f"bal_qty_{q}"]) for q in ("Jan_Mar", "Apr_Jun", "Jul_Sep", "Oct_Dec")] == [8, 8, 8, 4]
    assert [int(row[f"opening_val_{q}"]) for q in ("Jan_Mar", "Apr_Jun", "Jul_Sep", "Oct_Dec")] == [50, 86, 86, 86]


def test_forecast_beats_last_year_and_ignores_what_came_later(spark, data_dir):
    source = str(data_dir / "sf0.1")
    until = dt.date(2024, 6, 30)
    ledger = tables(spark, source).stock_ledger_entry
    forecast = {tuple(r[:3]): r["forecast"] for r in stock.stock_demand_forecast(spark, source).collect()}
    known = st.stock_demand_forecast(ledger.where(F.col("posting_date") <= until), until)
    assert {tuple(r[:3]): r["forecast"] for r in known.collect()} == forecast and min(forecast.values()) >= 0
    sold = ledger.where("not is_cancelled and actual_qty < 0 and voucher_type in ('Sales Invoice', 'Delivery Note')")
    demand = defaultdict(float)
    for r in sold.groupBy("item_code", "warehouse", F.trunc("posting_date", "month").alias("m")).agg(F.sum("actual_qty")).collect():
        demand[tuple(r[:3])] = -float(r[3])
    errors = {"forecast": 0.0, "last year": 0.0}
    for (item, warehouse, month), expected in forecast.items():
        errors["forecast"] += (expected - demand[item, warehouse, month]) ** 2
        errors["last year"] += (demand[item, warehouse, month.replace(year=2023)] - demand[item, warehouse, month]) ** 2
    assert {key[2].month for key in forecast} == set(range(7, 13)) and len(forecast) > 600
    assert errors["forecast"] < 0.85**2 * errors["last year"]
