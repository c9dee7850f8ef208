"""Costed lines written once give the same reports as costing for each of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import dec, rows_of
from unitledger.jobs import profit
from unitledger.plans import profit as gp

SINGLE_REPORTS = {
    "item_code": profit.gross_profit_by_item_code,
    "customer": profit.gross_profit_by_customer,
    "brand": profit.gross_profit_by_brand,
    "project": profit.gross_profit_by_project,
}


def test_groupings_of_one_costing_equal_the_single_reports(spark, data_dir, tmp_path):
    source = str(data_dir / "odd")
    lines = profit.costed_invoice_lines(spark, source, f"{tmp_path}/lines")
    singly = profit.gross_profit_line_costing(spark, source)
    shared = ["line", "invoice", "item_code", "warehouse", "cost_source", "qty", "base_amount", "buying_amount", "gross_profit"]
    assert rows_of(lines.select(shared)) == rows_of(singly.select(shared))

    groups = gp.profit_groupings(lines).cache()
    assert {r["dimension"] for r in groups.select("dimension").distinct().collect()} == {*gp.GROUPINGS, gp.TOTAL}
    for dimension, report in SINGLE_REPORTS.items():
        expected = report(spark, source)
        assert rows_of(groups.where(F.col("dimension") == dimension).select(expected.columns)) == rows_of(expected)
    customers = profit.end_customer_gross_profit(spark, source, f"{tmp_path}/report").withColumnsRenamed({"end_customer": "key", "end_customer_name": "label"})
    columns = ["key", "label", *gp.MEASURES]
    assert rows_of(groups.where("dimension = 'end_customer'").select(columns)) == rows_of(customers.select(columns))
    assert rows_of(groups.where("dimension = 'total'").select(gp.MEASURES)) == rows_of(gp.profit_total(customers))


def test_bridge_from_one_year_to_the_next(spark):
    rows = [
        ("A", "2023-05-01", 10, 1000, 600), ("A", "2024-05-01", 20, 2400, 1000), ("A", "2022-01-01", 9, 9, 9),
        ("new", "2024-01-01", 1, 50, 20), ("dropped", "2023-12-31", 1, 50, 20), ("returned", "2023-01-01", 2, 20, 10), ("returned", "2024-01-01", -1, -10, -5),
    ]
    lines = spark.createDataFrame(
        [(i, d, dec(q), dec(r), dec(c)) for i, d, q, r, c in rows],
        "item_code string, posting_date string, qty decimal(18,6), base_amount decimal(18,6), buying_amount decimal(18,6)",
    ).withColumn("posting_date", F.to_date("posting_date"))
    found = {r["item_code"]: tuple(map(int, r[1:])) for r in gp.profit_bridge(lines, 2024).collect()}
    assert found == {
        "A": (400, 1400, 400, 400, 200, 0), "new": (0, 30, 0, 0, 0, 30), "dropped": (30, 0, 0, 0, 0, -30), "returned": (10, -5, 0, 0, 0, -15),
    }


def test_returned_amounts_are_taken_off_whole(spark):
    margins = spark.createDataFrame(
        [(f"L{n}", invoice, n, "I", dec(qty), dec(amount), dec(0), dec(0)) for invoice, n, qty, amount in
         [("credit", 1, 5, 500), ("credit", 2, 5, 500), ("over", 1, 3, 300), ("part", 1, 4, 400), ("part", 2, 4, 400)]],
        "line string, invoice string, idx int, item_code string, qty decimal(18,6), base_amount decimal(18,6), buying_amount decimal(18,6), buying_rate decimal(18,6)",
    )
    returns = {"credit": (0, -100), "over": (-5, -500), "part": (-6, -600)}
    invoices = spark.createDataFrame([(f"R-{i}", 1, True, i) for i in returns], "name string, docstatus int, is_return boolean, return_against string")
    lines = spark.createDataFrame(
        [(f"R-{i}", "I", dec(q), dec(a)) for i, (q, a) in returns.items()],
        "parent string, item_code string, stock_qty decimal(18,6), base_net_amount decimal(18,6)",
    )
    found = {(r["invoice"], r["idx"]): (int(r["qty"]), int(r["base_amount"])) for r in gp.net_returns(margins, invoices, lines).collect()}
    assert found == {("credit", 1): (5, 500), ("credit", 2): (5, 400), ("over", 1): (0, -200), ("part", 1): (2, 200), ("part", 2): (0, 0)}
