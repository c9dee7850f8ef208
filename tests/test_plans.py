"""Physical plans of the costing jobs stay linear: a table is read a bounded
number of times, not once per reuse of an intermediate result."""

from __future__ import annotations

import re
from collections import Counter

from unitledger.jobs import profit
from unitledger.plans import profit as gp


def _scans(df) -> Counter:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return Counter(re.findall(r"Location: InMemoryFileIndex[^\n]*?/([a-z_]+)\.parquet", plan))


def test_flagship_plan_reads_each_table_a_bounded_number_of_times(spark, data_dir):
    scans = _scans(profit.end_customer_report(spark, str(data_dir / "sf0.001")))
    assert sum(scans.values()) <= 25, scans
    assert max(scans.values()) <= 7, scans


def test_payment_term_plan_reads_the_lines_once_per_use(spark, data_dir):
    scans = _scans(profit.gross_profit_by_payment_term(spark, str(data_dir / "sf0.001")))
    assert sum(scans.values()) <= 26, scans


def test_costing_carries_no_descriptions(spark, data_dir):
    plan = profit.end_customer_report(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan


def _big_table_plan(spark, report) -> str:
    """The plan of a report when no table is small enough to be broadcast unasked."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        return report()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def test_lines_change_places_seldom_while_they_are_costed(spark, data_dir):
    plan = _big_table_plan(spark, lambda: profit.gross_profit_line_costing(spark, str(data_dir / "sf0.001")))
    assert plan.count("SortMergeJoin") <= 12
    assert plan.count("Exchange hashpartitioning") <= 30


def test_lines_stay_by_invoice_while_their_bundles_are_found(spark, data_dir):
    plan = _big_table_plan(spark, lambda: profit.gross_profit_line_costing(spark, str(data_dir / "sf0.001")))
    assert "pk_type" in plan and not re.search(r"SortMergeJoin \[pk_type[^\n]*LeftOuter", plan)


def test_sums_of_all_groupings_need_no_sort(spark, data_dir, tmp_path):
    lines = profit.costed_invoice_lines(spark, str(data_dir / "sf0.001"), f"{tmp_path}/lines")
    plan = gp.profit_groupings(lines)._jdf.queryExecution().executedPlan().toString()
    sorting = [line for line in plan.splitlines() if "SortAggregate" in line]
    assert sorting and not any("sum(" in line for line in sorting)


def test_valuation_lookup_moves_no_column_that_only_costing_reads(spark, data_dir):
    plan = _big_table_plan(spark, lambda: profit.gross_profit_by_brand(spark, str(data_dir / "sf0.001")))
    assert "_extract_base_net_amount" in plan and "_extract_cost_center" not in plan


def test_tree_costs_lines_and_components_in_one_go(spark, data_dir):
    scans = _scans(profit.profit_invoice_tree(spark, str(data_dir / "sf0.001")))
    assert scans["sales_invoice"] and not scans["stock_ledger_entry"]
