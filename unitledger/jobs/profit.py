"""Gross-profit jobs over an export folder.

Each function takes a session and the export folder and returns the report as
a DataFrame. Most run when the caller writes or collects them; the costed lines, the
reports built on them and the end-customer report are written as tables first, and the invoice
tree keeps its costed lines in the checkpoint folder while it is built.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.jobs.export import FISCAL_YEAR_END, PROFIT_FILTERS, tables
from unitledger.plans import profit as gp
from unitledger.session import checkpoint_dir
from unitledger.sources.sinks import write_table

_CP = PROFIT_FILTERS.currency_precision
_FP = PROFIT_FILTERS.float_precision


def _margins(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Costed lines with their measures and the invoice and line columns named."""
    t = tables(spark, source)
    return gp.gross_profit_lines(
        t.sales_invoice, t.sales_invoice_item, t.item, t.stock_ledger_entry, t.delivery_note,
        t.purchase_invoice, PROFIT_FILTERS, columns=columns,
    )


def _written(table: DataFrame, name: str, folder: str | None) -> DataFrame:
    """Write a result table to ``folder``, or to a new one in the shared folder, and read it back."""
    spark = table.sparkSession
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/unitledger-tables/{name}/{uuid.uuid4().hex}"
    write_table(table, folder, mode="errorifexists")
    return spark.read.schema(table.schema).parquet(folder)


def end_customer_report(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, cost and margin per end customer, not written yet."""
    return gp.profit_by_end_customer(
        _margins(spark, source, "end_customer_cf", "end_customer_name_cf", "customer_group", *gp.LINE_AGE), _CP, _FP
    )


def end_customer_gross_profit(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Revenue, cost and margin per end customer (the flagship report), written as a table."""
    return _written(end_customer_report(spark, source), "end_customer_gross_profit", folder)


def costed_invoice_lines(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Every eligible line with its cost, written once as the table that groupings read."""
    return _written(gp.costed_lines(_margins(spark, source, *gp.COSTED_COLUMNS)), "costed_invoice_lines", folder)


def gross_profit_groupings(spark: SparkSession, source: str) -> DataFrame:
    """All single-key gross-profit reports and their total, from one costing of the lines."""
    return gp.profit_groupings(costed_invoice_lines(spark, source), _CP, _FP)


def gross_profit_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Why gross profit changed from the year before to the fiscal year, per item."""
    return gp.profit_bridge(costed_invoice_lines(spark, source), FISCAL_YEAR_END.year, _CP)


def gross_profit_total_row(spark: SparkSession, source: str) -> DataFrame:
    """The grand total row of the end-customer report."""
    return gp.profit_total(end_customer_report(spark, source), _CP, _FP)


def gross_profit_line_costing(spark: SparkSession, source: str) -> DataFrame:
    """Every eligible line with its cost and the waterfall step that priced it."""
    m = _margins(spark, source, "invoice", "item_code", "warehouse")
    return m.select("line", "invoice", "item_code", "warehouse", "cost_source", *gp.MEASURES)


def _by(dimension: str):
    def job(spark: SparkSession, source: str) -> DataFrame:
        label = gp.DIMENSIONS[dimension][1]
        columns = [dimension, label, *gp.LINE_AGE] if label else [dimension]
        return gp.profit_by_dimension(_margins(spark, source, *columns), dimension, _CP, _FP)

    job.__name__ = f"gross_profit_by_{dimension}"
    job.__doc__ = f"Gross profit per {dimension} over all eligible lines."
    return job


gross_profit_by_item_code = _by("item_code")
gross_profit_by_item_group = _by("item_group")
gross_profit_by_brand = _by("brand")
gross_profit_by_warehouse = _by("warehouse")
gross_profit_by_customer = _by("customer")
gross_profit_by_customer_group = _by("customer_group")
gross_profit_by_territory = _by("territory")
gross_profit_by_project = _by("project")


def gross_profit_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Gross profit per posting month, labelled like ``Jan 2024``."""
    return gp.profit_monthly(_margins(spark, source, *gp.LINE_AGE), _CP, _FP).drop("month_start")


def gross_profit_by_sales_person(spark: SparkSession, source: str) -> DataFrame:
    """Gross profit credited to each sales person (each gets the whole line)."""
    t = tables(spark, source)
    return gp.profit_by_sales_person(_margins(spark, source, *gp.LINE_AGE), t.sales_invoice, _CP, _FP)


def gross_profit_by_payment_term(spark: SparkSession, source: str) -> DataFrame:
    """Revenue and cost weighted by payment-term shares."""
    t = tables(spark, source)
    return gp.profit_by_payment_term(_margins(spark, source, "invoice", "is_return"), t.sales_invoice, _CP)


def invoice_lines(spark: SparkSession, source: str) -> DataFrame:
    """Eligible lines of 'Equipment' items (and subgroups) with their header fields."""
    t = tables(spark, source)
    filters = gp.ProfitFilters(
        company=PROFIT_FILTERS.company,
        from_date=PROFIT_FILTERS.from_date,
        to_date=PROFIT_FILTERS.to_date,
        item_group="Equipment",
    )
    groups = t.tree_node.where(F.col("tree") == "Item Group")
    facts = gp.invoice_lines(t.sales_invoice, t.sales_invoice_item, t.item, filters, groups)
    return facts.select(
        "line", "invoice", "idx", "item_code", "item_group", "warehouse", "qty",
        F.col("base_net_amount").alias("base_amount"), "posting_date", "customer", "end_customer_cf",
        "update_stock", "is_return",
    )


def ledger_unit_cost(spark: SparkSession, source: str) -> DataFrame:
    """Unit cost of each stock voucher line from the running stock value."""
    t = tables(spark, source)
    return gp.ledger_unit_cost(t.stock_ledger_entry, PROFIT_FILTERS.company).select(
        "voucher_type", "voucher_no", "voucher_detail_no", "item_code", "warehouse",
        F.col("unit_cost").cast("decimal(18,6)").alias("unit_cost"),
    )


def last_purchase_rate(spark: SparkSession, source: str) -> DataFrame:
    """Latest purchase rate per item up to the report's end date."""
    t = tables(spark, source)
    return gp.last_purchase_rate(t.purchase_invoice, PROFIT_FILTERS.to_date).select(
        "item_code", F.col("rate").cast("decimal(18,6)").alias("rate")
    )


def valuation_rate_asof(spark: SparkSession, source: str) -> DataFrame:
    """Fallback valuation rate of each invoice line with a warehouse, at its posting time."""
    t = tables(spark, source)
    probes = (
        t.sales_invoice_item.where(F.col("warehouse").isNotNull())
        .select(F.col("name").alias("line"), F.col("parent").alias("invoice"), "item_code", "warehouse")
        .join(
            t.sales_invoice.select(F.col("name").alias("invoice"), "posting_date", "posting_time"), "invoice"
        )
    )
    return gp.valuation_rate_asof(probes, t.stock_ledger_entry).select(
        "line", F.col("valuation_rate").cast("decimal(18,6)").alias("valuation_rate")
    )


def order_delivery_cost(spark: SparkSession, source: str) -> DataFrame:
    """Delivered cost per sales-order line and item."""
    t = tables(spark, source)
    return gp.order_delivery_cost(t.delivery_note).select(
        "sales_order", "so_detail", "item_code", F.col("cost").cast("decimal(18,6)").alias("cost")
    )


def invoice_delivery_link(spark: SparkSession, source: str) -> DataFrame:
    """The delivery line raised against each invoice and item."""
    t = tables(spark, source)
    return gp.invoice_delivery_link(t.delivery_note).select("invoice", "item_code", "dn_detail", "warehouse")


def _lookups(t):
    return gp.cost_lookups(
        t.stock_ledger_entry, t.delivery_note, t.purchase_invoice, t.sales_invoice, t.item,
        PROFIT_FILTERS.company, PROFIT_FILTERS.to_date,
    )


def bundle_cost(spark: SparkSession, source: str) -> DataFrame:
    """Cost of bundle lines from their packed items."""
    m = _margins(spark, source, "invoice", "item_code")
    return m.where(F.col("cost_source") == "packed").select(
        "line", "invoice", "item_code", "qty", "buying_amount"
    )


def net_returns(spark: SparkSession, source: str) -> DataFrame:
    """Invoice lines net of linked returns, with recomputed profit."""
    t = tables(spark, source)
    net = gp.net_returns(_margins(spark, source, "invoice", "idx", "item_code"), t.sales_invoice, t.sales_invoice_item, _CP, _FP)
    return net.select("line", "invoice", "idx", "item_code", *gp.MEASURES)


def profit_invoice_tree(spark: SparkSession, source: str) -> DataFrame:
    """Invoice, line and bundle-component tree of gross profit, newest invoice first."""
    t = tables(spark, source)
    lookups = _lookups(t)
    lines = gp.invoice_tree_lines(t.sales_invoice, t.sales_invoice_item, t.item, lookups, PROFIT_FILTERS)
    return gp.profit_invoice_tree(lines, t.sales_invoice, t.sales_invoice_item, t.item, t.delivery_note, lookups, _CP, _FP)
