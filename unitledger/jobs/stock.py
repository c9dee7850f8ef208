"""Stock jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.jobs.export import (
    ALTERNATE_UOM,
    AS_OF,
    FISCAL_YEAR_END,
    FISCAL_YEAR_START,
    HOT_ITEM,
    STOCK_FROM,
    STOCK_TO,
    VARIANT_ATTRIBUTES,
    tables,
)
from unitledger.plans import stock as st


def item_shortage_report(spark: SparkSession, source: str) -> DataFrame:
    """Items at or below safety stock per item and warehouse, lowest ratio first."""
    t = tables(spark, source)
    return st.item_shortage(t.item, st.bin_quantities(t.stock_ledger_entry))


def stock_balance(spark: SparkSession, source: str) -> DataFrame:
    """Opening, in, out and closing stock per item and warehouse for the first half of 2024."""
    t = tables(spark, source)
    return st.stock_balance(t.stock_ledger_entry, STOCK_FROM, STOCK_TO)


def stock_balance_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Quarterly opening and closing stock of the fiscal year."""
    t = tables(spark, source)
    return st.stock_balance_by_period(t.stock_ledger_entry, FISCAL_YEAR_START, FISCAL_YEAR_END, "Quarterly")


def stock_balance_wide(spark: SparkSession, source: str) -> DataFrame:
    """Quarterly balances as one row per item and warehouse."""
    t = tables(spark, source)
    return st.stock_balance_wide(t.stock_ledger_entry, FISCAL_YEAR_START, FISCAL_YEAR_END, "Quarterly")


def stock_year_report(spark: SparkSession, source: str) -> DataFrame:
    """Quarterly opening and closing balances beside the whole-year measures of the fiscal year."""
    return st.stock_year_report(tables(spark, source).stock_ledger_entry, FISCAL_YEAR_START, FISCAL_YEAR_END)


def stock_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Expected monthly demand per item and warehouse for the half-year after the as-of date."""
    return st.stock_demand_forecast(tables(spark, source).stock_ledger_entry, AS_OF)


def stock_ageing(spark: SparkSession, source: str) -> DataFrame:
    """First-in-first-out age of remaining stock at the as-of date."""
    t = tables(spark, source)
    return st.stock_ageing(t.stock_ledger_entry, AS_OF)


def hot_item_stock_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Running quantity and value after every ledger entry of the busiest item."""
    t = tables(spark, source)
    return st.stock_timeline(t.stock_ledger_entry, HOT_ITEM)


def stock_in_uom(spark: SparkSession, source: str) -> DataFrame:
    """Half-year stock balances with quantities also expressed in boxes."""
    t = tables(spark, source)
    conversions = t.item_detail.select("item_code", F.inline("uoms"))
    return st.stock_in_uom(st.stock_balance(t.stock_ledger_entry, STOCK_FROM, STOCK_TO), conversions, ALTERNATE_UOM)


def stock_variant_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Half-year stock balances with one column per variant attribute."""
    t = tables(spark, source)
    attributes = t.item_detail.select("item_code", F.inline("attributes"))
    balances = st.stock_balance(t.stock_ledger_entry, STOCK_FROM, STOCK_TO)
    return st.stock_variant_attributes(balances, attributes, list(VARIANT_ATTRIBUTES))
