"""General-ledger statement jobs over an export folder (calendar year 2024, monthly)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.jobs.export import (
    COMPANY_CURRENCY,
    DIRECT_EXPENSE_ACCOUNT,
    FISCAL_YEAR_END,
    FISCAL_YEAR_START,
    FOCUS_EXPENSE_ACCOUNT,
    FOCUS_INCOME_ACCOUNT,
    PRESENTATION_CURRENCY,
    PROFIT_FILTERS,
    tables,
)
from unitledger.plans import ledger as lg
from unitledger.plans import reconciliation as rc
from unitledger.plans.profit import invoice_lines


def _balances(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return lg.account_period_balances(t.gl_entry, t.tree_node, FISCAL_YEAR_START, FISCAL_YEAR_END)


def account_period_balances(spark: SparkSession, source: str) -> DataFrame:
    """Monthly income and expense balance per leaf account."""
    return _balances(spark, source)


def account_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Account tree with each node's monthly totals including descendants."""
    t = tables(spark, source)
    return lg.account_rollup(_balances(spark, source), t.tree_node, FISCAL_YEAR_START, FISCAL_YEAR_END)


def accumulate_periods(spark: SparkSession, source: str) -> DataFrame:
    """Running account balances over the twelve months."""
    return lg.accumulate_periods(_balances(spark, source), FISCAL_YEAR_START, FISCAL_YEAR_END)


def revenue_vs_cogs(spark: SparkSession, source: str) -> DataFrame:
    """Sales income against cost of goods sold, with net, per month."""
    return lg.revenue_vs_cogs(
        _balances(spark, source), tables(spark, source).tree_node, FISCAL_YEAR_START, FISCAL_YEAR_END,
        FOCUS_INCOME_ACCOUNT, FOCUS_EXPENSE_ACCOUNT,
    )


def revenue_vs_expense_statement(spark: SparkSession, source: str) -> DataFrame:
    """All income against all expense, with net, per month."""
    return lg.revenue_vs_cogs(_balances(spark, source), tables(spark, source).tree_node, FISCAL_YEAR_START, FISCAL_YEAR_END)


def account_statement_by_month(spark: SparkSession, source: str) -> DataFrame:
    """The income and expense accounts as a tree with one column per month."""
    return lg.statement_wide(account_rollup(spark, source), FISCAL_YEAR_START, FISCAL_YEAR_END)


def income_statement_by_account(spark: SparkSession, source: str) -> DataFrame:
    """The year's statement with one row per account and one column per month, its expenses focused on direct ones."""
    t = tables(spark, source)
    return lg.income_statement_by_account(
        _balances(spark, source), t.tree_node, FISCAL_YEAR_START, FISCAL_YEAR_END, expense_account=DIRECT_EXPENSE_ACCOUNT
    )


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Every voucher of the year on which the gross-profit report and the income statement disagree, with the reason."""
    t = tables(spark, source)
    lines = invoice_lines(t.sales_invoice, t.sales_invoice_item, t.item, PROFIT_FILTERS)
    return rc.revenue_reconciliation(lines, t.gl_entry, t.tree_node, t.sales_invoice, FISCAL_YEAR_START, FISCAL_YEAR_END)


def statement_summary(spark: SparkSession, source: str) -> DataFrame:
    """Income, expense and net of the whole year."""
    return lg.statement_summary(revenue_vs_expense_statement(spark, source))


def present_in_currency(spark: SparkSession, source: str) -> DataFrame:
    """Every ledger entry presented in another currency at the latest rate by year end."""
    t = tables(spark, source)
    entries = t.gl_entry.dropDuplicates(["name"])
    return lg.present_in_currency(entries, t.currency_exchange, PRESENTATION_CURRENCY, FISCAL_YEAR_END, COMPANY_CURRENCY)
