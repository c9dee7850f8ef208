"""Income and expense statements from the general ledger.

Entries are reduced once to monthly balances per leaf account; everything else
(tree roll-up, accumulation, the focused statement, the summary) works on those
balances, which are bounded by accounts x months rather than by entries.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.columns import DEC, truthy
from unitledger.operators.trees import tree_descendants

INCOME = "Income"
EXPENSE = "Expense"


def _date(value) -> Column:
    return F.lit(value).cast("date")


def month_starts(start: dt.date, end: dt.date) -> Column:
    """Array of the first days of the months from ``start`` to ``end``."""
    return F.sequence(F.trunc(_date(start), "month"), F.trunc(_date(end), "month"), F.expr("INTERVAL 1 MONTH"))


def accounts(tree_nodes: DataFrame) -> DataFrame:
    return tree_nodes.where(F.col("tree") == "Account")


def account_period_balances(
    gl: DataFrame,
    tree_nodes: DataFrame,
    start: dt.date,
    end: dt.date,
    company: str | None = None,
    projects: list[str] | None = None,
    finance_book: str | None = None,
    include_default_book: bool = True,
) -> DataFrame:
    """Monthly balance per leaf account of the income and expense sides.

    Repeated copies of an entry (same ``name``) count once. Cancelled and
    period-closing entries are skipped. Without a finance book only entries
    without a book count; with one, that book's entries (and unbooked ones when
    ``include_default_book``). Income is credit - debit, expense debit - credit.
    """
    g = gl.where(
        ~truthy("is_cancelled")
        & ~truthy("is_closing")
        & (F.col("posting_date") >= _date(start))
        & (F.col("posting_date") <= _date(end))
    )
    if company is not None:
        g = g.where(F.col("company") == company)
    if projects:
        g = g.where(F.col("project").isin(projects))
    if finance_book is None:
        g = g.where(F.col("finance_book").isNull())
    elif include_default_book:
        g = g.where(F.col("finance_book").isNull() | (F.col("finance_book") == finance_book))
    else:
        g = g.where(F.col("finance_book") == finance_book)
    g = g.select("name", "account", "posting_date", "debit", "credit").dropDuplicates(["name"])
    acc = accounts(tree_nodes).where(F.col("root_type").isin(INCOME, EXPENSE)).select(
        F.col("name").alias("account"), "root_type"
    )
    j = g.join(acc, "account")
    signed = F.when(F.col("root_type") == INCOME, F.col("credit") - F.col("debit")).otherwise(
        F.col("debit") - F.col("credit")
    )
    return (
        j.groupBy("account", "root_type", F.trunc("posting_date", "month").alias("period_start"))
        .agg(F.sum(signed).alias("amount"))
        .select("account", "root_type", "period_start", F.col("amount").cast(DEC).alias("amount"))
    )


def account_rollup(balances: DataFrame, tree_nodes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every income and expense node of the account tree per month, with the
    total of itself and all its descendants; nodes that are zero in every month
    are dropped. ``indent`` is the depth below the root.
    """
    tree = accounts(tree_nodes)
    acc = tree.where(F.col("root_type").isin(INCOME, EXPENSE))
    # The closure walks the whole account tree, so a node with a missing root
    # type still links its children to their ancestors.
    closure = tree_descendants(tree)
    depth = closure.groupBy("node").agg(F.max("depth").cast("int").alias("indent"))
    rolled = (
        closure.join(balances.withColumnRenamed("account", "node"), "node")
        .groupBy("ancestor", "period_start")
        .agg(F.sum("amount").alias("amount"))
        .withColumnRenamed("ancestor", "account")
    )
    grid = acc.select(F.col("name").alias("account"), "parent_node").withColumn(
        "period_start", F.explode(month_starts(start, end))
    )
    full = grid.join(rolled, ["account", "period_start"], "left").withColumn(
        "amount", F.coalesce(F.col("amount"), F.lit(0)).cast(DEC)
    )
    w = Window.partitionBy("account")
    kept = full.withColumn("_peak", F.max(F.abs(F.col("amount"))).over(w)).where(F.col("_peak") != 0)
    return kept.join(depth.withColumnRenamed("node", "account"), "account").select(
        "account", "parent_node", "indent", "period_start", "amount"
    )


def accumulate_periods(balances: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Running balance per account over a dense month grid, with no reset."""
    keys = balances.select("account").distinct()
    grid = keys.withColumn("period_start", F.explode(month_starts(start, end)))
    full = grid.join(balances.select("account", "period_start", "amount"), ["account", "period_start"], "left")
    w = Window.partitionBy("account").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(
        "account",
        "period_start",
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).over(w).cast(DEC).alias("amount"),
    )


def _series_rows(income: DataFrame, expense: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Income, expense and net per month on a dense grid; idle months are 0."""
    inc = income.groupBy("period_start").agg(F.sum("amount").alias("income"))
    exp = expense.groupBy("period_start").agg(F.sum("amount").alias("expense"))
    spark = income.sparkSession
    months = spark.range(1).select(F.explode(month_starts(start, end)).alias("period_start"))
    j = months.join(inc, "period_start", "left").join(exp, "period_start", "left")
    i = F.coalesce(F.col("income"), F.lit(0))
    e = F.coalesce(F.col("expense"), F.lit(0))
    rows = F.array(
        F.struct(F.lit("Income").alias("series"), i.cast(DEC).alias("amount")),
        F.struct(F.lit("Expense").alias("series"), e.cast(DEC).alias("amount")),
        F.struct(F.lit("Net").alias("series"), (i - e).cast(DEC).alias("amount")),
    )
    return j.select("period_start", F.inline(rows)).select("series", "period_start", "amount")


def account_focus(
    balances: DataFrame, income_account: str | None, expense_account: str | None, tree_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The balances of each side reduced to its chosen account and all accounts
    below it (all of the side when none is chosen)."""
    closure = tree_descendants(accounts(tree_nodes))

    def within(side: DataFrame, account: str) -> DataFrame:
        return side.join(closure.where(F.col("ancestor") == account).select(F.col("node").alias("account")), "account", "left_semi")

    inc = balances.where(F.col("root_type") == INCOME)
    exp = balances.where(F.col("root_type") == EXPENSE)
    if income_account is not None:
        inc = within(inc, income_account)
    if expense_account is not None:
        exp = within(exp, expense_account)
    return inc, exp


def revenue_vs_cogs(
    balances: DataFrame,
    tree_nodes: DataFrame,
    start: dt.date,
    end: dt.date,
    income_account: str | None = None,
    expense_account: str | None = None,
) -> DataFrame:
    """Income, expense and net per month.

    With chosen accounts, each side is that account's amounts (cost of goods
    sold against sales), a group account's being those of all accounts below it;
    without, the side totals over all accounts.
    """
    inc, exp = account_focus(balances, income_account, expense_account, tree_nodes)
    return _series_rows(inc, exp, start, end)


def statement_summary(statement: DataFrame, accumulated: bool = False) -> DataFrame:
    """Overall amount of each series: the sum of its periods, or the last period
    when the statement is accumulated."""
    if accumulated:
        agg = F.max_by("amount", "period_start")
    else:
        agg = F.sum("amount")
    return statement.groupBy("series").agg(agg.cast(DEC).alias("amount"))


def _months(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months from ``start`` to ``end``."""
    months = [start.replace(day=1)]
    while (following := (months[-1] + dt.timedelta(days=31)).replace(day=1)) <= end:
        months.append(following)
    return months


def focused_tree(tree: DataFrame, closure: DataFrame, side: str, chosen: str | None) -> DataFrame:
    """The accounts that a statement shows of one side, with the account whose amounts each one has (``basis``).

    Without a chosen account that is the side's whole tree. With one, the tree is rewritten around it:
    the topmost account above it and the account itself remain, both with the chosen account's amounts.
    """
    if chosen is None:
        nodes = tree.where(F.col("root_type") == side).select(F.col("name").alias("node"), F.col("parent_node").alias("parent_account"))
        return closure.join(nodes, "node").groupBy(F.col("node").alias("account"), "parent_account").agg(
            F.max("depth").alias("indent"), F.first("node").alias("basis")
        )
    above = closure.where(F.col("node") == chosen).groupBy(F.col("node").alias("basis")).agg(F.max_by("ancestor", "depth").alias("top"))
    no_parent = F.lit(None).cast("string")
    topmost = above.select(F.col("top").alias("account"), no_parent.alias("parent_account"), F.lit(0).alias("indent"), "basis")
    itself = above.where("top != basis").select(
        F.col("basis").alias("account"), F.col("top").alias("parent_account"), F.lit(1).alias("indent"), "basis"
    )
    return topmost.unionByName(itself)


def income_statement_by_account(
    balances: DataFrame,
    tree_nodes: DataFrame,
    start: dt.date,
    end: dt.date,
    income_account: str | None = None,
    expense_account: str | None = None,
) -> DataFrame:
    """Income and expense statement: one row per account, one column per month and their total.

    An account includes those below it. A side without a chosen account shows every account that has
    a month other than zero; a side with one is reduced to it as in :func:`focused_tree`.
    ``Total Income``, ``Total Expense`` and ``Net`` follow from what the sides show.
    """
    tree = accounts(tree_nodes)
    closure = tree_descendants(tree)
    rolled = closure.join(balances.withColumnRenamed("account", "node"), "node").select(
        F.col("ancestor").alias("basis"), "period_start", "amount"
    )
    amounts, shown = [rolled], []
    for side, chosen, sign in ((INCOME, income_account, 1), (EXPENSE, expense_account, -1)):
        whole = balances.where(F.col("root_type") == side) if chosen is None else rolled.where(F.col("basis") == chosen)
        amounts.append(whole.select(F.lit(f"Total {side}").alias("basis"), "period_start", "amount"))
        amounts.append(whole.select(F.lit("Net").alias("basis"), "period_start", (F.col("amount") * sign).alias("amount")))
        rows = focused_tree(tree, closure, side, chosen)
        shown.append(rows.withColumns({"root_type": F.lit(side), "_always": F.lit(chosen is not None)}))
    totals = F.array(*[
        F.struct(F.lit(name).alias("account"), F.lit(side).cast("string").alias("root_type"))
        for name, side in (("Total Income", INCOME), ("Total Expense", EXPENSE), ("Net", None))
    ])
    shown.append(
        balances.sparkSession.range(1).select(F.inline(totals)).select(
            "account", F.lit(None).cast("string").alias("parent_account"), F.lit(0).alias("indent"),
            F.col("account").alias("basis"), "root_type", F.lit(True).alias("_always"),
        )
    )
    months = {m.strftime("%b_%Y").lower(): m for m in _months(start, end)}
    sums = [F.sum(F.when(F.col("period_start") == _date(m), F.col("amount"))).alias(name) for name, m in months.items()]
    wide = reduce(DataFrame.unionByName, amounts).groupBy("basis").agg(*sums, F.sum("amount").alias("total"))
    moved = reduce(Column.__or__, [F.coalesce(F.col(m) != 0, F.lit(False)) for m in months])
    statement = reduce(DataFrame.unionByName, shown).join(wide, "basis", "left").where(F.col("_always") | moved)
    return statement.select(
        "account", "parent_account", "root_type", F.col("indent").cast("int").alias("indent"),
        *[F.coalesce(F.col(m), F.lit(0)).cast(DEC).alias(m) for m in (*months, "total")],
    )


def statement_wide(rollup: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The account tree of :func:`account_rollup` with one column per month
    (``yyyy_MM``) and their ``total``."""
    months = [m.strftime("%Y_%m") for m in _months(start, end)]
    keys = ["account", "parent_node", "indent"]
    sums = [F.sum(F.when(F.date_format("period_start", "yyyy_MM") == m, F.col("amount"))).cast(DEC).alias(m) for m in months]
    return rollup.groupBy(*keys).agg(*sums, F.sum("amount").cast(DEC).alias("total"))


def present_in_currency(
    gl: DataFrame, rates: DataFrame, currency: str, as_of, company_currency: str | None = None
) -> DataFrame:
    """Ledger amounts converted to ``currency`` at the latest rate on or before ``as_of``.

    ``rates`` holds (from_currency, to_currency, date, exchange_rate). Entries
    carry their company's currency in ``currency`` or ``company_currency``
    applies to all. The rate table is reduced to one row per currency pair
    before the join.
    """
    latest = (
        rates.where((F.col("to_currency") == currency) & (F.col("date") <= _date(as_of)))
        .groupBy("from_currency")
        .agg(F.max_by("exchange_rate", "date").alias("exchange_rate"))
    )
    src = gl if "currency" in gl.columns else gl.withColumn("currency", F.lit(company_currency))
    j = src.join(latest.withColumnRenamed("from_currency", "currency"), "currency", "left")
    rate = F.when(F.col("currency") == currency, F.lit(1)).otherwise(F.col("exchange_rate"))
    return j.withColumns(
        {
            "debit_in_currency": (F.col("debit") * rate).cast(DEC),
            "credit_in_currency": (F.col("credit") * rate).cast(DEC),
            "presentation_currency": F.lit(currency),
        }
    ).drop("exchange_rate")
