"""Where the gross-profit report and the income statement disagree on revenue, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.columns import DEC, is_set, truthy
from unitledger.plans.ledger import INCOME, accounts


def revenue_reconciliation(
    lines: DataFrame, gl: DataFrame, tree_nodes: DataFrame, invoices: DataFrame, start, end
) -> DataFrame:
    """Vouchers whose reported revenue differs from their income in the ledger, per month, with the reason.

    ``lines`` are the report's own (``invoice_lines`` of the profit plan). Both sides are stacked and summed
    per month and voucher, so a voucher that only one side knows needs no outer join. Copies of a ledger entry
    count once. The first reason that holds is given: no such invoice, not submitted, a return against
    another invoice, an opening invoice, income in another finance book only, or else the amount.
    """
    inside = F.col("posting_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    month = F.trunc("posting_date", "month").alias("month")
    reported = lines.where(inside).select(
        month, F.col("invoice").alias("voucher_no"), F.col("base_net_amount").alias("report"), F.lit(0).alias("ledger"), F.lit(False).alias("other_book")
    )
    income = accounts(tree_nodes).where(F.col("root_type") == INCOME).select(F.col("name").alias("account"))
    entries = gl.where(inside & ~truthy("is_cancelled") & ~truthy("is_closing")).dropDuplicates(["name"]).join(income, "account")
    no_book = F.col("finance_book").isNull()
    booked = entries.select(
        month, "voucher_no", F.lit(0).alias("report"), F.when(no_book, F.col("credit") - F.col("debit")).otherwise(0).alias("ledger"), (~no_book).alias("other_book")
    )
    sums = (
        reported.unionByName(booked)
        .groupBy("month", "voucher_no")
        .agg(F.sum("report").alias("report"), F.sum("ledger").alias("ledger"), F.bool_or("other_book").alias("other_book"))
        .withColumn("other_book", F.bool_or("other_book").over(Window.partitionBy("voucher_no")))
        .where(F.col("report") != F.col("ledger"))
    )
    heads = invoices.select(F.col("name").alias("voucher_no"), "docstatus", "return_against", "is_opening", F.lit(True).alias("found"))
    reason = (
        F.when(F.col("found").isNull(), "no_invoice")
        .when(F.col("docstatus") != 1, "not_submitted")
        .when(is_set("return_against"), "linked_return")
        .when(~F.col("is_opening").eqNullSafe(F.lit("No")), "opening")
        .when(F.col("other_book"), "other_book")
        .otherwise("amount")
    )
    return sums.join(heads, "voucher_no", "left").select(
        "month", "voucher_no", reason.alias("reason"), F.col("report").cast(DEC).alias("report_revenue"),
        F.col("ledger").cast(DEC).alias("ledger_income"), (F.col("report") - F.col("ledger")).cast(DEC).alias("difference"),
    )
