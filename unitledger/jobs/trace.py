"""Serial-number trace jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.jobs.export import tables
from unitledger.plans import trace as tr


def _mentions(t):
    return tr.serial_mentions(t.sales_invoice, t.sales_invoice_item, t.delivery_note)


def serial_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Every voucher that mentions serial text."""
    return _mentions(tables(spark, source))


def match_serials_contains(spark: SparkSession, source: str) -> DataFrame:
    """Vouchers whose serial text contains a serial anywhere (case-insensitive)."""
    t = tables(spark, source)
    return tr.match_serials(t.serial_no, _mentions(t), "contains")


def match_serials_token(spark: SparkSession, source: str) -> DataFrame:
    """Vouchers whose serial text lists a serial as a whole token (case-insensitive)."""
    t = tables(spark, source)
    return tr.match_serials(t.serial_no, _mentions(t), "token")


def serial_no_warranty_details(spark: SparkSession, source: str) -> DataFrame:
    """Each mentioned serial's warranty dates and installation beside every voucher that mentions it."""
    t = tables(spark, source)
    mentions = _mentions(t)
    return tr.serial_trace(t.serial_no, tr.match_serials(t.serial_no, mentions, "contains"), mentions)
