"""Reliability and warranty-outlook jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.jobs.export import AS_OF, FISCAL_YEAR_END, tables
from unitledger.plans import reliability as rl


def claims_by_months_in_service(spark: SparkSession, source: str) -> DataFrame:
    """Warranty claims per item by months since installation, against the units in service that long."""
    t = tables(spark, source)
    units = rl.installed_units(t.serial_no, t.installation_note, FISCAL_YEAR_END)
    return rl.claims_by_months_in_service(units, t.service_doc, FISCAL_YEAR_END)


def warranty_reserve(spark: SparkSession, source: str) -> DataFrame:
    """Money to set aside per item for warranty claims still to come at the end of the fiscal year."""
    t = tables(spark, source)
    units = rl.installed_units(t.serial_no, t.installation_note, FISCAL_YEAR_END)
    claims = rl.claims_by_months_in_service(units, t.service_doc, FISCAL_YEAR_END)
    return rl.warranty_reserve(units, claims, rl.cost_per_claim(t.service_doc, t.purchase_invoice), FISCAL_YEAR_END)


def warranty_expiry_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Installed serials whose parts or labour warranty ends, per month ahead, item and end customer."""
    return rl.warranty_expiry_calendar(tables(spark, source).serial_no, AS_OF)


def warranty_hours_remaining(spark: SparkSession, source: str) -> DataFrame:
    """Warranty hours left on each serial by its latest meter reading."""
    t = tables(spark, source)
    return rl.warranty_hours_remaining(t.serial_no, t.service_doc, t.service_diagnosis)
