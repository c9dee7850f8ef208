"""Service-billing jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.jobs.export import AS_OF, SETTINGS, tables
from unitledger.plans import service as sv


def enrich_service(spark: SparkSession, source: str) -> DataFrame:
    """Warranty and paid service records completed with serial, warranty and installation data."""
    t = tables(spark, source)
    records = sv.of_type(t.service_doc, sv.SERVICE_RECORD, sv.PAID_SERVICE)
    return sv.enrich_service(records, t.serial_no, t.installation_note, AS_OF)


def standard_job_hours(spark: SparkSession, source: str) -> DataFrame:
    """Job lines with standard repair hours and flags for non-job codes."""
    t = tables(spark, source)
    return sv.standard_job_hours(t.service_doc, t.item, t.tree_node, SETTINGS.job_codes_item_group)


def labour_totals(spark: SparkSession, source: str) -> DataFrame:
    """Total hours and labour cost of each warranty service record and campaign form."""
    t = tables(spark, source)
    return sv.labour_totals(t.service_doc, t.party)


def service_violations(spark: SparkSession, source: str) -> DataFrame:
    """Rule breaks on service documents."""
    t = tables(spark, source)
    return sv.service_violations(t.service_doc, t.party, t.item, SETTINGS)


def claim_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Draft purchase-invoice lines repaying suppliers for covered warranty work."""
    t = tables(spark, source)
    return sv.claim_invoices(t.service_doc, t.party, t.item, SETTINGS)


def warranty_part_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Draft delivery lines of free parts for covered warranty repairs."""
    t = tables(spark, source)
    return sv.warranty_part_deliveries(t.service_doc, t.party, SETTINGS)


def paid_service_totals(spark: SparkSession, source: str) -> DataFrame:
    """Hours and billed labour cost of paid services."""
    t = tables(spark, source)
    return sv.paid_service_totals(t.service_doc, t.party, t.item, SETTINGS)


def paid_service_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Draft delivery lines billing paid services to the end customer."""
    t = tables(spark, source)
    return sv.paid_service_deliveries(t.service_doc, t.party, t.item, SETTINGS)


def route_income_account(spark: SparkSession, source: str) -> DataFrame:
    """Invoice lines of paid services moved to the after-sales income account."""
    t = tables(spark, source)
    return sv.route_income_account(t.sales_invoice, t.sales_invoice_item, SETTINGS.after_sales_income_account)


def claim_supplier_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Claims whose supplier differs from their service record, or whose record is missing."""
    t = tables(spark, source)
    return sv.claim_supplier_mismatches(t.purchase_invoice, t.service_doc)


def warranty_cost_by_item(spark: SparkSession, source: str) -> DataFrame:
    """Warranty labour and part repayments per repaired item, brand and month."""
    t = tables(spark, source)
    claims = sv.claim_invoices(t.service_doc, t.party, t.item, SETTINGS)
    return sv.warranty_cost_by_item(claims, t.service_doc, t.serial_no, t.item, SETTINGS)


def supplier_claim_summary(spark: SparkSession, source: str) -> DataFrame:
    """Warranty claims, repaid hours and amounts per repairing supplier and month."""
    t = tables(spark, source)
    claims = sv.claim_invoices(t.service_doc, t.party, t.item, SETTINGS)
    return sv.supplier_claim_summary(claims, SETTINGS)


def serial_service_history(spark: SparkSession, source: str) -> DataFrame:
    """Submitted service documents of every serial, oldest first, with hours and labour cost."""
    t = tables(spark, source)
    return sv.serial_service_history(t.service_doc, t.party, t.item, SETTINGS)
