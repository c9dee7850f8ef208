"""Recall-campaign jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.jobs.export import AS_OF, SETTINGS, tables
from unitledger.plans import campaign as cp


def campaign_violations(spark: SparkSession, source: str) -> DataFrame:
    """Repeated serials and unfinished members in campaigns."""
    return cp.campaign_violations(tables(spark, source).service_doc)


def campaign_hours(spark: SparkSession, source: str) -> DataFrame:
    """Template labour hours per campaign."""
    return cp.campaign_hours(tables(spark, source).service_doc)


def create_campaign_forms(spark: SparkSession, source: str) -> DataFrame:
    """Open completion forms for campaign members without one."""
    t = tables(spark, source)
    return cp.create_campaign_forms(t.service_doc, t.serial_no, t.installation_note, t.party, AS_OF)


def sync_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Campaign members refreshed from their forms and serials."""
    t = tables(spark, source)
    return cp.sync_campaign(t.service_doc, t.serial_no)


def campaign_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Draft labour-invoice lines for submitted campaign forms."""
    t = tables(spark, source)
    return cp.campaign_invoices(t.service_doc, t.party)


def campaign_material_issues(spark: SparkSession, source: str) -> DataFrame:
    """Draft material-issue lines for parts used on campaign forms."""
    t = tables(spark, source)
    return cp.campaign_material_issues(t.service_doc, t.item, SETTINGS)


def form_status(spark: SparkSession, source: str) -> DataFrame:
    """Status of each campaign completion form from its linked vouchers."""
    return cp.form_status(tables(spark, source).service_doc)


def form_settlement(spark: SparkSession, source: str) -> DataFrame:
    """Whether every voucher linked to a form is submitted."""
    t = tables(spark, source)
    return cp.form_settlement(t.service_doc, t.purchase_invoice, t.stock_entry)


def _without_uninstalled_members(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the members whose unit is no longer installed anywhere."""
    t = tables(spark, source)
    return cp.remove_campaign_members(t.service_doc, cp.uninstalled_members(t.service_doc, t.serial_no))


def remove_campaign_members(spark: SparkSession, source: str) -> DataFrame:
    """Campaign members left after removing uninstalled units, whose draft forms go too."""
    return _without_uninstalled_members(spark, source)[0]


def deleted_campaign_forms(spark: SparkSession, source: str) -> DataFrame:
    """Draft forms deleted because their uninstalled members are removed."""
    return _without_uninstalled_members(spark, source)[1]


def blocked_member_removals(spark: SparkSession, source: str) -> DataFrame:
    """Uninstalled members that stay in their campaign because their form is submitted."""
    return _without_uninstalled_members(spark, source)[2]


def recall_campaign_cost(spark: SparkSession, source: str) -> DataFrame:
    """Billed labour and issued material of every recall campaign, in total and per repaired unit."""
    t = tables(spark, source)
    return cp.recall_campaign_cost(t.service_doc, t.purchase_invoice, t.stock_entry)


def campaign_progress(spark: SparkSession, source: str) -> DataFrame:
    """Members, forms by state, settled forms and finished share of every recall campaign."""
    t = tables(spark, source)
    return cp.campaign_progress(t.service_doc, t.purchase_invoice, t.stock_entry)
