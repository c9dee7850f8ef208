"""What the fields of service documents, campaigns and installation notes must hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.rules import FieldRule, rule_violations
from unitledger.plans.service import CAMPAIGN, CAMPAIGN_FORM, PAID_SERVICE, SERVICE_RECORD
from unitledger.plans.warranty import EXPIRED, UNDER

INSTALLATION_NOTE = "Installation Note"
UNIT_DOCUMENTS = (SERVICE_RECORD, PAID_SERVICE, CAMPAIGN_FORM)
FORM_STATES = ("Open", "In Progress", "Finished")

SERVICE_RULES = [
    FieldRule("serial_no", UNIT_DOCUMENTS),
    FieldRule("issue_description", UNIT_DOCUMENTS),
    FieldRule("service_by_supplier", (SERVICE_RECORD,)),
    FieldRule("consumed_heater_hours", (SERVICE_RECORD, PAID_SERVICE)),
    FieldRule("item_name", (CAMPAIGN_FORM,)),
    FieldRule("dc_campaign", (CAMPAIGN_FORM,)),
    FieldRule("default_parts_issue_warehouse", (CAMPAIGN_FORM,), when="size(part_lines) > 0"),
    FieldRule("description", (CAMPAIGN,)),
    FieldRule("status", (CAMPAIGN, CAMPAIGN_FORM)),
    FieldRule("job_lines.job_code"),
    FieldRule("job_lines.hours"),
    FieldRule("part_lines.item"),
    FieldRule("part_lines.qty"),
    FieldRule("parts_warranty_status", allowed=(UNDER, EXPIRED)),
    FieldRule("labor_warranty_status", allowed=(UNDER, EXPIRED)),
    FieldRule("status", (CAMPAIGN,), allowed=("Active", "Complete")),
    FieldRule("status", (CAMPAIGN_FORM,), allowed=FORM_STATES),
    FieldRule("members.status", (CAMPAIGN,), allowed=FORM_STATES),
]

INSTALLATION_RULES = [
    FieldRule("installed_by_supplier_cf"),
    FieldRule("truck_vin_cf"),
    FieldRule("supplier_location_cf", when="installed_by_supplier_cf != ''"),
    FieldRule("checklist.activity"),
]


def field_rule_violations(docs: DataFrame, diagnoses: DataFrame, notes: DataFrame) -> DataFrame:
    """Missing required values and values outside the declared choices on drafts and submitted documents.

    Meter readings come from the workshop's diagnosis; a service without one lacks them.
    """
    live = F.col("docstatus").isin(0, 1)
    services = docs.where(live).join(diagnoses.select("name", "consumed_heater_hours"), "name", "left")
    installations = notes.where(live).withColumn("doctype", F.lit(INSTALLATION_NOTE))
    return rule_violations(services, SERVICE_RULES).unionByName(rule_violations(installations, INSTALLATION_RULES))
