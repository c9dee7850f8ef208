"""Recall campaigns: members, completion forms and their vouchers.

A campaign lists serials (its members) and a template of parts and jobs. Each
member gets a completion form; a submitted form yields a labour invoice for the
repairer and a material issue for the parts. Members are a campaign's child
rows, so per-campaign checks run on exploded members keyed by
(campaign, serial), never on one campaign's members gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.config import Settings
from unitledger.functions.columns import DEC, is_set, lines_total, ratio_or_zero, rounded
from unitledger.operators.documents import violations
from unitledger.plans.service import CAMPAIGN, CAMPAIGN_FORM, of_type, supplier_rates
from unitledger.plans.warranty import status_on

FINISHED = "Finished"


def campaign_members(docs: DataFrame) -> DataFrame:
    """One row per member of each campaign, with the campaign's status."""
    return of_type(docs, CAMPAIGN).select(
        F.col("name").alias("campaign"), F.col("status").alias("campaign_status"), F.inline("members")
    )


def campaign_violations(docs: DataFrame) -> DataFrame:
    """``repeated_serial`` for the second and later members (by idx) with the same
    serial in a campaign; ``unfinished`` for members of a ``Complete`` campaign
    whose status is not ``Finished`` (missing included). Detail is the serial."""
    m = campaign_members(docs)
    w = Window.partitionBy("campaign", "serial_no").orderBy("idx")
    repeated = m.withColumn("_n", F.row_number().over(w)).where(F.col("_n") > 1).select(
        F.col("campaign").alias("name"), "idx", F.lit("repeated_serial").alias("rule"), F.col("serial_no").alias("detail")
    )
    unfinished = m.where((F.col("campaign_status") == "Complete") & ~F.col("status").eqNullSafe(F.lit(FINISHED))).select(
        F.col("campaign").alias("name"), "idx", F.lit("unfinished").alias("rule"), F.col("serial_no").alias("detail")
    )
    return violations(repeated.unionByName(unfinished), CAMPAIGN)


def campaign_hours(docs: DataFrame) -> DataFrame:
    """Template labour hours per campaign (0 without job lines)."""
    hours = F.aggregate(
        F.coalesce(F.col("job_lines"), F.array()),
        F.lit(0).cast(DEC),
        lambda acc, j: (acc + F.coalesce(j["hours"], F.lit(0))).cast(DEC),
    )
    return of_type(docs, CAMPAIGN).select("name", hours.alias("total_hours"))


def create_campaign_forms(
    docs: DataFrame, serials: DataFrame, notes: DataFrame, parties: DataFrame, as_of
) -> DataFrame:
    """Open completion forms for campaign members that have a serial and no form.

    A form is named ``{campaign}-{serial}`` and carries the serial's item, end
    customer, expiries, hours and their status on ``as_of``; the installation
    note's VIN and truck; the note's customer, else the serial's; and the
    campaign's description, warehouse, hours, parts and jobs. Forms that already
    exist are not made again, so a rerun adds nothing.
    """
    camp = of_type(docs, CAMPAIGN).select(
        F.col("name").alias("campaign"), F.col("description").alias("issue_description"),
        "default_parts_issue_warehouse", "total_srt_hours", "job_lines", "part_lines", "members",
    )
    members = camp.select(
        "campaign", "issue_description", "default_parts_issue_warehouse", "total_srt_hours", "job_lines",
        "part_lines", F.inline("members"),
    ).where(is_set("serial_no") & ~is_set("dc_campaign_completion_form"))
    members = members.dropDuplicates(["campaign", "serial_no"])
    sn = serials.select(
        F.col("name").alias("serial_no"), F.col("item_name").alias("sn_item_name"),
        F.col("end_customer_cf").alias("end_customer"), F.col("customer").alias("sn_customer"),
        F.col("parts_warranty_expiry_date_cf").alias("parts_warranty_expiry_date"),
        F.col("labor_warranty_expiry_date_cf").alias("labor_warranty_expiry_date"),
        F.col("total_heater_hours_cf").alias("heater_hours"), F.col("total_warranty_hours_cf").alias("total_warranty_hours"),
        F.col("installation__note_cf").alias("note"),
    )
    nn = notes.select(
        F.col("name").alias("note"), F.col("truck_vin_cf").alias("truck_vin"),
        F.col("truck_number_cf").alias("truck_number"), F.col("customer").alias("note_customer"),
    )
    names = parties.select(F.col("name").alias("end_customer"), F.col("party_name").alias("end_customer_name"))
    j = members.join(sn, "serial_no", "left").join(nn, "note", "left").join(names, "end_customer", "left")
    forms = j.select(
        F.concat_ws("-", "campaign", "serial_no").alias("name"),
        F.lit(CAMPAIGN_FORM).alias("doctype"),
        F.col("campaign").alias("dc_campaign"),
        "serial_no",
        F.col("sn_item_name").alias("item_name"),
        "end_customer",
        "end_customer_name",
        "parts_warranty_expiry_date",
        status_on(F.col("parts_warranty_expiry_date"), as_of).alias("parts_warranty_status"),
        "labor_warranty_expiry_date",
        status_on(F.col("labor_warranty_expiry_date"), as_of).alias("labor_warranty_status"),
        "heater_hours",
        "total_warranty_hours",
        "truck_vin",
        "truck_number",
        F.coalesce(F.when(is_set("note_customer"), F.col("note_customer")), F.col("sn_customer")).alias("customer"),
        F.lit("Open").alias("status"),
        "issue_description",
        "default_parts_issue_warehouse",
        "total_srt_hours",
        "job_lines",
        "part_lines",
        F.lit(0).alias("docstatus"),
    )
    existing = of_type(docs, CAMPAIGN_FORM).select("name")
    return forms.join(existing, "name", "left_anti")


def sync_campaign(docs: DataFrame, serials: DataFrame) -> DataFrame:
    """Campaign members refreshed from their forms and serials.

    Members with a form take its status, invoice, material issue and completion
    date; every member takes item code and name from its serial. A campaign
    that lists a serial twice is left as it is.
    """
    m = campaign_members(docs)
    dup = m.groupBy("campaign", "serial_no").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    blocked = dup.select("campaign").distinct().withColumn("_blocked", F.lit(True))
    forms = of_type(docs, CAMPAIGN_FORM).select(
        F.col("name").alias("dc_campaign_completion_form"), F.col("status").alias("f_status"),
        F.col("purchase_invoice").alias("f_pi"), F.col("material_issue").alias("f_mi"),
        F.to_date("completion_date_time").alias("f_done"), F.lit(True).alias("_has_form"),
    )
    sn = serials.select(F.col("name").alias("serial_no"), F.col("item_code").alias("s_item"), F.col("item_name").alias("s_name"))
    j = m.join(blocked, "campaign", "left").join(forms, "dc_campaign_completion_form", "left").join(sn, "serial_no", "left")
    live = ~F.coalesce(F.col("_blocked"), F.lit(False))
    linked = live & F.coalesce(F.col("_has_form"), F.lit(False))

    def refreshed(col: str, new: str, when=linked):
        return F.when(when, F.col(new)).otherwise(F.col(col)).alias(col)

    return j.select(
        "campaign", "idx", "serial_no", "dc_campaign_completion_form",
        refreshed("status", "f_status"), refreshed("purchase_invoice", "f_pi"),
        refreshed("material_issue", "f_mi"), refreshed("completion_date", "f_done"),
        refreshed("item_code", "s_item", live), refreshed("item_name", "s_name", live),
    )


def completed_forms(docs: DataFrame) -> DataFrame:
    """Submitted forms with a completion time; others are refused at submission, so nothing is made from them."""
    return of_type(docs, CAMPAIGN_FORM).where((F.col("docstatus") == 1) & F.col("completion_date_time").isNotNull())


def campaign_invoices(docs: DataFrame, parties: DataFrame) -> DataFrame:
    """Draft labour invoices for submitted forms with jobs and no invoice yet:
    one line per job, hours at the supplier's rate, posted at completion, with
    the form as bill number. A form without a completion time, a supplier or an
    hourly rate of that supplier is billed to nobody. One row per invoice line."""
    forms = completed_forms(docs).where((F.size("job_lines") > 0) & ~is_set("purchase_invoice"))
    j = forms.join(supplier_rates(parties).where(F.col("rate") != 0), "service_by_supplier")
    return j.select(
        F.col("name").alias("source"), F.col("service_by_supplier").alias("supplier"),
        F.to_date("completion_date_time").alias("posting_date"), F.col("name").alias("bill_no"),
        F.col("rate").alias("_rate"), F.inline("job_lines"),
    ).select(
        "source", "supplier", "posting_date", "bill_no", "idx", F.col("job_code").alias("item_code"),
        F.col("hours").cast(DEC).alias("qty"), F.col("_rate").cast(DEC).alias("rate"),
        (F.col("hours") * F.col("_rate")).cast(DEC).alias("amount"),
    )


def campaign_material_issues(docs: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    """Draft material issues for completed forms with parts and no issue yet:
    each part from the form's warehouse in stock units, on the warranty-repair
    account and the company's cost centre. One row per stock-entry line."""
    forms = completed_forms(docs).where((F.size("part_lines") > 0) & ~is_set("material_issue"))
    parts = forms.select(
        F.col("name").alias("source"), F.to_date("completion_date_time").alias("posting_date"),
        F.col("default_parts_issue_warehouse").alias("from_warehouse"), F.inline("part_lines"),
    )
    it = items.select(F.col("item_code").alias("item"), "item_name", "stock_uom")
    return parts.join(it, "item", "left").select(
        "source", F.lit("Material Issue").alias("purpose"), F.lit(cfg.company).alias("company"), "posting_date",
        "from_warehouse", "idx", F.col("item").alias("item_code"), "item_name",
        F.col("qty").cast(DEC).alias("qty"), F.col("stock_uom").alias("uom"), "stock_uom",
        F.lit(1).cast(DEC).alias("conversion_factor"), F.lit(cfg.warranty_repair_account).alias("expense_account"),
        F.lit(cfg.company_cost_center).alias("cost_center"),
    )


def _form_status() -> Column:
    return F.when(F.col("docstatus") == 0, F.lit("Open")).when(
        is_set("purchase_invoice") | is_set("material_issue"), F.lit(FINISHED)
    ).otherwise(F.lit("In Progress"))


def form_status(docs: DataFrame) -> DataFrame:
    """Status of each draft or submitted form: ``Open`` for a draft; for a
    submitted form ``Finished`` once it names an invoice or material issue
    (even a draft one), else ``In Progress``."""
    forms = of_type(docs, CAMPAIGN_FORM).where(F.col("docstatus").isin(0, 1))
    return forms.select("name", _form_status().alias("status"))


def form_settlement(docs: DataFrame, purchases: DataFrame, stock_entries: DataFrame) -> DataFrame:
    """Whether every voucher linked to a form is submitted.

    A form linking at least one voucher is ``settled`` when each linked
    purchase invoice and material issue is submitted; a voucher not found counts
    as not submitted. A settled form becomes ``Finished``; status never goes
    back.
    """
    forms = of_type(docs, CAMPAIGN_FORM).where(is_set("purchase_invoice") | is_set("material_issue"))
    pi = purchases.select(F.col("name").alias("purchase_invoice"), (F.col("docstatus") == 1).alias("_pi_ok"))
    se = stock_entries.select(F.col("name").alias("material_issue"), (F.col("docstatus") == 1).alias("_mi_ok"))
    j = forms.join(pi, "purchase_invoice", "left").join(se, "material_issue", "left")
    pi_ok = ~is_set("purchase_invoice") | F.coalesce(F.col("_pi_ok"), F.lit(False))
    mi_ok = ~is_set("material_issue") | F.coalesce(F.col("_mi_ok"), F.lit(False))
    settled = pi_ok & mi_ok
    return j.select(
        "name", "purchase_invoice", "material_issue", settled.alias("settled"),
        F.when(settled, F.lit(FINISHED)).otherwise(F.col("status")).alias("status"),
    )


def uninstalled_members(docs: DataFrame, serials: DataFrame) -> DataFrame:
    """Campaign members (campaign, idx) whose serial is known but on no installation note."""
    uninstalled = serials.where(~is_set("installation__note_cf")).select(F.col("name").alias("serial_no"))
    return campaign_members(docs).join(uninstalled, "serial_no", "left_semi").select("campaign", "idx")


def remove_campaign_members(docs: DataFrame, removals: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove members and delete their draft forms.

    ``removals`` lists (campaign, idx). A member whose form is submitted blocks
    its removal (a violation); a cancelled form stays in place while the member
    goes. Returns ``(members, deleted_forms, violations)``; a form that several
    removed members name is deleted once.
    """
    m = campaign_members(docs)
    forms = of_type(docs, CAMPAIGN_FORM)
    states = forms.select(F.col("name").alias("dc_campaign_completion_form"), F.col("docstatus").alias("form_status"))
    r = removals.select("campaign", "idx", F.lit(True).alias("_remove")).distinct()
    j = m.join(r, ["campaign", "idx"], "left").join(states, "dc_campaign_completion_form", "left")
    listed = F.coalesce(F.col("_remove"), F.lit(False))
    submitted = F.coalesce(F.col("form_status") == 1, F.lit(False))
    kept = j.where(~listed | submitted).drop("_remove", "form_status", "campaign_status")
    gone = j.where(listed & (F.col("form_status") == 0)).select(F.col("dc_campaign_completion_form").alias("name"))
    deleted = forms.join(gone, "name", "left_semi").select("name", "dc_campaign", "serial_no")
    bad = violations(
        j.where(listed & submitted).select(
            F.col("campaign").alias("name"), "idx", F.lit("submitted_form").alias("rule"),
            F.col("dc_campaign_completion_form").alias("detail"),
        ),
        CAMPAIGN,
    )
    return kept, deleted, bad


def recall_campaign_cost(docs: DataFrame, purchases: DataFrame, stock_entries: DataFrame) -> DataFrame:
    """Billed labour and issued material of every recall campaign, in total and per repaired unit.

    Units are the distinct serials of the campaign's submitted forms. Vouchers are the submitted ones that
    these forms name, each counted once per campaign. Missing quantities and rates add 0.
    """
    forms = of_type(docs, CAMPAIGN_FORM).where(F.col("docstatus") == 1).withColumnRenamed("dc_campaign", "campaign")
    units = forms.where(is_set("serial_no")).groupBy("campaign").agg(F.count_distinct("serial_no").alias("units"))

    def cost(link: str, vouchers: DataFrame, rate: str) -> DataFrame:
        amounts = vouchers.where(F.col("docstatus") == 1).select(F.col("name").alias(link), lines_total("items", rate).alias("amount"))
        named = forms.where(is_set(link)).select("campaign", link).distinct()
        return named.join(amounts, link).groupBy("campaign").agg(F.sum("amount").alias(link))

    joined = (
        of_type(docs, CAMPAIGN)
        .select(F.col("name").alias("campaign"))
        .join(units, "campaign", "left")
        .join(cost("purchase_invoice", purchases, "base_rate"), "campaign", "left")
        .join(cost("material_issue", stock_entries, "basic_rate"), "campaign", "left")
        .na.fill(0)
    )
    total = F.col("purchase_invoice") + F.col("material_issue")
    return joined.select(
        F.col("campaign").alias("name"),
        "units",
        rounded("purchase_invoice", 6).alias("labor_cost"),
        rounded("material_issue", 6).alias("material_cost"),
        rounded(total, 6).alias("total_cost"),
        rounded(ratio_or_zero(total, F.col("units")), 6).alias("cost_per_unit"),
    )


def campaign_progress(docs: DataFrame, purchases: DataFrame, stock_entries: DataFrame) -> DataFrame:
    """Progress of every recall campaign.

    Per campaign: its members and those linked to a form (sizes of the
    campaign's member rows, so no shuffle), its forms by state (open, in
    progress, finished, cancelled) and the live forms whose linked vouchers are
    all submitted (``forms_settled``), counted with a partial aggregate per
    campaign. ``finished_percent`` is finished forms over members, 0 without
    members.
    """
    campaigns = of_type(docs, CAMPAIGN).select(
        F.col("name").alias("campaign"),
        F.col("status").alias("campaign_status"),
        F.coalesce(F.size("members"), F.lit(0)).alias("members"),
        F.coalesce(
            F.size(F.filter("members", lambda m: F.coalesce(m["dc_campaign_completion_form"] != "", F.lit(False)))),
            F.lit(0),
        ).alias("members_with_form"),
    )
    settled = form_settlement(docs, purchases, stock_entries).select("name", "settled")
    forms = (
        of_type(docs, CAMPAIGN_FORM)
        .select("name", F.col("dc_campaign").alias("campaign"), "docstatus", _form_status().alias("status"))
        .join(settled, "name", "left")
    )
    live = F.col("docstatus").isin(0, 1)
    counts = forms.groupBy("campaign").agg(
        F.count(F.when(F.col("docstatus") == 0, 1)).alias("forms_open"),
        F.count(F.when((F.col("docstatus") == 1) & (F.col("status") == "In Progress"), 1)).alias("forms_in_progress"),
        F.count(F.when((F.col("docstatus") == 1) & (F.col("status") == FINISHED), 1)).alias("forms_finished"),
        F.count(F.when(F.col("docstatus") == 2, 1)).alias("forms_cancelled"),
        F.count(F.when(live & F.coalesce(F.col("settled"), F.lit(False)), 1)).alias("forms_settled"),
    )
    out = campaigns.join(counts, "campaign", "left")
    form_counts = ["forms_open", "forms_in_progress", "forms_finished", "forms_cancelled", "forms_settled"]
    return out.select(
        "campaign",
        "campaign_status",
        "members",
        "members_with_form",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in form_counts],
        F.round(
            F.coalesce(F.try_divide(F.coalesce(F.col("forms_finished"), F.lit(0)) * 100, F.col("members")), F.lit(0)), 2
        ).cast(DEC).alias("finished_percent"),
    )
