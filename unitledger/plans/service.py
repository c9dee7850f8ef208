"""Service billing: warranty claims, paid services and their draft vouchers.

Service documents share one table (``service_doc``) told apart by ``doctype``.
Totals over a document's job lines are folded inside the row with ``aggregate``
(a document's lines travel with it), so they need no shuffle. Draft vouchers
are built per submitted document with ids derived from the source, so a rerun
produces the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.config import Settings
from unitledger.functions.columns import DEC, is_set
from unitledger.operators.documents import violations
from unitledger.operators.trees import subtree
from unitledger.plans.warranty import UNDER, status_on

SERVICE_RECORD = "DC Service Record"
PAID_SERVICE = "DC Service Out Of Warranty"
CAMPAIGN = "DC Campaign"
CAMPAIGN_FORM = "DC Campaign Completion Form"


def of_type(docs: DataFrame, *doctypes: str) -> DataFrame:
    return docs.where(F.col("doctype").isin(list(doctypes)))


def _sum_hours(lines: Column, only_coded: bool = False) -> Column:
    def add(acc, line):
        keep = is_set(line["job_code"]) if only_coded else F.lit(True)
        return acc + F.when(keep, F.coalesce(line["hours"], F.lit(0))).otherwise(F.lit(0))

    return F.aggregate(F.coalesce(lines, F.array()), F.lit(0).cast(DEC), lambda acc, x: add(acc, x).cast(DEC))


def item_prices(items: DataFrame) -> DataFrame:
    """One price per (item, price list): the most recently modified entry."""
    p = items.select("item_code", F.inline("prices"))
    return p.groupBy("item_code", "price_list").agg(
        F.max_by("price_list_rate", F.struct("modified", "price_list_rate")).alias("rate")
    )


def enrich_service(records: DataFrame, serials: DataFrame, notes: DataFrame, as_of) -> DataFrame:
    """Service records completed from their serial and its installation note.

    Item name, end customer and both expiries come from the serial; statuses
    are the expiries' warranty status on ``as_of``. VIN, truck number and
    customer come from the serial's installation note when set there, else stay
    as entered on the record.
    """
    sn = serials.select(
        F.col("name").alias("serial_no"),
        F.col("item_name").alias("sn_item_name"),
        F.col("end_customer_cf").alias("sn_end_customer"),
        F.col("parts_warranty_expiry_date_cf").alias("sn_parts"),
        F.col("labor_warranty_expiry_date_cf").alias("sn_labor"),
        F.col("installation__note_cf").alias("note"),
    )
    nn = notes.select(
        F.col("name").alias("note"),
        F.col("truck_vin_cf").alias("n_vin"),
        F.col("truck_number_cf").alias("n_truck"),
        F.col("customer").alias("n_customer"),
    )
    j = records.join(sn, "serial_no", "left").join(nn, "note", "left")
    return j.select(
        "name",
        F.col("sn_item_name").alias("item_name"),
        F.col("sn_end_customer").alias("end_customer"),
        F.col("sn_parts").alias("parts_warranty_expiry_date"),
        F.col("sn_labor").alias("labor_warranty_expiry_date"),
        status_on(F.col("sn_parts"), as_of).alias("parts_warranty_status"),
        status_on(F.col("sn_labor"), as_of).alias("labor_warranty_status"),
        F.when(is_set("n_vin"), F.col("n_vin")).otherwise(F.col("truck_vin")).alias("truck_vin"),
        F.when(is_set("n_truck"), F.col("n_truck")).otherwise(F.col("truck_number")).alias("truck_number"),
        F.when(is_set("n_customer"), F.col("n_customer")).otherwise(F.col("customer")).alias("customer"),
    )


def standard_job_hours(docs: DataFrame, items: DataFrame, tree_nodes: DataFrame, job_group: str) -> DataFrame:
    """Job lines with standard repair hours and a job-code flag.

    A non-zero standard repair time on the job's item replaces the entered
    hours. ``is_job_code`` tells whether the item's group lies strictly below
    the job-codes group.
    """
    groups = subtree(tree_nodes.where(F.col("tree") == "Item Group"), job_group, include_self=False)
    coded = items.select("item_code", "srt_hours_cf", "item_group").join(
        groups.select(F.col("name").alias("item_group"), F.lit(True).alias("_in_group")), "item_group", "left"
    )
    lines = docs.select("name", F.inline("job_lines"))
    j = lines.join(coded.withColumnRenamed("item_code", "job_code"), "job_code", "left")
    srt = F.col("srt_hours_cf")
    return j.select(
        "name",
        "idx",
        "job_code",
        F.when(srt.isNotNull() & (srt != 0), srt).otherwise(F.col("hours")).cast(DEC).alias("hours"),
        F.coalesce(F.col("_in_group"), F.lit(False)).alias("is_job_code"),
    )


def supplier_rates(parties: DataFrame) -> DataFrame:
    return parties.where(F.col("party_type") == "Supplier").select(
        F.col("name").alias("service_by_supplier"), F.col("per_hour_rate_cf").alias("rate")
    )


def labour_totals(docs: DataFrame, parties: DataFrame) -> DataFrame:
    """Total hours and labour cost of warranty service records and campaign forms.

    Hours add every job line; cost is the hours of lines with a job code at the
    supplier's hourly rate. No supplier or no rate costs 0.
    """
    d = of_type(docs, SERVICE_RECORD, CAMPAIGN_FORM).join(supplier_rates(parties), "service_by_supplier", "left")
    rate = F.when(is_set("service_by_supplier"), F.coalesce(F.col("rate"), F.lit(0))).otherwise(F.lit(0))
    return d.select(
        "name",
        _sum_hours(F.col("job_lines")).alias("total_hours"),
        (_sum_hours(F.col("job_lines"), only_coded=True) * rate).cast(DEC).alias("total_cost"),
    )


def _missing_buy_back(docs: DataFrame, items: DataFrame, price_list: str) -> DataFrame:
    prices = item_prices(items).where(F.col("price_list") == price_list).select(
        F.col("item_code").alias("item"), F.lit(True).alias("_priced")
    )
    parts = docs.select("name", F.inline("part_lines"))
    return parts.join(prices, "item", "left").where(F.col("_priced").isNull())


def service_violations(docs: DataFrame, parties: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    """Rule breaks on service documents.

    ``no_rate``: the supplier has no hourly rate (service records; campaign
    forms that name a supplier). ``no_buy_back``: a part of a service record has
    no buy-back price. ``no_completion``: a submitted record, paid service or
    campaign form without completion time. ``no_end_customer``: a submitted paid
    service without end customer.
    """
    rates = supplier_rates(parties)
    sr = of_type(docs, SERVICE_RECORD)
    forms = of_type(docs, CAMPAIGN_FORM).where(is_set("service_by_supplier"))
    no_rate = (
        sr.unionByName(forms)
        .join(rates, "service_by_supplier", "left")
        .where(F.coalesce(F.col("rate"), F.lit(0)) == 0)
        .select("doctype", "name", F.lit(0).alias("idx"), F.lit("no_rate").alias("rule"), F.lit("").alias("detail"))
    )
    no_buy_back = _missing_buy_back(sr, items, cfg.parts_buy_back_price_list).select(
        F.lit(SERVICE_RECORD).alias("doctype"), "name", "idx", F.lit("no_buy_back").alias("rule"),
        F.lit("").alias("detail"),
    )
    submitted = docs.where(F.col("docstatus") == 1)
    no_completion = (
        of_type(submitted, SERVICE_RECORD, PAID_SERVICE, CAMPAIGN_FORM)
        .where(F.col("completion_date_time").isNull())
        .select("doctype", "name", F.lit(0).alias("idx"), F.lit("no_completion").alias("rule"), F.lit("").alias("detail"))
    )
    no_end_customer = (
        of_type(submitted, PAID_SERVICE)
        .where(~is_set("end_customer"))
        .select("doctype", "name", F.lit(0).alias("idx"), F.lit("no_end_customer").alias("rule"), F.lit("").alias("detail"))
    )
    rows = no_rate.unionByName(no_buy_back).unionByName(no_completion).unionByName(no_end_customer)
    return violations(rows, F.col("doctype"))


def _voucher_header(docs: DataFrame) -> list[Column]:
    return [
        F.col("name").alias("source"),
        F.to_date("completion_date_time").alias("posting_date"),
        F.date_format("completion_date_time", "HH:mm:ss.SSSSSS").alias("posting_time"),
    ]


def billable_records(docs: DataFrame, parties: DataFrame) -> DataFrame:
    """Submitted service records that may lead to vouchers, with their supplier's hourly ``rate``.

    A record without a completion time or whose supplier has no hourly rate is refused
    at submission, so nothing is made from it.
    """
    submitted = of_type(docs, SERVICE_RECORD).where((F.col("docstatus") == 1) & F.col("completion_date_time").isNotNull())
    return submitted.join(supplier_rates(parties).where(F.col("rate") != 0), "service_by_supplier")


def accepted_submissions(docs: DataFrame, parties: DataFrame) -> DataFrame:
    """Submitted documents that may lead to vouchers: completed, a service record with a supplier
    that has an hourly rate, a paid service with an end customer."""
    rated = supplier_rates(parties).where(F.col("rate") != 0).select("service_by_supplier", F.lit(True).alias("_rated"))
    complete = docs.where((F.col("docstatus") == 1) & F.col("completion_date_time").isNotNull())
    accepted = (
        F.when(F.col("doctype") == SERVICE_RECORD, F.col("_rated").isNotNull())
        .when(F.col("doctype") == PAID_SERVICE, is_set("end_customer"))
        .otherwise(F.col("doctype") == CAMPAIGN_FORM)
    )
    return complete.join(rated, "service_by_supplier", "left").where(accepted).select(docs.columns)


def claim_invoices(docs: DataFrame, parties: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    """Draft purchase invoices repaying suppliers for covered warranty work.

    Per submitted service record, using the warranty status stored on it: with
    parts covered and parts present, one line of the claim item, qty 1, at the
    sum of buy-back price x qty; with labour covered, one line per job at the
    supplier's hourly rate. A record with neither gets no invoice; a covered
    part without buy-back price holds the whole invoice back. One row per line.
    """
    sr = billable_records(docs, parties)
    prices = item_prices(items).where(F.col("price_list") == cfg.parts_buy_back_price_list).select(
        F.col("item_code").alias("item"), F.col("rate").alias("buy_back")
    )
    parts_covered = F.col("parts_warranty_status") == UNDER
    labour_covered = F.col("labor_warranty_status") == UNDER
    parts = sr.where(parts_covered).select("name", F.inline("part_lines")).join(prices, "item", "left")
    part_sum = parts.groupBy("name").agg(
        F.sum(F.col("buy_back") * F.col("qty")).alias("parts_rate"),
        F.max(F.col("buy_back").isNull()).alias("_unpriced"),
    )
    head = sr.join(part_sum, "name", "left")
    head = head.where(~F.coalesce(F.col("_unpriced"), F.lit(False)))
    common = [
        *_voucher_header(head),
        F.col("service_by_supplier").alias("supplier"),
        F.to_date("received_date").alias("bill_date"),
        F.col("name").alias("bill_no"),
    ]
    part_line = head.where(parts_covered & (F.size("part_lines") > 0)).select(
        *common,
        F.lit(0).alias("_order"),
        F.lit(cfg.parts_claim_item).alias("item_code"),
        F.lit(1).cast(DEC).alias("qty"),
        F.col("parts_rate").cast(DEC).alias("rate"),
    )
    job_lines = head.where(labour_covered).select(*common, "rate", F.inline("job_lines")).select(
        "source", "posting_date", "posting_time", "supplier", "bill_date", "bill_no",
        F.col("idx").alias("_order"), F.col("job_code").alias("item_code"), F.col("hours").cast(DEC).alias("qty"),
        F.col("rate").cast(DEC).alias("rate"),
    )
    lines = part_line.unionByName(job_lines)
    return _numbered(lines, "source").withColumn("amount", (F.col("qty") * F.col("rate")).cast(DEC))


def _numbered(lines: DataFrame, doc: str) -> DataFrame:
    """Number a voucher's lines 1.. in their source order."""
    w = Window.partitionBy(doc).orderBy("_order", "item_code")
    return lines.withColumn("idx", F.row_number().over(w).cast("int")).drop("_order")


def warranty_part_deliveries(docs: DataFrame, parties: DataFrame, cfg: Settings) -> DataFrame:
    """Draft deliveries of free parts for covered warranty repairs: each part of a
    submitted service record with parts covered goes to the customer at rate 0
    on the after-sales cost account. One row per delivery line."""
    sr = billable_records(docs, parties).where(F.col("parts_warranty_status") == UNDER)
    rows = sr.select(
        *_voucher_header(sr), "customer", F.col("end_customer").alias("end_customer_cf"), F.inline("part_lines")
    )
    return rows.select(
        "source", "posting_date", "posting_time", "customer", "end_customer_cf",
        F.lit(cfg.selling_price_list).alias("selling_price_list"), "idx", F.col("item").alias("item_code"),
        F.col("qty").cast(DEC).alias("qty"), F.lit(0).cast(DEC).alias("rate"),
        F.lit(cfg.after_sales_cogs_account).alias("expense_account"),
    )


def paid_service_rates(
    lines: DataFrame, parties: DataFrame, items: DataFrame, cfg: Settings, item_col: str
) -> DataFrame:
    """Rate of each line of a paid service: the end customer's price list, else
    the selling list, else 0 (a listed 0 is a price)."""
    cust = parties.where(F.col("party_type") == "Customer").select(
        F.col("name").alias("end_customer"), F.col("default_price_list").alias("customer_list")
    )
    prices = item_prices(items)
    own = prices.select(
        F.col("item_code").alias(item_col), F.col("price_list").alias("customer_list"), F.col("rate").alias("own_rate")
    )
    std = prices.where(F.col("price_list") == cfg.selling_price_list).select(
        F.col("item_code").alias(item_col), F.col("rate").alias("std_rate")
    )
    j = lines.join(cust, "end_customer", "left").join(own, [item_col, "customer_list"], "left").join(std, item_col, "left")
    return j.withColumn("rate", F.coalesce("own_rate", "std_rate", F.lit(0)).cast(DEC)).drop("own_rate", "std_rate")


def paid_service_totals(docs: DataFrame, parties: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    """Hours and billed labour cost of paid services (hours x job rate summed)."""
    ps = of_type(docs, PAID_SERVICE)
    jobs = ps.select("name", "end_customer", F.inline("job_lines"))
    priced = paid_service_rates(jobs.where(is_set("job_code")), parties, items, cfg, "job_code")
    cost = priced.groupBy("name").agg(F.sum(F.col("hours") * F.col("rate")).alias("total_cost"))
    return ps.select("name", _sum_hours(F.col("job_lines")).alias("total_hours")).join(cost, "name", "left").select(
        "name", "total_hours", F.coalesce(F.col("total_cost"), F.lit(0)).cast(DEC).alias("total_cost")
    )


def paid_service_deliveries(docs: DataFrame, parties: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    """Draft deliveries billing submitted paid services to their end customer:
    parts first, then jobs with their hours as qty, priced from the customer's
    list or the selling list. A service without end customer or completion time
    is refused at submission and billed to nobody. One row per delivery line."""
    ps = of_type(docs, PAID_SERVICE).where(
        (F.col("docstatus") == 1) & is_set("end_customer") & F.col("completion_date_time").isNotNull()
    )
    head = _voucher_header(ps)
    parts = ps.select(*head, "end_customer", F.inline("part_lines")).select(
        "source", "posting_date", "posting_time", "end_customer", F.lit(0).alias("_kind"), F.col("idx").alias("_i"),
        F.col("item").alias("item_code"), F.col("qty").cast(DEC).alias("qty"),
    )
    jobs = ps.select(*head, "end_customer", F.inline("job_lines")).select(
        "source", "posting_date", "posting_time", "end_customer", F.lit(1).alias("_kind"), F.col("idx").alias("_i"),
        F.col("job_code").alias("item_code"), F.col("hours").cast(DEC).alias("qty"),
    )
    lines = paid_service_rates(parts.unionByName(jobs), parties, items, cfg, "item_code")
    w = Window.partitionBy("source").orderBy("_kind", "_i")
    return lines.select(
        "source", "posting_date", "posting_time", F.col("end_customer").alias("customer"),
        F.coalesce(F.col("customer_list"), F.lit(cfg.selling_price_list)).alias("selling_price_list"),
        F.row_number().over(w).cast("int").alias("idx"), "item_code", "qty", "rate",
        (F.col("qty") * F.col("rate")).cast(DEC).alias("amount"),
    )


def route_income_account(invoices: DataFrame, lines: DataFrame, account: str | None) -> DataFrame:
    """Invoice lines with the after-sales income account when their invoice bills
    a paid service (and an account is configured); others keep theirs."""
    paid = invoices.where(is_set("dc_service_out_of_warranty_cf")).select(
        F.col("name").alias("parent"), F.lit(True).alias("_paid")
    )
    j = lines.join(paid, "parent", "left")
    routed = F.when(F.col("_paid") & F.lit(account is not None), F.lit(account)).otherwise(F.col("income_account"))
    return j.select(F.col("name").alias("line"), routed.alias("income_account"))


def claim_supplier_mismatches(purchases: DataFrame, docs: DataFrame) -> DataFrame:
    """Claims (purchase invoices naming a service record) whose record is
    missing or names another supplier."""
    claims = purchases.where(is_set("dc_service_record_cf")).select("name", "supplier", "dc_service_record_cf")
    recs = docs.select(F.col("name").alias("dc_service_record_cf"), "service_by_supplier", F.lit(True).alias("_found"))
    j = claims.join(recs, "dc_service_record_cf", "left")
    rule = F.when(F.col("_found").isNull(), F.lit("missing_record")).when(
        ~F.col("supplier").eqNullSafe(F.col("service_by_supplier")), F.lit("supplier_mismatch")
    )
    rows = j.select("name", F.lit(0).alias("idx"), rule.alias("rule"), F.col("dc_service_record_cf").alias("detail"))
    return violations(rows.where(F.col("rule").isNotNull()), "Purchase Invoice")


def follow_up_document_counts(docs: DataFrame, purchases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Documents made from each service document, per kind that can be made from it, 0 included.

    A document counts if its link holds exactly the source's name, whatever the status of either.
    """
    made = {
        (SERVICE_RECORD, "Purchase Invoice"): purchases.select(F.col("dc_service_record_cf").alias("name")),
        (SERVICE_RECORD, "Delivery Note"): deliveries.select(F.col("dc_service_record_cf").alias("name")),
        (PAID_SERVICE, "Delivery Note"): deliveries.select(F.col("dc_service_out_of_warranty_cf").alias("name")),
        (CAMPAIGN, CAMPAIGN_FORM): of_type(docs, CAMPAIGN_FORM).select(F.col("dc_campaign").alias("name")),
    }
    sources = [
        of_type(docs, kind).select("name", "doctype", F.lit(linked).alias("linked_doctype"), F.lit(0).alias("one"))
        for kind, linked in made
    ]
    links = [
        links.where(F.col("name").isNotNull()).select(
            "name", F.lit(kind).alias("doctype"), F.lit(linked).alias("linked_doctype"), F.lit(1).alias("one")
        )
        for (kind, linked), links in made.items()
    ]
    # Sources and links meet in one aggregation; a group without its source is a link to nothing.
    counted = reduce(DataFrame.unionByName, sources + links).groupBy("name", "doctype", "linked_doctype")
    return counted.agg(F.sum("one").alias("n"), F.min("one").alias("_source")).where("_source = 0").drop("_source")


def warranty_cost_by_item(
    claims: DataFrame, docs: DataFrame, serials: DataFrame, items: DataFrame, cfg: Settings
) -> DataFrame:
    """Warranty repayments per repaired item, brand and month.

    Claim lines (from :func:`claim_invoices`) are summed per service record and
    month first, then tied to the record's serial, the serial's item and the
    item's brand, and summed again; both sums are partial aggregates. Per
    (item, brand, month start): the service records claimed, repaid labour (job
    lines), repaid parts (the parts-claim line) and their total. A record whose
    serial is unknown counts under a NULL item.
    """
    is_parts = F.coalesce(F.col("item_code") == F.lit(cfg.parts_claim_item), F.lit(False))
    per_record = claims.groupBy("source", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum(F.when(~is_parts, F.col("amount"))).alias("_labour"),
        F.sum(F.when(is_parts, F.col("amount"))).alias("_parts"),
    )
    records = of_type(docs, SERVICE_RECORD).select(F.col("name").alias("source"), "serial_no")
    item_of = serials.select(F.col("name").alias("serial_no"), F.col("item_code").alias("item_code"))
    brands = items.select("item_code", "brand")
    tied = per_record.join(records, "source", "left").join(item_of, "serial_no", "left").join(brands, "item_code", "left")
    g = tied.groupBy("item_code", "brand", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("_labour"), F.lit(0)).alias("_l"),
        F.coalesce(F.sum("_parts"), F.lit(0)).alias("_p"),
    )
    return g.select(
        "item_code",
        "brand",
        "month",
        "records",
        F.col("_l").cast(DEC).alias("labour_amount"),
        F.col("_p").cast(DEC).alias("parts_amount"),
        (F.col("_l") + F.col("_p")).cast(DEC).alias("total_amount"),
    )


def supplier_claim_summary(claims: DataFrame, cfg: Settings) -> DataFrame:
    """Warranty claims per repairing supplier and month.

    Claim lines (from :func:`claim_invoices`) are summed per service record and
    month first, then per (supplier, month start): the service records claimed,
    the repaid labour hours (job-line quantities), repaid labour, repaid parts
    (the parts-claim line) and their total. Both sums are partial aggregates.
    """
    is_parts = F.coalesce(F.col("item_code") == F.lit(cfg.parts_claim_item), F.lit(False))
    per_record = claims.groupBy("supplier", "source", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum(F.when(~is_parts, F.col("qty"))).alias("_hours"),
        F.sum(F.when(~is_parts, F.col("amount"))).alias("_labour"),
        F.sum(F.when(is_parts, F.col("amount"))).alias("_parts"),
    )
    g = per_record.groupBy("supplier", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("_hours"), F.lit(0)).alias("_h"),
        F.coalesce(F.sum("_labour"), F.lit(0)).alias("_l"),
        F.coalesce(F.sum("_parts"), F.lit(0)).alias("_p"),
    )
    return g.select(
        "supplier",
        "month",
        "records",
        F.col("_h").cast(DEC).alias("labour_hours"),
        F.col("_l").cast(DEC).alias("labour_amount"),
        F.col("_p").cast(DEC).alias("parts_amount"),
        (F.col("_l") + F.col("_p")).cast(DEC).alias("total_amount"),
    )


def serial_service_history(docs: DataFrame, parties: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    """Every submitted service record, paid service and campaign form of each
    serial with its hours and labour cost, oldest first per serial.

    Hours and cost are those of :func:`labour_totals` (warranty records and
    campaign forms, at the repairer's rate) and :func:`paid_service_totals`
    (paid services, at the billed rate). One row per document, sorted by
    serial, completion time, received time and name; the sort is a range
    partitioned one on all four, so one serial's long history still spreads
    over several tasks.
    """
    totals = labour_totals(docs, parties).unionByName(paid_service_totals(docs, parties, items, cfg))
    history = of_type(docs, SERVICE_RECORD, PAID_SERVICE, CAMPAIGN_FORM).where(
        (F.col("docstatus") == 1) & is_set("serial_no")
    )
    return (
        history.select(
            "serial_no", "doctype", "name", "received_date", "completion_date_time",
            F.col("service_by_supplier").alias("supplier"),
        )
        .join(totals, "name", "left")
        .select(
            "serial_no", "doctype", "name", "received_date", "completion_date_time", "supplier",
            F.col("total_hours").cast(DEC).alias("total_hours"), "total_cost",
        )
        .orderBy("serial_no", "completion_date_time", "received_date", "name")
    )
