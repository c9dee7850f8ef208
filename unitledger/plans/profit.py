"""Gross profit: revenue, cost of goods and margin of sales invoice lines.

The plan is one lazy DataFrame graph:

    invoice_lines ──► cost probes ──► waterfall (joins to the cost lookups)
                                          │
                                  line_margins (one row per line)
                                          │
            ┌──────────────┬──────────────┼──────────────┬──────────────┐
      by end customer   by dimension    monthly     by sales person  by payment term

Every cost lookup is aggregated to one row per join key before it meets the
lines, so each left join keeps the line count. Groupings aggregate with partial
(map-side) aggregation, so a dominant customer or item does not overload one
task.

Cost waterfall for one line (the first rule that applies decides):

0. the voucher packed this item as a bundle: the cost of its packed items, each
   costed by rules 1-5 with its own item and warehouse;
1. a non-stock item on a project or cost centre: qty x latest purchase rate;
2. the invoice updated stock or names a delivery line, and the ledger has
   entries for the item and warehouse: qty x the ledger's unit cost of that
   voucher line ("ledger_line");
3. a delivery raised against the invoice: qty x the ledger's unit cost of that
   delivery line, looked up in the invoice line's warehouse ("ledger_delivery");
4. the line's sales-order line was delivered at a non-zero cost: that whole cost;
5. otherwise qty x the valuation rate at the invoice's posting time.

In rules 2 and 3 a voucher line without a usable previous stock value (none, 0,
or a zero quantity) falls back to the valuation rate, and a voucher line the
ledger does not hold costs 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.columns import DEC, is_set, rounded, truthy
from unitledger.operators.checks import assert_unique
from unitledger.operators.trees import subtree
from unitledger.operators.windows import asof_last_value, month_bucket, segmented_lag
from unitledger.session import checkpoint_dir

SALES_INVOICE = "Sales Invoice"
DELIVERY_NOTE = "Delivery Note"
SALES_ORDER = "Sales Order"

# Measures of every gross-profit row, in output order.
MEASURES = [
    "qty",
    "base_amount",
    "buying_amount",
    "gross_profit",
    "gross_profit_percent",
    "selling_rate",
    "buying_rate",
]

# Oldest line first: the order that decides a group's labels.
LINE_AGE = ["posting_date", "posting_time", "invoice", "idx"]


@dataclass(frozen=True)
class ProfitFilters:
    """Report filters. Dates are inclusive; ``item_group`` includes its subtree."""

    company: str
    from_date: dt.date | str | None = None
    to_date: dt.date | str | None = None
    sales_invoice: str | None = None
    item_code: str | None = None
    item_group: str | None = None
    sales_person: str | None = None
    currency_precision: int = 3
    float_precision: int = 2


def _date(value) -> Column:
    return F.lit(value).cast("date")


# ---------------------------------------------------------------------------
# Facts


def invoice_lines(
    invoices: DataFrame,
    lines: DataFrame,
    items: DataFrame,
    filters: ProfitFilters,
    item_groups: DataFrame | None = None,
) -> DataFrame:
    """Eligible invoice-line facts feeding every gross-profit grouping.

    Submitted, non-opening invoices of the company (``is_opening`` must be
    exactly ``No``), lines whose item exists. Returns raised against another
    invoice are left out; stand-alone returns stay. ``qty`` is the stock qty and
    ``base_amount`` the line's net amount.
    """
    inv = invoices.where(
        (F.col("docstatus") == 1)
        & (F.col("is_opening") == "No")
        & (F.col("company") == filters.company)
        & ~(truthy("is_return") & F.col("return_against").isNotNull())
    )
    if filters.from_date is not None:
        inv = inv.where(F.col("posting_date") >= _date(filters.from_date))
    if filters.to_date is not None:
        inv = inv.where(F.col("posting_date") <= _date(filters.to_date))
    if filters.sales_invoice is not None:
        inv = inv.where(F.col("name") == filters.sales_invoice)
    if filters.sales_person is not None:
        inv = inv.where(F.exists("sales_team", lambda m: m["sales_person"] == F.lit(filters.sales_person)))
    inv = inv.select(
        F.col("name").alias("invoice"),
        "company",
        "posting_date",
        "posting_time",
        "customer",
        "customer_group",
        "territory",
        "project",
        "end_customer_cf",
        "end_customer_name_cf",
        F.col("update_stock"),
        F.col("is_return"),
    )
    li = lines.select(
        F.col("name").alias("line"),
        F.col("parent").alias("invoice"),
        "idx",
        "item_code",
        "item_name",
        "item_group",
        "brand",
        "warehouse",
        F.col("stock_qty").alias("qty"),
        F.col("base_net_amount").alias("base_net_amount"),
        "sales_order",
        "so_detail",
        "delivery_note",
        "dn_detail",
        "cost_center",
    )
    if filters.item_code is not None:
        li = li.where(F.col("item_code") == filters.item_code)
    if filters.item_group is not None:
        if item_groups is None:
            raise ValueError("an item-group filter needs the item-group tree")
        groups = subtree(item_groups, filters.item_group).withColumnRenamed("name", "item_group")
        li = li.join(groups, "item_group", "left_semi")
    return li.join(inv, "invoice").join(F.broadcast(items.select("item_code")), "item_code")


# ---------------------------------------------------------------------------
# Cost lookups


def ledger_unit_cost(stock_ledger: DataFrame, company: str, voucher_types: Collection[str] | None = None) -> DataFrame:
    """Unit cost of each stock voucher line from the running stock value.

    Uncancelled entries of the company are ordered per (item, warehouse) by
    posting date and time, creation and name. The previous entry's stock value
    is taken over the whole history, before any report filter. A voucher line is
    represented by its newest entry. ``value_change`` is
    ``|previous - stock_value|`` and ``unit_cost`` is that over ``|actual_qty|``;
    both are NULL when there is no previous entry, the previous value is 0, or
    the quantity is 0 (the caller falls back to the valuation rate).

    With ``voucher_types``, only their lines are returned; entries of other vouchers
    still count as previous ones, but travel without their voucher.
    """
    returned = F.lit(True) if voucher_types is None else F.col("voucher_type").isin(*voucher_types)
    order = ["posting_date", "posting_time", "creation", "name"]
    sle = stock_ledger.where((F.col("company") == company) & ~truthy("is_cancelled")).select(
        "name",
        "item_code",
        "warehouse",
        "posting_date",
        "posting_time",
        "creation",
        *[F.when(returned, F.col(c)).alias(c) for c in ("voucher_type", "voucher_no", "voucher_detail_no", "actual_qty")],
        "stock_value",
        returned.alias("_returned"),
    )
    with_prev = segmented_lag(
        sle.withColumn("_bucket", month_bucket()), ["item_code", "warehouse"], "_bucket", order, "stock_value",
        "prev_value",
    ).where("_returned")
    usable = (
        F.col("prev_value").isNotNull() & (F.col("prev_value") != 0) & (F.col("actual_qty") != 0)
    )
    entry = F.struct(
        F.col("prev_value"),
        F.when(usable, F.abs(F.col("prev_value") - F.col("stock_value"))).alias("value_change"),
        F.when(usable, F.abs(F.col("actual_qty"))).alias("abs_qty"),
    )
    keys = ["voucher_type", "voucher_no", "voucher_detail_no", "item_code", "warehouse"]
    newest = with_prev.groupBy(*keys).agg(F.max_by(entry, F.struct(*order)).alias("e"))
    return newest.select(
        *keys,
        F.col("e.prev_value").alias("prev_value"),
        F.col("e.value_change").alias("value_change"),
        F.col("e.abs_qty").alias("abs_qty"),
        F.try_divide(F.col("e.value_change"), F.col("e.abs_qty")).alias("unit_cost"),
    )


def delivery_items(deliveries: DataFrame) -> DataFrame:
    """Items of submitted delivery notes, one row per delivery line."""
    return deliveries.where(F.col("docstatus") == 1).select(
        F.col("name").alias("delivery_note"),
        "creation",
        "posting_date",
        F.inline("items"),
    )


def invoice_delivery_link(deliveries: DataFrame) -> DataFrame:
    """The delivery line raised against each (invoice, item).

    Among submitted delivery lines naming the invoice, the newest delivery by
    creation wins, ties going to the greater delivery name and then idx.
    """
    di = delivery_items(deliveries).where(is_set("against_sales_invoice"))
    pick = F.max_by(
        F.struct(F.col("delivery_note"), F.col("name").alias("dn_detail"), F.col("warehouse")),
        F.struct("creation", "delivery_note", "idx"),
    )
    return (
        di.groupBy(F.col("against_sales_invoice").alias("invoice"), "item_code")
        .agg(pick.alias("d"))
        .select("invoice", "item_code", "d.delivery_note", "d.dn_detail", "d.warehouse")
    )


def order_delivery_cost(deliveries: DataFrame) -> DataFrame:
    """Delivered cost per (sales order, order line, item): sum of incoming rate x stock qty."""
    di = delivery_items(deliveries).where(is_set("so_detail"))
    return di.groupBy(F.col("against_sales_order").alias("sales_order"), "so_detail", "item_code").agg(
        F.sum(F.col("incoming_rate") * F.col("stock_qty")).alias("cost")
    )


def last_purchase_rate(purchases: DataFrame, to_date) -> DataFrame:
    """Latest purchase rate (base rate / conversion factor) per item up to ``to_date``.

    Submitted purchase invoices posted on or before the date; the latest line by
    (posting date, invoice, idx) wins. Items never bought are absent.
    """
    pi = purchases.where((F.col("docstatus") == 1) & (F.col("posting_date") <= _date(to_date))).select(
        F.col("name").alias("invoice"), "posting_date", F.inline("items")
    )
    rate = F.try_divide(F.col("base_rate"), F.col("conversion_factor"))
    return pi.groupBy("item_code").agg(
        F.max_by(rate, F.struct("posting_date", "invoice", "idx")).alias("rate")
    )


def valuation_rate_asof(
    probes: DataFrame,
    stock_ledger: DataFrame,
    item: str = "item_code",
    warehouse: str = "warehouse",
    company: str | None = None,
) -> DataFrame:
    """Every probe row with the valuation rate of the last uncancelled ledger
    entry of its item and warehouse at or before its posting time (ties: latest
    creation, then name).

    ``probes`` needs the ``item`` and ``warehouse`` columns named, plus
    ``posting_date`` and ``posting_time``; the rate is 0 when no entry precedes
    or the warehouse is unset. With a ``company``, ``has_ledger`` says whether that
    company has any uncancelled entry of the item and warehouse, at whatever time.
    """
    sle = stock_ledger.where(~truthy("is_cancelled")).select(
        "item_code", "warehouse", "posting_date", "posting_time", "creation", "name", "valuation_rate",
        month_bucket().alias("_bucket"), (F.col("company") == F.lit(company)).alias("_own"),
    )
    found = asof_last_value(
        probes.withColumn("_bucket", month_bucket()),
        sle,
        keys=["item_code", "warehouse"],
        bucket="_bucket",
        time_order=["posting_date", "posting_time"],
        event_tiebreak=["creation", "name"],
        value="valuation_rate",
        out="_valuation_rate",
        probe_keys=[item, warehouse],
        flag=None if company is None else "_own",
    )
    return found.select(
        *probes.columns,
        F.coalesce(F.col("_valuation_rate"), F.lit(0).cast(DEC)).alias("valuation_rate"),
        *([] if company is None else [truthy("_own").alias("has_ledger")]),
    )


def packed_items(invoices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Packed items of submitted invoices and deliveries, keyed by their voucher."""
    cols = [
        "voucher_type",
        "voucher_no",
        "parent_item",
        "parent_detail_docname",
        F.col("item_code").alias("packed_item"),
        F.col("warehouse").alias("packed_warehouse"),
        F.col("qty").alias("packed_qty"),
        F.col("rate").alias("packed_rate"),
        F.col("name").alias("packed_name"),
    ]
    si = invoices.where(F.col("docstatus") == 1).select(
        F.lit(SALES_INVOICE).alias("voucher_type"), F.col("name").alias("voucher_no"), F.inline("packed_items")
    )
    dn = deliveries.where(F.col("docstatus") == 1).select(
        F.lit(DELIVERY_NOTE).alias("voucher_type"), F.col("name").alias("voucher_no"), F.inline("packed_items")
    )
    return si.unionByName(dn).select(*cols)


@dataclass
class CostLookups:
    """Cost sources, each unique on its join key."""

    company: str
    unit_cost: DataFrame
    delivery_link: DataFrame
    order_cost: DataFrame
    purchase_rate: DataFrame
    packed: DataFrame
    items: DataFrame
    stock_ledger: DataFrame


def cost_lookups(
    stock_ledger: DataFrame,
    deliveries: DataFrame,
    purchases: DataFrame,
    invoices: DataFrame,
    items: DataFrame,
    company: str,
    to_date,
    check: bool = True,
) -> CostLookups:
    unit = ledger_unit_cost(stock_ledger, company, (SALES_INVOICE, DELIVERY_NOTE))
    link = invoice_delivery_link(deliveries)
    order = order_delivery_cost(deliveries)
    rate = last_purchase_rate(purchases, to_date)
    item_flags = items.select("item_code", "is_stock_item")
    if check:
        # The other lookups come out of a groupBy on their join key, so they are
        # unique by construction; the item table is an input and is checked.
        item_flags = assert_unique(item_flags, ["item_code"], "item")
    return CostLookups(
        company=company,
        unit_cost=unit,
        delivery_link=link,
        order_cost=order,
        purchase_rate=rate,
        packed=packed_items(invoices, deliveries),
        items=item_flags,
        stock_ledger=stock_ledger,
    )


# ---------------------------------------------------------------------------
# Waterfall


# Waterfall steps in the order they are tried; the code is the position.
STEPS = ["purchase", "ledger_line", "ledger_delivery", "order_delivery", "valuation"]


def _cost_probes(facts: DataFrame, packed: DataFrame, use_packed_qty: bool) -> DataFrame:
    """One probe per plain line and one per packed item of a bundle line.

    A line is a bundle line when its stock voucher (the invoice if it updated
    stock, else its delivery note) packed items for the line's item. What the vouchers
    packed is gathered by the invoices whose lines ask for it, so the lines stay where
    they lie by invoice; of these parts a line takes those of its own row. A bundle line
    whose row packed nothing keeps one probe without a part (it costs 0).
    """
    item_row = F.when(truthy("update_stock"), F.col("line")).when(is_set("dn_detail"), F.col("dn_detail")).otherwise(
        F.col("line")
    )
    voucher = {
        "pk_type": F.when(truthy("update_stock"), F.lit(SALES_INVOICE)).when(is_set("dn_detail"), F.lit(DELIVERY_NOTE)),
        "pk_no": F.when(truthy("update_stock"), F.col("invoice")).when(is_set("dn_detail"), F.col("delivery_note")),
    }
    pack = ["pk_type", "pk_no", "item_code"]
    bundles = packed.groupBy(
        F.col("voucher_type").alias("pk_type"), F.col("voucher_no").alias("pk_no"), F.col("parent_item").alias("item_code")
    ).agg(F.collect_list(F.struct("parent_detail_docname", "packed_item", "packed_warehouse", "packed_qty")).alias("parts"))
    # Few items are ever packed as a bundle: only their lines look for a voucher's parts.
    bundle_items = packed.select(F.col("parent_item").alias("item_code")).distinct()
    asked = facts.join(F.broadcast(bundle_items), "item_code", "left_semi").withColumns(voucher).select("invoice", *pack).distinct()
    by_invoice = (
        asked.join(bundles, pack)
        .groupBy("invoice")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.struct(*pack), "parts"))).alias("_packed"))
    )
    f = (
        facts.withColumns({"item_row": item_row, **voucher})
        .join(by_invoice, "invoice", "left")
        .withColumn("parts", F.try_element_at("_packed", F.struct(*pack)))
    )
    own_parts = F.filter("parts", lambda part: part["parent_detail_docname"] == F.col("item_row"))
    f = f.select(*facts.columns, "item_row", F.col("parts").isNotNull().alias("is_bundle"), F.explode_outer(own_parts).alias("part"))
    bundle = F.col("is_bundle")
    return f.select(
        *facts.columns,
        "item_row",
        "is_bundle",
        F.col("part").isNotNull().alias("has_part"),
        F.when(bundle, F.col("part.packed_item")).otherwise(F.col("item_code")).alias("probe_item"),
        F.when(bundle, F.col("part.packed_warehouse")).otherwise(F.col("warehouse")).alias("probe_warehouse"),
        F.when(bundle, F.col("part.packed_qty") if use_packed_qty else F.col("qty")).otherwise(F.col("qty")).alias(
            "probe_qty"
        ),
    )


def line_cost(
    facts: DataFrame,
    lookups: CostLookups,
    use_packed_qty: bool = False,
    currency_precision: int = 3,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Cost every fact line by the waterfall; adds ``buying_amount`` and ``cost_source``.

    Returns one row per fact line with the fact ``columns`` named, or all of them.
    Every probe is costed on its own, then the probes are summed per line in one
    aggregation whose grouping keys are the line and these columns (all fixed by
    the line), so the plan reads the facts once and the aggregate stays hash-based.

    The lines are the big side of every lookup, so they change places as seldom as
    possible: deliveries are found where the lines lie by invoice, items are
    broadcast, and ledger and order costs share one join, as no line needs both.
    """
    kept = [c for c in facts.columns if columns is None or c in {"line", "qty", "base_net_amount", *columns}]
    # What was delivered for an invoice, by item: as small as the invoice's own lines.
    links = (
        lookups.delivery_link.where(F.col("item_code").isNotNull())
        .groupBy("invoice")
        .agg(F.map_from_entries(F.collect_list(F.struct("item_code", F.struct("delivery_note", "dn_detail")))).alias("_links"))
    )
    linked = facts.join(links, "invoice", "left").select(*facts.columns, F.try_element_at("_links", F.col("item_code")).alias("link"))
    items = lookups.items.select(
        F.col("item_code").alias("probe_item"), (~truthy("is_stock_item")).alias("is_non_stock")
    )
    probes = _cost_probes(linked, lookups.packed, use_packed_qty).join(F.broadcast(items), "probe_item", "left")
    purchased = truthy("is_non_stock") & (is_set("project") | is_set("cost_center"))
    from_dn = is_set("dn_detail")

    def voucher_line(kind: Column, number: str, detail: str) -> Column:
        return F.struct(kind.alias("type"), F.col(number).alias("no"), F.col(detail).alias("detail"))

    # The voucher line that prices a probe if the ledger knows its item and warehouse, and the one that does
    # otherwise. Both are settled before the valuation lookup, so that it moves no other column of the line.
    own = F.when(from_dn, voucher_line(F.lit(DELIVERY_NOTE), "delivery_note", "item_row")).when(
        truthy("update_stock"), voucher_line(F.lit(SALES_INVOICE), "invoice", "item_row")
    )
    other = F.when(
        F.col("link.delivery_note").isNotNull(), voucher_line(F.lit(DELIVERY_NOTE), "link.delivery_note", "link.dn_detail")
    ).when(is_set("sales_order") & is_set("so_detail"), voucher_line(F.lit(SALES_ORDER), "sales_order", "so_detail"))
    carried = dict.fromkeys(
        [*kept, "posting_date", "posting_time", "is_bundle", "has_part", "probe_item", "probe_warehouse", "probe_qty"]
    )
    p = valuation_rate_asof(
        probes.select(
            *carried, purchased.alias("purchased"), F.when(~purchased, own).alias("own"), F.when(~purchased, other).alias("other")
        ),
        lookups.stock_ledger,
        item="probe_item",
        warehouse="probe_warehouse",
        company=lookups.company,
    )
    in_ledger = F.col("own").isNotNull() & truthy("has_ledger")
    step = (
        F.when(F.col("purchased"), F.lit("purchase"))
        .when(in_ledger, F.lit("ledger_line"))
        .when(F.col("other.type") == DELIVERY_NOTE, F.lit("ledger_delivery"))
        .when(F.col("other.type") == SALES_ORDER, F.lit("order_delivery"))
        .otherwise(F.lit("valuation"))
    )
    p = p.withColumns({"step": step, "lv": F.when(in_ledger, F.col("own")).otherwise(F.col("other"))}).select(
        *kept, "is_bundle", "has_part", "probe_item", "probe_qty", "valuation_rate", "step",
        F.col("lv.type").alias("lv_type"),
        # Lines without a lookup get a key of their own: it matches nothing, as the
        # voucher type is NULL, and keeps them from meeting in one task.
        F.when(F.col("lv").isNull(), F.col("line")).otherwise(F.col("lv.no")).alias("lv_no"),
        F.col("lv.detail").alias("lv_detail"),
        F.when(F.col("step") == "order_delivery", F.lit("")).otherwise(F.col("probe_warehouse")).alias("lv_warehouse"),
    )
    unit = lookups.unit_cost.select(
        F.col("voucher_type").alias("lv_type"),
        F.col("voucher_no").alias("lv_no"),
        F.col("voucher_detail_no").alias("lv_detail"),
        F.col("item_code").alias("probe_item"),
        F.col("warehouse").alias("lv_warehouse"),
        F.lit(True).alias("ledger_match"),
        "value_change",
        "abs_qty",
    )
    order = lookups.order_cost.select(
        F.lit(SALES_ORDER).alias("lv_type"), F.col("sales_order").alias("lv_no"), F.col("so_detail").alias("lv_detail"),
        F.col("item_code").alias("probe_item"), F.lit("").alias("lv_warehouse"), F.col("cost").alias("order_cost"),
    )
    rate = lookups.purchase_rate.select(F.col("item_code").alias("probe_item"), F.col("rate").alias("purchase_rate"))
    p = p.join(
        unit.unionByName(order, allowMissingColumns=True),
        ["lv_type", "lv_no", "lv_detail", "probe_item", "lv_warehouse"],
        "left",
    ).join(F.broadcast(rate), "probe_item", "left")
    # An order without delivered cost leaves the line to the valuation rate.
    uncosted = (F.col("step") == "order_delivery") & ~F.coalesce(F.col("order_cost") != 0, F.lit(False))
    p = p.withColumn("step", F.when(uncosted, F.lit("valuation")).otherwise(F.col("step")))
    qty = F.col("probe_qty")
    fallback = qty * F.coalesce(F.col("valuation_rate"), F.lit(0))
    ledger_amount = (
        F.when(~truthy("ledger_match"), F.lit(0))
        .when(F.col("value_change").isNotNull(), F.try_divide(qty * F.col("value_change"), F.col("abs_qty")))
        .otherwise(fallback)
    )
    amount = (
        F.when(F.col("step") == "purchase", qty * F.coalesce(F.col("purchase_rate"), F.lit(0)))
        .when(F.col("step").isin("ledger_line", "ledger_delivery"), ledger_amount)
        .when(F.col("step") == "order_delivery", F.col("order_cost"))
        .otherwise(fallback)
    )
    # A bundle line whose row packed nothing has a probe without a part: no amount.
    amount = F.when(F.col("is_bundle") & ~F.col("has_part"), F.lit(None)).otherwise(amount)
    step_code = F.array_position(F.array(*[F.lit(s) for s in STEPS]), F.col("step"))
    per_line = p.groupBy(*kept, "is_bundle").agg(
        F.sum(amount.cast("decimal(38,12)")).alias("_amount"),
        F.max(step_code).alias("_step"),
    )
    step_name = F.element_at(F.array(*[F.lit(s) for s in STEPS]), F.col("_step").cast("int"))
    return per_line.select(
        *kept,
        F.when(F.col("is_bundle"), F.coalesce(rounded("_amount", currency_precision), F.lit(0).cast(DEC)))
        .otherwise(rounded("_amount", currency_precision))
        .alias("buying_amount"),
        F.when(F.col("is_bundle"), F.lit("packed")).otherwise(step_name).alias("cost_source"),
    )


# ---------------------------------------------------------------------------
# Measures


def margin_columns(
    qty: Column | None,
    base_amount: Column,
    buying_amount: Column,
    currency_precision: int = 3,
    float_precision: int = 2,
) -> dict[str, Column]:
    """Gross profit, percent and rates from amounts (and quantity).

    Profit is rounded to the currency precision, percent is profit over revenue
    times 100 at the currency precision, rates are amount over qty at the float
    precision. A zero divisor gives 0.
    """
    cp, fp = currency_precision, float_precision
    gp = F.round(base_amount - buying_amount, cp)
    cols = {
        "base_amount": base_amount.cast(DEC),
        "buying_amount": buying_amount.cast(DEC),
        "gross_profit": gp.cast(DEC),
        "gross_profit_percent": F.round(F.coalesce(F.try_divide(gp * 100, base_amount), F.lit(0)), cp).cast(DEC),
    }
    if qty is None:
        cols = {"qty": F.lit(None).cast(DEC), **cols}
        cols["selling_rate"] = F.lit(None).cast(DEC)
        cols["buying_rate"] = F.lit(None).cast(DEC)
    else:
        cols = {"qty": qty.cast(DEC), **cols}
        cols["selling_rate"] = F.round(F.coalesce(F.try_divide(base_amount, qty), F.lit(0)), fp).cast(DEC)
        cols["buying_rate"] = F.round(F.coalesce(F.try_divide(buying_amount, qty), F.lit(0)), fp).cast(DEC)
    return cols


def line_margins(costed: DataFrame, currency_precision: int = 3, float_precision: int = 2) -> DataFrame:
    """Per-line measures: amounts rounded to the currency precision, then G9's ratios."""
    base = F.round(F.col("base_net_amount"), currency_precision)
    cols = margin_columns(F.col("qty"), base, F.col("buying_amount"), currency_precision, float_precision)
    return costed.withColumns(cols)


def gross_profit_lines(
    invoices: DataFrame,
    lines: DataFrame,
    items: DataFrame,
    stock_ledger: DataFrame,
    deliveries: DataFrame,
    purchases: DataFrame,
    filters: ProfitFilters,
    item_groups: DataFrame | None = None,
    use_packed_qty: bool = False,
    check: bool = True,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Costed invoice lines with their measures: the input of every grouping.

    ``columns`` names the fact columns that the caller reads; the others are left behind early.
    """
    facts = invoice_lines(invoices, lines, items, filters, item_groups)
    to_date = filters.to_date if filters.to_date is not None else "9999-12-31"
    lookups = cost_lookups(stock_ledger, deliveries, purchases, invoices, items, filters.company, to_date, check)
    costed = line_cost(facts, lookups, use_packed_qty, filters.currency_precision, columns)
    return line_margins(costed, filters.currency_precision, filters.float_precision)


# ---------------------------------------------------------------------------
# Groupings


def _grouped(
    margins: DataFrame,
    key: Column,
    labels: dict[str, Column],
    with_qty: bool = True,
    currency_precision: int = 3,
    float_precision: int = 2,
) -> DataFrame:
    keyed = margins.withColumn("_key", key).where(is_set("_key"))
    aggs = [
        F.sum("qty").alias("_qty"),
        F.sum("base_amount").alias("_base"),
        F.sum("buying_amount").alias("_buying"),
    ]
    if labels:
        oldest = F.struct(*[F.col(c) for c in LINE_AGE])
        aggs.append(F.min_by(F.struct(*[c.alias(n) for n, c in labels.items()]), oldest).alias("_labels"))
    g = keyed.groupBy("_key").agg(*aggs)
    measures = margin_columns(
        F.col("_qty") if with_qty else None,
        F.col("_base"),
        F.col("_buying"),
        currency_precision,
        float_precision,
    )
    return g.select(
        "_key",
        *[F.col(f"_labels.{n}").alias(n) for n in labels],
        *[measures[m].alias(m) for m in MEASURES],
    )


def profit_by_end_customer(margins: DataFrame, currency_precision: int = 3, float_precision: int = 2) -> DataFrame:
    """Gross profit per end customer; name and customer group from the oldest line."""
    g = _grouped(
        margins,
        F.col("end_customer_cf"),
        {"end_customer_name": F.col("end_customer_name_cf"), "customer_group": F.col("customer_group")},
        currency_precision=currency_precision,
        float_precision=float_precision,
    )
    return g.withColumnRenamed("_key", "end_customer")


# Dimensions of profit_by_dimension: key column, label of the oldest line, and
# whether quantity and rates are reported.
DIMENSIONS: dict[str, tuple[str, str | None, bool]] = {
    "item_code": ("item_code", "item_name", True),
    "item_group": ("item_group", None, True),
    "brand": ("brand", None, True),
    "warehouse": ("warehouse", None, True),
    "customer": ("customer", "customer_group", True),
    "customer_group": ("customer_group", None, True),
    "territory": ("territory", None, False),
    "project": ("project", None, False),
}


def profit_by_dimension(
    margins: DataFrame, dimension: str, currency_precision: int = 3, float_precision: int = 2
) -> DataFrame:
    """Gross profit per value of one dimension: ``key``, ``label`` and measures."""
    key, label, with_qty = DIMENSIONS[dimension]
    labels = {"label": F.col(label)} if label else {}
    g = _grouped(margins, F.col(key), labels, with_qty, currency_precision, float_precision)
    if not label:
        g = g.withColumn("label", F.lit(None).cast("string"))
    return g.select(F.col("_key").alias("key"), "label", *MEASURES)


def profit_monthly(margins: DataFrame, currency_precision: int = 3, float_precision: int = 2) -> DataFrame:
    """Gross profit per posting month, labelled like ``Jan 2024``."""
    g = _grouped(
        margins.withColumn("_month_start", F.trunc("posting_date", "month")),
        F.date_format(F.col("_month_start"), "yyyy-MM"),
        {"month_start": F.col("_month_start")},
        currency_precision=currency_precision,
        float_precision=float_precision,
    )
    return g.select(F.date_format("month_start", "MMM yyyy").alias("month"), "month_start", *MEASURES)


def profit_by_sales_person(
    margins: DataFrame, invoices: DataFrame, currency_precision: int = 3, float_precision: int = 2
) -> DataFrame:
    """Gross profit credited to each sales person; every member gets the whole line.

    ``allocated_amount`` is the person's value on the oldest credited line, not
    a sum. Invoices without a team do not appear.
    """
    team = invoices.select(F.col("name").alias("invoice"), F.inline("sales_team")).select(
        "invoice", "sales_person", "allocated_amount"
    )
    credited = margins.join(team, "invoice")
    g = _grouped(
        credited,
        F.col("sales_person"),
        {"allocated_amount": F.col("allocated_amount")},
        currency_precision=currency_precision,
        float_precision=float_precision,
    )
    return g.select(F.col("_key").alias("sales_person"), "allocated_amount", *MEASURES)


def profit_by_payment_term(
    margins: DataFrame, invoices: DataFrame, currency_precision: int = 3
) -> DataFrame:
    """Revenue and cost weighted by each invoice's payment-term shares.

    A return counts 100% under ``Sales Return``. Otherwise each schedule entry
    takes its ``invoice_portion`` when non-zero, else ``payment_amount`` as a
    share of the line's net amount (0 for a zero line). No schedule, or a NULL
    term, is ``No Terms`` (100% without a schedule).
    """
    schedule = invoices.select(F.col("name").alias("_sched_invoice"), F.inline("payment_schedule")).select(
        "_sched_invoice", "payment_term", "invoice_portion", "payment_amount", F.lit(True).alias("_scheduled")
    )
    is_return = truthy("is_return")
    # One pass over the lines: only non-returns look up their schedule, so a
    # return keeps a single row.
    m = margins.join(schedule, (F.col("invoice") == F.col("_sched_invoice")) & ~is_return, "left")
    portion = (
        F.when(is_return, F.lit(100))
        .when(~truthy("_scheduled"), F.lit(100))
        .when(F.coalesce(F.col("invoice_portion") != 0, F.lit(False)), F.col("invoice_portion"))
        .otherwise(F.coalesce(F.try_divide(F.col("payment_amount") * 100, F.col("base_net_amount")), F.lit(0)))
    )
    weighted = m.select(
        F.when(is_return, F.lit("Sales Return"))
        .otherwise(F.coalesce(F.col("payment_term"), F.lit("No Terms")))
        .alias("payment_term"),
        (F.col("base_amount") * portion / 100).alias("_base"),
        (F.col("buying_amount") * portion / 100).alias("_buying"),
    )
    g = weighted.groupBy("payment_term").agg(
        F.round(F.sum("_base"), currency_precision).alias("_b"),
        F.round(F.sum("_buying"), currency_precision).alias("_c"),
    )
    cols = margin_columns(None, F.col("_b"), F.col("_c"), currency_precision)
    return g.select(
        "payment_term",
        cols["base_amount"].alias("base_amount"),
        cols["buying_amount"].alias("buying_amount"),
        cols["gross_profit"].alias("gross_profit"),
        cols["gross_profit_percent"].alias("gross_profit_percent"),
    )


# Fact columns that costed_lines reads.
COSTED_COLUMNS = [
    *LINE_AGE, "item_code", "item_name", "item_group", "brand", "warehouse", "customer", "customer_group", "territory", "project",
    "end_customer_cf", "end_customer_name_cf", "is_return",
]


def costed_lines(margins: DataFrame) -> DataFrame:
    """Costed lines as a table of their own: what every grouping needs, and no column that only costing does."""
    return margins.select(
        "line", "invoice", "idx", "posting_date", "posting_time", "item_code", "item_name", "item_group", "brand",
        "warehouse", "customer", "customer_group", "territory", "project", F.col("end_customer_cf").alias("end_customer"),
        F.col("end_customer_name_cf").alias("end_customer_name"), "is_return", "cost_source", "qty", "base_amount",
        "buying_amount", "gross_profit",
    )


# The reports of profit_groupings: key column and the label that the oldest line gives.
GROUPINGS = {
    "end_customer": "end_customer_name", "month": None, **{dimension: label for dimension, (_, label, _) in DIMENSIONS.items()},
}
TOTAL = "total"


def profit_groupings(lines: DataFrame, currency_precision: int = 3, float_precision: int = 2) -> DataFrame:
    """All single-key gross-profit reports and the end customers' total over :func:`costed_lines`.

    One row per ``dimension`` and ``key`` that is set; measures and labels are those of the single reports. The
    row of dimension ``total`` covers the lines that have an end customer. Each line meets all groupings in one
    aggregation (grouping sets), which combines them before the exchange. Finding the oldest line sorts its input,
    so labels are gathered on their own, only for the groupings that have one.
    """
    keys = [*GROUPINGS, TOTAL]
    keyed = lines.withColumn("month", F.date_format("posting_date", "yyyy-MM")).withColumn(TOTAL, F.when(is_set("end_customer"), F.lit("")))

    def dimension(of: list[str]) -> Column:
        return F.coalesce(*[F.when(F.grouping(key) == 0, F.lit(key)) for key in of]).alias("dimension")

    sums = keyed.groupingSets([[key] for key in keys], *keys).agg(
        dimension(keys), F.sum("qty").alias("_qty"), F.sum("base_amount").alias("_base"), F.sum("buying_amount").alias("_buying")
    ).select("dimension", F.coalesce(*keys).alias("key"), "_qty", "_base", "_buying")
    labelled = {key: label for key, label in GROUPINGS.items() if label}
    renamed = {label: f"_{label}" for label in labelled.values()}
    labels = keyed.withColumns({new: F.col(old) for old, new in renamed.items()}).groupingSets([[key] for key in labelled], *labelled).agg(
        dimension([*labelled]), F.min_by(F.struct(*renamed.values()), F.struct(*LINE_AGE)).alias("_labels")
    )
    label = F.coalesce(*[F.when(F.col("dimension") == key, F.col(f"_labels._{of}")) for key, of in labelled.items()])
    grouped = sums.join(labels.select("dimension", F.coalesce(*labelled).alias("key"), label.alias("label")), ["dimension", "key"], "left")
    no_qty = F.col("dimension").isin([dimension for dimension, (_, _, with_qty) in DIMENSIONS.items() if not with_qty])
    cols = margin_columns(F.when(~no_qty, F.col("_qty")), F.col("_base"), F.col("_buying"), currency_precision, float_precision)
    cols |= {rate: F.when(~no_qty, cols[rate]) for rate in ("selling_rate", "buying_rate")}
    return grouped.select("dimension", "key", "label", *[cols[m].alias(m) for m in MEASURES]).where(
        is_set("key") | (F.col("key").isNotNull() & (F.col("dimension") == TOTAL))
    )


def profit_bridge(lines: DataFrame, year: int, currency_precision: int = 3) -> DataFrame:
    """Why each item's gross profit changed from the year before to ``year``, over :func:`costed_lines`.

    For items sold in both years, the change splits into more or less volume at last year's profit per unit,
    another price and another unit cost. Of new and dropped items, and those whose returns outweigh their
    sales, the whole change is an effect of the assortment.
    """
    measures = {"q": "qty", "r": "base_amount", "c": "buying_amount"}
    sold = F.year("posting_date")
    sums = [
        F.coalesce(F.sum(F.when(sold == year - 1 + n, F.col(column))), F.lit(0)).cast("decimal(28,6)").alias(f"{m}{n}")
        for m, column in measures.items()
        for n in (0, 1)
    ]
    per_item = lines.where(sold.isin(year - 1, year)).groupBy("item_code").agg(*sums)
    before, now = F.col("r0") - F.col("c0"), F.col("r1") - F.col("c1")
    both = (F.col("q0") > 0) & (F.col("q1") > 0)

    def at_volume(amount: Column) -> Column:
        """Last year's amount at this year's quantity."""
        return F.try_divide(amount * F.col("q1"), F.col("q0"))

    effects = {
        "volume_effect": at_volume(before) - before,
        "price_effect": F.col("r1") - at_volume(F.col("r0")),
        "cost_effect": at_volume(F.col("c0")) - F.col("c1"),
    }
    return per_item.select(
        "item_code",
        rounded(before, currency_precision).alias(f"profit_{year - 1}"),
        rounded(now, currency_precision).alias(f"profit_{year}"),
        *[rounded(F.when(both, effect).otherwise(0), currency_precision).alias(name) for name, effect in effects.items()],
        rounded(F.when(both, 0).otherwise(now - before), currency_precision).alias("assortment_effect"),
    )


def profit_total(report: DataFrame, currency_precision: int = 3, float_precision: int = 2) -> DataFrame:
    """One total row over a grouped report: sums, then ratios from the sums."""
    g = report.agg(
        F.sum("qty").alias("_qty"), F.sum("base_amount").alias("_base"), F.sum("buying_amount").alias("_buying")
    )
    cols = margin_columns(F.col("_qty"), F.col("_base"), F.col("_buying"), currency_precision, float_precision)
    return g.select(*[cols[m].alias(m) for m in MEASURES])


# ---------------------------------------------------------------------------
# Returns and the invoice tree


def net_returns(
    margins: DataFrame,
    invoices: DataFrame,
    lines: DataFrame,
    currency_precision: int = 3,
    float_precision: int = 2,
) -> DataFrame:
    """Invoice lines net of the submitted returns raised against their invoice.

    Returned quantity of an (invoice, item) is taken from its lines once,
    highest idx first. The whole returned amount is taken off too, spread over the
    lines by the quantity they gave up; a credit without quantity goes to the line
    with the highest idx. Cost is repriced as net qty x the line's
    rounded buying rate, and the measures are recomputed.
    """
    rets = (
        invoices.where((F.col("docstatus") == 1) & truthy("is_return") & F.col("return_against").isNotNull())
        .select(F.col("name").alias("return_invoice"), F.col("return_against").alias("invoice"))
        .join(
            lines.select(F.col("parent").alias("return_invoice"), "item_code", "stock_qty", "base_net_amount"),
            "return_invoice",
        )
        .groupBy("invoice", "item_code")
        .agg(
            F.sum(-F.col("stock_qty")).alias("ret_qty"),
            F.sum(F.round(F.col("base_net_amount"), currency_precision)).alias("ret_amount"),
        )
    )
    w = Window.partitionBy("invoice", "item_code").orderBy(F.col("idx").desc(), F.col("line").desc())
    before = F.coalesce(F.sum("qty").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    m = margins.join(rets, ["invoice", "item_code"], "left")
    m = m.withColumn(
        "taken",
        F.when(
            F.col("ret_qty").isNull(), F.lit(0)
        ).otherwise(F.greatest(F.lit(0), F.least(F.col("qty"), F.col("ret_qty") - before))),
    )
    all_taken = F.sum("taken").over(Window.partitionBy("invoice", "item_code"))
    m = m.withColumns({"all_taken": all_taken, "is_last": F.row_number().over(w) == 1})
    net_qty = F.col("qty") - F.col("taken")
    unspread = F.when((F.col("all_taken") == 0) & F.col("is_last"), F.col("ret_amount"))
    net_base = F.col("base_amount") + F.coalesce(
        F.try_divide(F.col("ret_amount") * F.col("taken"), F.col("all_taken")), unspread, F.lit(0)
    )
    net_buying = F.when(F.col("ret_qty").isNull(), F.col("buying_amount")).otherwise(
        F.round(net_qty * F.col("buying_rate"), currency_precision)
    )
    cols = margin_columns(net_qty, F.round(net_base, currency_precision), net_buying, currency_precision, float_precision)
    return m.withColumns(cols).drop("ret_qty", "ret_amount", "taken", "all_taken", "is_last")


def bundle_components(lines: DataFrame, items: DataFrame, lookups: CostLookups) -> DataFrame:
    """One level of each bundle line's recipe, as facts to be costed like a line.

    Component qty is the line qty times the recipe qty. Revenue is the delivery's
    packed rate x qty when the line's delivery packed the component, else 0.
    The component is costed by the waterfall with the delivery line, project and
    cost centre inherited from the bundle's line; ``idx`` is that line's, and
    ``component_idx`` orders its components.
    """
    recipe = items.select(F.col("item_code").alias("bundle"), F.inline("bundle_items")).select(
        "bundle", F.col("idx").alias("component_idx"), F.col("item_code").alias("component"), F.col("qty").alias("recipe_qty")
    )
    sold = lines.select(
        "line", "invoice", "idx", "posting_date", "posting_time", "project", "cost_center", "delivery_note",
        "dn_detail", "end_customer_cf", "customer", "warehouse", F.col("item_code").alias("bundle"), F.col("qty").alias("line_qty"),
    )
    comp = sold.join(F.broadcast(recipe), "bundle")
    dn_packed = lookups.packed.where(F.col("voucher_type") == DELIVERY_NOTE).groupBy(
        F.col("voucher_no").alias("delivery_note"), F.col("parent_detail_docname").alias("dn_detail"),
        F.col("packed_item").alias("component"),
    ).agg(F.max_by(F.struct("packed_rate", "packed_warehouse"), F.col("packed_name")).alias("pk"))
    comp = comp.join(dn_packed, ["delivery_note", "dn_detail", "component"], "left")
    qty = F.col("line_qty") * F.col("recipe_qty")
    return comp.select(
        F.concat_ws("#", "line", F.col("component_idx").cast("string")).alias("line"),
        "invoice",
        "idx",
        "component_idx",
        F.lit(True).alias("is_component"),
        F.col("component").alias("item_code"),
        F.coalesce(F.col("pk.packed_warehouse"), F.col("warehouse")).alias("warehouse"),
        qty.cast(DEC).alias("qty"),
        F.when(F.col("pk").isNotNull(), F.col("pk.packed_rate") * qty).otherwise(F.lit(0)).cast(DEC).alias(
            "base_net_amount"
        ),
        "posting_date",
        "posting_time",
        "project",
        "cost_center",
        "delivery_note",
        "dn_detail",
        F.lit(None).cast("string").alias("sales_order"),
        F.lit(None).cast("string").alias("so_detail"),
        F.lit(False).alias("update_stock"),
        "end_customer_cf",
        "customer",
    )


# Fact columns that profit_invoice_tree reads.
TREE_COLUMNS = [*LINE_AGE, "item_code", "customer", "component_idx", "is_component"]


def invoice_tree_lines(
    invoices: DataFrame, lines: DataFrame, items: DataFrame, lookups: CostLookups, filters: ProfitFilters
) -> DataFrame:
    """Costed invoice lines and, marked ``is_component``, the components of their bundles.

    Both go through one costing, so the stock ledger is read and ordered once for the whole tree.
    """
    bundles = items.where(F.size("bundle_items") > 0).select("item_code")
    bundle_lines = invoice_lines(invoices, lines.join(F.broadcast(bundles), "item_code", "left_semi"), items, filters)
    facts = invoice_lines(invoices, lines, items, filters).unionByName(
        bundle_components(bundle_lines, items, lookups), allowMissingColumns=True
    )
    costed = line_cost(facts, lookups, currency_precision=filters.currency_precision, columns=TREE_COLUMNS)
    return line_margins(costed, filters.currency_precision, filters.float_precision)


def profit_invoice_tree(
    margins: DataFrame,
    invoices: DataFrame,
    lines: DataFrame,
    items: DataFrame,
    deliveries: DataFrame,
    lookups: CostLookups,
    currency_precision: int = 3,
    float_precision: int = 2,
) -> DataFrame:
    """Three-level tree: invoice (indent 0), its lines net of returns (indent 1)
    and bundle components (indent 2), newest invoice first.

    An invoice row carries its ``base_net_total`` and the summed cost of its
    lines before returns, without quantity or rates. ``margins`` are best those of
    :func:`invoice_tree_lines`; without components among them, these are costed here.
    """
    # Three parts of the tree read the costed lines; they are written once to
    # the session's checkpoint folder instead of being costed three times.
    checkpoint_dir(margins.sparkSession)
    margins = margins.checkpoint(eager=True)
    if "is_component" in margins.columns:
        comps = margins.where(truthy("is_component"))
        margins = margins.where(~truthy("is_component")).drop("component_idx", "is_component")
    else:
        costed = line_cost(bundle_components(margins, items, lookups), lookups, currency_precision=currency_precision)
        comps = line_margins(costed, currency_precision, float_precision)
    header_cost = margins.groupBy("invoice").agg(F.sum("buying_amount").alias("_buying"))
    heads = (
        invoices.select(
            F.col("name").alias("invoice"), "posting_date", "posting_time", "customer", "customer_group",
            "end_customer_cf", "base_net_total",
        )
        .join(header_cost, "invoice")
    )
    hcols = margin_columns(None, F.round("base_net_total", currency_precision), F.col("_buying"), currency_precision, float_precision)
    head_rows = heads.select(
        "invoice", F.lit(0).alias("indent"), F.lit(None).cast("string").alias("line"),
        F.lit(None).cast("string").alias("item_code"), "posting_date", "posting_time", "customer",
        F.lit(0).alias("_idx"), F.lit(0).alias("_part"), *[hcols[m].alias(m) for m in MEASURES],
    )
    net = net_returns(margins, invoices, lines, currency_precision, float_precision)
    net = net.where((F.col("qty") != 0) | (F.col("base_amount") != 0))
    line_rows = net.select(
        "invoice", F.lit(1).alias("indent"), "line", "item_code", "posting_date", "posting_time", "customer",
        F.col("idx").alias("_idx"), F.lit(0).alias("_part"), *MEASURES,
    )
    comp_rows = comps.select(
        "invoice", F.lit(2).alias("indent"), "line", "item_code", "posting_date", "posting_time", "customer",
        F.col("idx").alias("_idx"), F.col("component_idx").alias("_part"), *MEASURES,
    )
    tree = head_rows.unionByName(line_rows).unionByName(comp_rows)
    return tree.orderBy(
        F.col("posting_date").desc(), F.col("posting_time").desc(), F.col("invoice").desc(), "_idx", "indent", "_part"
    ).drop("_idx", "_part")
