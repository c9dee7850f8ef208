"""Stock reports over the stock ledger: shortage, balances, periods, ageing.

Balances are sums over ledger entries, so every report here is an aggregation
with map-side combine; none needs the entries of one item in one task. Running
quantities use the day-bucketed scans of :mod:`unitledger.operators.windows`.
"""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.functions.columns import DEC, truthy
from unitledger.operators.windows import day_hour_bucket, segmented_running_sum

LEDGER_ORDER = ["posting_date", "posting_time", "creation", "name"]


def _date(value) -> Column:
    return F.lit(value).cast("date")


def live_entries(stock_ledger: DataFrame) -> DataFrame:
    """Uncancelled ledger entries."""
    return stock_ledger.where(~truthy("is_cancelled"))


def bin_quantities(stock_ledger: DataFrame) -> DataFrame:
    """Quantity on hand per (item, warehouse): the sum of uncancelled entries."""
    return live_entries(stock_ledger).groupBy("item_code", "warehouse").agg(F.sum("actual_qty").alias("actual_qty"))


def item_shortage(
    items: DataFrame,
    bins: DataFrame,
    item_code: str | None = None,
    item_group: str | None = None,
    warehouse: str | None = None,
    only_disabled: bool = False,
    only_shortage: bool = True,
) -> DataFrame:
    """Items at or below safety stock per (item, warehouse).

    ``buffer = actual - safety``; ``ratio = actual / safety`` when safety is
    positive, else 0. A shortage is an unrounded buffer of 0 or less. Buffer
    and ratio are rounded to one place; rows sort by rounded ratio, item and
    warehouse. ``only_disabled`` keeps disabled items only (off keeps all).
    """
    it = items.select("item_code", "item_name", "item_group", "safety_stock", "disabled")
    if only_disabled:
        it = it.where(truthy("disabled"))
    if item_code is not None:
        it = it.where(F.col("item_code") == item_code)
        bins = bins.where(F.col("item_code") == item_code)
    if item_group is not None:
        it = it.where(F.col("item_group") == item_group)
    if warehouse is not None:
        bins = bins.where(F.col("warehouse") == warehouse)
    j = bins.join(it, "item_code")
    safety = F.coalesce(F.col("safety_stock"), F.lit(0))
    buffer = F.col("actual_qty") - safety
    ratio = F.when(safety > 0, F.col("actual_qty") / safety).otherwise(F.lit(0))
    out = j.withColumns({"_buffer": buffer, "_ratio": ratio})
    if only_shortage:
        out = out.where(F.col("_buffer") <= 0)
    return out.select(
        "item_code",
        "item_name",
        "item_group",
        "warehouse",
        F.col("actual_qty").cast(DEC).alias("actual_qty"),
        safety.cast(DEC).alias("safety_stock"),
        F.round("_buffer", 1).cast(DEC).alias("buffer"),
        F.round("_ratio", 1).cast(DEC).alias("ratio"),
    ).orderBy("ratio", "item_code", "warehouse")


def stock_balance(
    stock_ledger: DataFrame,
    from_date,
    to_date,
    items: DataFrame | None = None,
    item_code: str | None = None,
    item_group: str | None = None,
    warehouse: str | None = None,
    company: str | None = None,
) -> DataFrame:
    """Opening, in, out and closing quantity and value per (item, warehouse).

    Opening sums entries before ``from_date``; in and out split the entries in
    the range by the sign of their quantity (out as positive numbers); closing is
    opening + in - out and ``val_rate`` is closing value over closing qty (0 for
    no qty). Rows with every measure zero are dropped.
    """
    sle = live_entries(stock_ledger).where(F.col("posting_date") <= _date(to_date))
    if company is not None:
        sle = sle.where(F.col("company") == company)
    if item_code is not None:
        sle = sle.where(F.col("item_code") == item_code)
    if warehouse is not None:
        sle = sle.where(F.col("warehouse") == warehouse)
    if item_group is not None:
        if items is None:
            raise ValueError("an item-group filter needs the item table")
        sle = sle.join(items.where(F.col("item_group") == item_group).select("item_code"), "item_code", "left_semi")
    before = F.col("posting_date") < _date(from_date)
    inside = ~before
    q, v = F.col("actual_qty"), F.col("stock_value_difference")
    zero = F.lit(0).cast(DEC)

    def total(cond: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)), zero)

    g = sle.groupBy("item_code", "warehouse").agg(
        total(before, q).alias("opening_qty"),
        total(before, v).alias("opening_val"),
        total(inside & (q > 0), q).alias("in_qty"),
        total(inside & (q > 0), v).alias("in_val"),
        total(inside & (q < 0), -q).alias("out_qty"),
        total(inside & (q < 0), -v).alias("out_val"),
    )
    g = g.withColumns(
        {
            "bal_qty": F.col("opening_qty") + F.col("in_qty") - F.col("out_qty"),
            "bal_val": F.col("opening_val") + F.col("in_val") - F.col("out_val"),
        }
    ).withColumn("val_rate", F.coalesce(F.try_divide(F.col("bal_val"), F.col("bal_qty")), F.lit(0)))
    measures = ["opening_qty", "opening_val", "in_qty", "in_val", "out_qty", "out_val", "bal_qty", "bal_val", "val_rate"]
    nonzero = None
    for m in measures:
        cond = F.col(m) != 0
        nonzero = cond if nonzero is None else (nonzero | cond)
    return g.where(nonzero).select("item_code", "warehouse", *[F.col(m).cast(DEC).alias(m) for m in measures])


def period_starts(year_start: dt.date, grain_months: int, count: int | None = None) -> list[dt.date]:
    """Starts of the periods of a fiscal year: year start + k x grain months."""
    n = count if count is not None else 12 // grain_months
    out = []
    for k in range(n):
        month = year_start.month - 1 + k * grain_months
        out.append(dt.date(year_start.year + month // 12, month % 12 + 1, min(year_start.day, calendar.monthrange(year_start.year + month // 12, month % 12 + 1)[1])))
    return out


GRAINS = {"Monthly": 1, "Quarterly": 3, "Half-Yearly": 6, "Yearly": 12}


def _periods(year_start: dt.date, year_end: dt.date, grain: str) -> list[tuple[dt.date, dt.date]]:
    step = GRAINS[grain]
    if step == 12:
        return [(year_start, year_end)]
    starts = period_starts(year_start, step)
    ends = [s - dt.timedelta(days=1) for s in starts[1:]] + [year_end]
    return list(zip(starts, ends))


def stock_balance_by_period(
    stock_ledger: DataFrame, year_start: dt.date, year_end: dt.date, grain: str = "Quarterly"
) -> DataFrame:
    """Opening and closing stock per (item, warehouse) and period of a fiscal year.

    One aggregation per key produces the balance before the year and the net
    movement of each period; openings and closings then follow by addition, so
    idle periods carry the last balance. Keys are those with an entry up to the
    year end.
    """
    periods = _periods(year_start, year_end, grain)
    sle = live_entries(stock_ledger).where(F.col("posting_date") <= _date(year_end))
    d, q, v = F.col("posting_date"), F.col("actual_qty"), F.col("stock_value_difference")
    zero = F.lit(0).cast(DEC)
    aggs = [
        F.coalesce(F.sum(F.when(d < _date(year_start), q)), zero).alias("q0"),
        F.coalesce(F.sum(F.when(d < _date(year_start), v)), zero).alias("v0"),
    ]
    for k, (start, end) in enumerate(periods):
        inside = (d >= _date(start)) & (d <= _date(end))
        aggs.append(F.coalesce(F.sum(F.when(inside, q)), zero).alias(f"q{k + 1}"))
        aggs.append(F.coalesce(F.sum(F.when(inside, v)), zero).alias(f"v{k + 1}"))
    g = sle.groupBy("item_code", "warehouse").agg(*aggs)
    rows = []
    open_q, open_v = F.col("q0"), F.col("v0")
    for k, (start, end) in enumerate(periods):
        close_q = open_q + F.col(f"q{k + 1}")
        close_v = open_v + F.col(f"v{k + 1}")
        rows.append(
            F.struct(
                _date(start).alias("period_start"),
                _date(end).alias("period_end"),
                open_q.cast(DEC).alias("opening_qty"),
                open_v.cast(DEC).alias("opening_val"),
                close_q.cast(DEC).alias("bal_qty"),
                close_v.cast(DEC).alias("bal_val"),
            )
        )
        open_q, open_v = close_q, close_v
    return g.select("item_code", "warehouse", F.inline(F.array(*rows)))


def period_label(start: dt.date, end: dt.date) -> str:
    """``Jan`` for a one-month period, ``Jan - Mar`` otherwise."""
    a, b = start.strftime("%b"), end.strftime("%b")
    return a if (start.year, start.month) == (end.year, end.month) else f"{a} - {b}"


def stock_balance_wide(
    stock_ledger: DataFrame, year_start: dt.date, year_end: dt.date, grain: str = "Quarterly"
) -> DataFrame:
    """Period balances as one row per (item, warehouse).

    Columns ``opening_qty_<label>``, ``opening_val_<label>``, ``bal_qty_<label>``
    and ``bal_val_<label>`` per period, labels like ``Jan_Mar``, built by a
    pivot over the known period starts.
    """
    periods = _periods(year_start, year_end, grain)
    long = stock_balance_by_period(stock_ledger, year_start, year_end, grain)
    labels = {s: period_label(s, e).replace(" - ", "_") for s, e in periods}
    keyed = long.withColumn("period", F.date_format("period_start", "yyyy-MM-dd"))
    wide = keyed.groupBy("item_code", "warehouse").pivot("period", [s.isoformat() for s, _ in periods]).agg(
        F.first("opening_qty").alias("opening_qty"),
        F.first("opening_val").alias("opening_val"),
        F.first("bal_qty").alias("bal_qty"),
        F.first("bal_val").alias("bal_val"),
    )
    renames = {}
    for s, _ in periods:
        for m in ["opening_qty", "opening_val", "bal_qty", "bal_val"]:
            renames[f"{s.isoformat()}_{m}"] = f"{m}_{labels[s]}"
    return wide.withColumnsRenamed(renames)


def stock_ageing(stock_ledger: DataFrame, as_of) -> DataFrame:
    """First-in-first-out age of the stock remaining per (item, warehouse).

    Issues consume the earliest receipts first: what remains of a receipt is
    the receipts up to and including it minus all issues, clamped to 0..its qty.
    Ages are days from the receipt's posting date to ``as_of``; the average is
    weighted by remaining qty. Keys with nothing remaining are dropped.
    """
    sle = live_entries(stock_ledger).where(F.col("posting_date") <= _date(as_of))
    keys = ["item_code", "warehouse"]
    issues = sle.where(F.col("actual_qty") < 0).groupBy(*keys).agg(F.sum(-F.col("actual_qty")).alias("issued"))
    receipts = sle.where(F.col("actual_qty") > 0).select(*keys, "posting_date", "posting_time", "name", "actual_qty")
    run = segmented_running_sum(
        receipts.withColumn("_bucket", day_hour_bucket()), keys, "_bucket", ["posting_date", "posting_time", "name"],
        {"cum_in": "actual_qty"},
    ).drop("_bucket")
    issued = F.coalesce(F.col("issued"), F.lit(0))
    remaining = F.least(F.col("actual_qty"), F.greatest(F.lit(0), F.col("cum_in") - issued))
    r = run.join(issues, keys, "left").withColumns(
        {"remaining": remaining, "age": F.datediff(_date(as_of), F.col("posting_date"))}
    ).where(F.col("remaining") > 0)
    g = r.groupBy(*keys).agg(
        F.sum("remaining").alias("remaining_qty"),
        F.sum(F.col("remaining") * F.col("age")).alias("_weighted"),
        F.max("age").alias("oldest_age"),
        F.min("age").alias("newest_age"),
    )
    return g.select(
        *keys,
        F.col("remaining_qty").cast(DEC).alias("remaining_qty"),
        (F.col("_weighted").cast("double") / F.col("remaining_qty").cast("double")).alias("average_age"),
        F.col("oldest_age").cast("int").alias("oldest_age"),
        F.col("newest_age").cast("int").alias("newest_age"),
    )


def stock_in_uom(balances: DataFrame, conversions: DataFrame, uom: str) -> DataFrame:
    """Balances with quantities also expressed in ``uom``.

    ``conversions`` holds (item_code, uom, conversion_factor): stock units per
    one ``uom``. Quantity columns are divided by the factor; NULL without one.
    """
    factors = conversions.where(F.col("uom") == uom).select(
        "item_code", F.col("conversion_factor").alias("_factor")
    )
    qty_cols = [c for c in balances.columns if c.endswith("_qty")]
    out = balances.join(factors, "item_code", "left")
    return out.withColumns(
        {f"{c}_{uom.lower().replace(' ', '_')}": F.try_divide(F.col(c), F.col("_factor")).cast(DEC) for c in qty_cols}
    ).drop("_factor")


def stock_variant_attributes(balances: DataFrame, attributes: DataFrame, names: list[str]) -> DataFrame:
    """Balances with one column per variant attribute in ``names``.

    ``attributes`` holds (item_code, attribute, attribute_value); the pivot is
    over the explicit attribute list, so its width is fixed by the caller.
    """
    wide = (
        attributes.where(F.col("attribute").isin(names))
        .groupBy("item_code")
        .pivot("attribute", names)
        .agg(F.first("attribute_value"))
    )
    return balances.join(wide, "item_code", "left")


def stock_timeline(stock_ledger: DataFrame, item_code: str) -> DataFrame:
    """Running quantity and value after every uncancelled entry of one item, per warehouse."""
    sle = live_entries(stock_ledger).where(F.col("item_code") == item_code)
    run = segmented_running_sum(
        sle.select(
            "name", "item_code", "warehouse", *LEDGER_ORDER[:3], "actual_qty", "stock_value_difference",
            day_hour_bucket().alias("_bucket"),
        ),
        ["item_code", "warehouse"],
        "_bucket",
        LEDGER_ORDER,
        {"run_qty": "actual_qty", "run_value": "stock_value_difference"},
    )
    return run.select(
        "name",
        "warehouse",
        "posting_date",
        F.col("run_qty").cast(DEC).alias("run_qty"),
        F.col("run_value").cast(DEC).alias("run_value"),
    )


def stock_year_report(stock_ledger: DataFrame, year_start: dt.date, year_end: dt.date, grain: str = "Quarterly") -> DataFrame:
    """Each period's opening and closing balance beside the whole year's measures, per (item, warehouse).

    Period columns carry the period's number from 1 (``opening_qty_1``, ``bal_val_4``). Entries of the year count as
    in when their quantity is 0 or more, else as out with the sign reversed. One aggregation
    gives all sums; balances follow by addition. Rows whose whole-year measures are all 0 are dropped.
    """
    periods = _periods(year_start, year_end, grain)
    sle = live_entries(stock_ledger).where(F.col("posting_date") <= _date(year_end))
    day = F.col("posting_date")
    this_year = day >= _date(year_start)
    inward = F.col("actual_qty") >= 0
    sums, columns = [], {}
    for measure, value in (("qty", F.col("actual_qty")), ("val", F.col("stock_value_difference"))):
        parts = {
            f"opening_{measure}": (~this_year, value),
            f"in_{measure}": (this_year & inward, value),
            f"out_{measure}": (this_year & ~inward, -value),
            **{f"_{measure}_{n}": (day.between(_date(a), _date(b)), value) for n, (a, b) in enumerate(periods, 1)},
        }
        sums += [F.coalesce(F.sum(F.when(when, v)), F.lit(0)).alias(name) for name, (when, v) in parts.items()]
        balance = F.col(f"opening_{measure}")
        for n in range(1, len(periods) + 1):
            columns[f"opening_{measure}_{n}"] = balance
            balance = balance + F.col(f"_{measure}_{n}")
            columns[f"bal_{measure}_{n}"] = balance
        columns |= {name: F.col(name) for name in (f"opening_{measure}", f"in_{measure}", f"out_{measure}")}
        columns[f"bal_{measure}"] = balance
    columns["val_rate"] = F.round(F.coalesce(F.try_divide(columns["bal_val"], columns["bal_qty"]), F.lit(0)), 6)
    wide = sle.groupBy("item_code", "warehouse").agg(*sums)
    wide = wide.select("item_code", "warehouse", *[column.cast(DEC).alias(name) for name, column in columns.items()])
    of_period = [f"{m}_{n}" for n in range(1, len(periods) + 1) for m in ("opening_qty", "opening_val", "bal_qty", "bal_val")]
    of_year = [f"{m}_{x}" for m in ("opening", "in", "out", "bal") for x in ("qty", "val")] + ["val_rate"]
    return wide.where(reduce(Column.__or__, [F.col(m) != 0 for m in of_year])).select("item_code", "warehouse", *of_period, *of_year)


DEMAND_VOUCHERS = ("Sales Invoice", "Delivery Note")


def stock_demand_forecast(stock_ledger: DataFrame, learn_until: dt.date, months: int = 6, half_life: int = 12) -> DataFrame:
    """Expected monthly demand per (item, warehouse) for the months after ``learn_until``, the end of a month.

    Demand is what sales and deliveries took out of stock. The forecast is the weighted average of all months
    since the first demand, idle ones included; a month counts half as much as one ``half_life`` months later.
    Single months say little about the same month of the next year, so none is repeated.
    """
    sold = live_entries(stock_ledger).where(
        (F.col("posting_date") <= _date(learn_until)) & (F.col("actual_qty") < 0) & F.col("voucher_type").isin(*DEMAND_VOUCHERS)
    )
    month_of = F.year("posting_date") * 12 + F.month("posting_date")
    decay = 0.5 ** (1 / half_life)
    age = F.lit(learn_until.year * 12 + learn_until.month) - month_of
    history = sold.groupBy("item_code", "warehouse").agg(
        F.sum(-F.col("actual_qty").cast("double") * F.pow(F.lit(decay), age)).alias("demand"), (F.max(age) + 1).alias("n")
    )
    weights = (1 - F.pow(F.lit(decay), F.col("n"))) / (1 - decay)
    ahead = F.sequence(F.add_months(F.trunc(_date(learn_until), "month"), 1), F.add_months(_date(learn_until), months), F.expr("interval 1 month"))
    return history.select("item_code", "warehouse", F.explode(ahead).alias("month"), (F.col("demand") / weights).alias("forecast"))
