"""Ordered computations per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(item, warehouse)`` sends every ledger entry of one
item and warehouse to a single task. One hot item can hold a large share of the
ledger, so that task would have to sort a large share of the data alone.

These operators split each key's history into time buckets (a day by default):

1. the ordered step (lag, running sum, last value) runs per (key, bucket), which
   spreads a hot key over as many tasks as it has buckets;
2. a per-(key, bucket) summary, a partial aggregate with at most one row per
   bucket, is scanned in bucket order to carry each bucket's starting state;
3. the carry is joined back on (key, bucket), the partitioning the first step
   already produced, so the big side is not shuffled again.

The summary window holds one row per bucket of a key (bounded by the calendar,
not by the data), so it stays small however large the key grows.

Short histories are ordered whole, without buckets, by :func:`segmented_lag` and
:func:`asof_last_value`. The latter broadcasts its few cuts and carries instead of joining them back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _distinct(names: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(names))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def day_hour_bucket(date: str = "posting_date", time: str = "posting_time") -> Column:
    """A bucket per date and hour for rows ordered by (date, time of day as text).

    The bucket is the date as ``yyyy-MM-dd`` followed by the first two
    characters of the time text, so it sorts exactly like a prefix of the
    (date, time) order, NULLs first: it is non-decreasing along that order, as
    the segmented operators require, whatever the time text holds. Hour buckets
    spread one key's busy day over up to 24 tasks.
    """
    return F.concat(
        F.coalesce(F.date_format(F.col(date), "yyyy-MM-dd"), F.lit("0000-00-00")),
        F.coalesce(F.substring(F.col(time), 1, 2), F.lit("")),
    )


def month_bucket(date: str = "posting_date") -> Column:
    """A bucket per calendar month for rows ordered by date first, NULLs first.

    Most keys have a few rows a month, so the per-bucket summaries stay far smaller than
    the data, while a key with a large share of all rows still spreads over its months.
    """
    return F.coalesce(F.year(date) * 12 + F.month(date), F.lit(0))


def segmented_lag(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
    split_above: int = 1_000,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for example the posting
    date when ordering by date and time), and ``order`` must be a total order
    within a key. The first row of a key gets NULL.

    Only keys with more than ``split_above`` rows are split into buckets and need a
    carry between them. Their list is broadcast: it has less than one row per
    ``split_above`` rows of ``df``.
    """
    keys = list(keys)
    long_keys = [f"_seg_k{i}" for i in range(len(keys))]
    long = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_seg_rows"))
        .where(F.col("_seg_rows") > split_above)
        .select(*[F.col(c).alias(n) for c, n in zip(keys, long_keys)], F.lit(True).alias("_seg_long"))
    )
    same_key = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(keys, long_keys)]
    df = df.join(F.broadcast(long), same_key, "left").drop(*long_keys)
    df = df.withColumn("_seg_b", F.when(F.col("_seg_long"), F.col(bucket)))
    w_in = Window.partitionBy(*keys, "_seg_b").orderBy(*order)
    local = df.drop("_seg_long").withColumns(
        {
            "_seg_rn": F.row_number().over(w_in),
            "_seg_prev": F.lag(F.col(value)).over(w_in),
        }
    )
    last = df.where("_seg_long").groupBy(*keys, "_seg_b").agg(F.max_by(F.col(value), _order_struct(order)).alias("_seg_last"))
    w_b = Window.partitionBy(*keys).orderBy("_seg_b")
    carry = last.select(*keys, "_seg_b", F.lag("_seg_last").over(w_b).alias("_seg_carry"))
    return (
        local.join(carry, [*keys, "_seg_b"], "left")
        .withColumn(out, F.when(F.col("_seg_rn") == 1, F.col("_seg_carry")).otherwise(F.col("_seg_prev")))
        .drop("_seg_b", "_seg_rn", "_seg_prev", "_seg_carry")
    )


def segmented_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums from the first row of each key through the current row.

    ``sums`` maps an output column to the column summed. Same contract on
    ``bucket`` and ``order`` as :func:`segmented_lag`.
    """
    keys = list(keys)
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumns({f"_seg_in_{o}": F.sum(F.col(c)).over(w_in) for o, c in sums.items()})
    totals = df.groupBy(*keys, bucket).agg(*[F.sum(F.col(c)).alias(f"_seg_tot_{o}") for o, c in sums.items()])
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        bucket,
        *[F.coalesce(F.sum(f"_seg_tot_{o}").over(w_b), F.lit(0)).alias(f"_seg_off_{o}") for o in sums],
    )
    out = local.join(carry, [*keys, bucket], "left")
    out = out.withColumns({o: F.col(f"_seg_in_{o}") + F.col(f"_seg_off_{o}") for o in sums})
    return out.drop(*[f"_seg_in_{o}" for o in sums], *[f"_seg_off_{o}" for o in sums])


def asof_last_value(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    bucket: str,
    time_order: Sequence[str],
    event_tiebreak: Sequence[str],
    value: str,
    out: str,
    probe_keys: Sequence[str] | None = None,
    flag: str | None = None,
    split_above: int = 1_000,
) -> DataFrame:
    """As-of join: every probe row with ``out``, the ``value`` of the last event
    of its key at or before the probe's time.

    Events are ordered by ``time_order`` then ``event_tiebreak``; an event with
    the same time as a probe counts as before it. ``probe_keys`` names the key
    columns on the probe side when they differ from the events' ``keys``; the
    ``bucket`` and ``time_order`` columns carry the same names on both sides.

    Probes and events are stacked into one ordered stream instead of joined
    pairwise, so a key with many events never multiplies rows. Each probe row
    travels through the stream whole (as one struct column), so the probe side is
    read once and needs no join back.

    The history of a key is cut at the first bucket after every ``split_above`` events.
    The cuts, with the value carried over each, are broadcast: there is less than one
    per ``split_above`` events.

    ``flag`` names a boolean column of the events: the result then has a column of
    that name, true where any event of the probe's key has it, before or after.
    """
    keys = list(keys)
    probe_keys = list(probe_keys) if probe_keys is not None else keys
    time_order = list(time_order)
    tiebreak = list(event_tiebreak)
    k = [f"_asof_k{i}" for i in range(len(keys))]
    t = [f"_asof_t{i}" for i in range(len(time_order))]
    keyed = F.lit(True)
    for c in keys:
        keyed = keyed & F.col(c).isNotNull()
    ev = events.where(keyed).select(
        *[F.col(c).alias(n) for c, n in zip(keys, k)],
        F.col(bucket).alias("_asof_b"),
        *[F.col(c).alias(n) for c, n in zip(time_order, t)],
        F.struct(*[F.col(c) for c in tiebreak]).alias("_asof_tie"),
        F.col(value).alias("_asof_value"),
        (F.lit(None).cast("boolean") if flag is None else F.col(flag)).alias("_asof_flag"),
    )
    newest = F.max(F.when(F.col("_asof_value").isNotNull(), F.struct(*t, "_asof_tie", "_asof_value")))
    long = ev.groupBy(*k).agg(F.count(F.lit(1)).alias("_asof_n")).where(F.col("_asof_n") > split_above).select(*k)
    per_bucket = ev.join(F.broadcast(long), k, "left_semi").groupBy(*k, "_asof_b").agg(
        F.count(F.lit(1)).alias("_asof_n"), newest.getField("_asof_value").alias("_asof_last"), F.max("_asof_flag").alias("_asof_flag")
    )
    w_b = Window.partitionBy(*k).orderBy("_asof_b")
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        per_bucket.select(
            *k,
            "_asof_b",
            F.floor(F.coalesce(F.sum("_asof_n").over(before), F.lit(0)) / split_above).alias("_asof_part"),
            F.last("_asof_last", ignorenulls=True).over(before).alias("_asof_carry"),
            F.max("_asof_flag").over(Window.partitionBy(*k)).alias("_asof_any"),
        )
        .withColumn("_asof_prev", F.lag("_asof_part").over(w_b))
        .where(F.col("_asof_part") > F.col("_asof_prev"))
        .groupBy(*k)
        .agg(F.array_sort(F.collect_list(F.struct("_asof_b", "_asof_carry"))).alias("_asof_cuts"), F.max("_asof_any").alias("_asof_any"))
    )
    pr = probes.select(
        *[F.col(c).alias(n) for c, n in zip(probe_keys, k)],
        F.col(bucket).alias("_asof_b"),
        *[F.col(c).alias(n) for c, n in zip(time_order, t)],
        F.struct(*[F.col(c) for c in probes.columns]).alias("_asof_row"),
    )
    stream = ev.withColumn("_asof_kind", F.lit(0)).unionByName(pr.withColumn("_asof_kind", F.lit(1)), allowMissingColumns=True)
    passed = F.filter("_asof_cuts", lambda cut: cut["_asof_b"] <= F.col("_asof_b"))
    # Probes without a key find nothing: they are spread instead of meeting in one task.
    no_key = F.lit(False)
    for n in k:
        no_key = no_key | F.col(n).isNull()
    segment = (
        F.when(no_key, F.pmod(F.hash("_asof_b", *t), F.lit(1000)))
        .when(F.col("_asof_cuts").isNull(), F.lit(0))
        .otherwise(F.size(passed))
    )
    carried = F.when(F.col("_asof_kind") == 1, F.try_element_at(passed, F.lit(-1)).getField("_asof_carry"))
    stream = stream.join(F.broadcast(cuts), k, "left").withColumns({"_asof_s": segment, "_asof_carry": carried})
    stream = stream.drop("_asof_b", "_asof_cuts")
    part = Window.partitionBy(*k, "_asof_s")
    w_in = part.orderBy(*t, "_asof_kind", "_asof_tie").rowsBetween(Window.unboundedPreceding, 0)
    found = stream.withColumns(
        {
            "_asof_in": F.last("_asof_value", ignorenulls=True).over(w_in),
            **({} if flag is None else {"_asof_own": F.max("_asof_flag").over(part)}),
        }
    ).where(F.col("_asof_kind") == 1)
    return found.select(
        *[F.col("_asof_row").getField(c).alias(c) for c in probes.columns],
        F.coalesce("_asof_in", "_asof_carry").alias(out),
        *([] if flag is None else [F.coalesce("_asof_any", "_asof_own").alias(flag)]),
    )
