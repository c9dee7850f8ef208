"""Generic operators on ERP documents: child tables, change sets, links,
naming series and rule checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.columns import is_set
from unitledger.functions.serials import serial_tokens
from unitledger.operators.windows import segmented_running_sum

VIOLATION_COLUMNS = ["doctype", "name", "idx", "rule", "detail"]


def violations(rows: DataFrame, doctype: str | Column) -> DataFrame:
    """Shape rule breaks as ``(doctype, name, idx, rule, detail)``."""
    dt = F.lit(doctype) if isinstance(doctype, str) else doctype
    return rows.select(
        dt.cast("string").alias("doctype"),
        F.col("name").cast("string"),
        F.col("idx").cast("int"),
        F.col("rule").cast("string"),
        F.coalesce(F.col("detail").cast("string"), F.lit("")).alias("detail"),
    )


def nest_documents(
    headers: DataFrame, children: DataFrame, fields: Sequence[str], key: str = "name", parent: str = "parent",
    into: str = "lines",
) -> DataFrame:
    """Attach child rows to their parent as an array ordered by ``idx``.

    Children are grouped per parent (one document's lines, a bounded group),
    sorted by ``idx`` and left-joined, so a header without children gets an
    empty array.
    """
    kids = children.groupBy(F.col(parent).alias(key)).agg(
        F.sort_array(F.collect_list(F.struct(F.col("idx"), *[F.col(f) for f in fields if f != "idx"]))).alias(into)
    )
    elem = kids.schema[into].dataType
    out = headers.join(kids, key, "left")
    return out.withColumn(into, F.coalesce(F.col(into), F.array().cast(elem)))


def flatten_documents(docs: DataFrame, field: str, key: str = "name", parent: str = "parent") -> DataFrame:
    """Inverse of :func:`nest_documents`: one row per element, renumbered from 1."""
    rows = docs.select(F.col(key).alias(parent), F.posexplode(field).alias("_pos", "_row"))
    return rows.select(parent, (F.col("_pos") + 1).cast("int").alias("idx"), "_row.*").drop("_row")


def apply_changes(table: DataFrame, changes: DataFrame, key: str = "name") -> DataFrame:
    """Next snapshot of ``table`` after a change set.

    ``changes`` has ``key``, ``op`` (``insert``, ``update`` or ``delete``), a
    sequence column ``seq`` and any subset of the table's columns; a changed
    field is listed in ``fields`` (an array of names), so a change can set a
    field to NULL. For each key and field the latest change wins. A delete
    removes the row unless a later insert follows; the new row has only what
    was set after the delete.
    """
    cols = [c for c in table.columns if c != key]
    changed = [c for c in cols if c in changes.columns]
    latest = {}
    for c in changed:
        touched = F.array_contains(F.col("fields"), F.lit(c))
        latest[c] = F.max_by(F.struct(F.col(c).alias("v"), "seq"), F.when(touched & (F.col("op") != "delete"), F.col("seq")))
    agg = changes.groupBy(key).agg(
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("_del_seq"),
        F.max(F.when(F.col("op") == "insert", F.col("seq"))).alias("_ins_seq"),
        *[v.alias(f"_chg_{c}") for c, v in latest.items()],
    )
    j = table.withColumn("_exists", F.lit(True)).join(agg, key, "full_outer")
    alive = (
        (F.coalesce(F.col("_exists"), F.lit(False)) | F.col("_ins_seq").isNotNull())
        & (F.col("_del_seq").isNull() | F.coalesce(F.col("_ins_seq") > F.col("_del_seq"), F.lit(False)))
    )
    out_cols = []
    for c in cols:
        value = F.when(F.col("_del_seq").isNull(), F.col(c))
        if c in changed:
            chg = F.col(f"_chg_{c}")
            stands = chg.isNotNull() & F.coalesce(chg["seq"] > F.col("_del_seq"), F.lit(True))
            value = F.when(stands, chg["v"]).otherwise(value)
        out_cols.append(value.alias(c))
    return j.where(alive).select(F.col(key), *out_cols)


def updates_from(df: DataFrame, key: str, fields: Sequence[str], seq: Column | int = 0) -> DataFrame:
    """Turn rows of new field values into an ``update`` change set."""
    seq_col = seq if isinstance(seq, Column) else F.lit(seq)
    return df.select(
        F.col(key), *[F.col(f) for f in fields], F.lit("update").alias("op"), seq_col.cast("long").alias("seq"),
        F.array(*[F.lit(f) for f in fields]).alias("fields"),
    )


def fetch_linked_fields(
    df: DataFrame, link: str, target: DataFrame, target_key: str, fields: dict[str, str], only_if_empty: bool = True
) -> DataFrame:
    """Copy fields through a link: ``fields`` maps a column of ``df`` to the
    ``target`` column it takes. With ``only_if_empty`` a set value is kept."""
    t = target.select(F.col(target_key).alias("_link"), *[F.col(src).alias(f"_src_{dst}") for dst, src in fields.items()])
    j = df.join(t, F.col(link) == F.col("_link"), "left")
    for dst in fields:
        fetched = F.col(f"_src_{dst}")
        if only_if_empty and dst in df.columns:
            j = j.withColumn(dst, F.when(is_set(dst), F.col(dst)).otherwise(fetched))
        else:
            j = j.withColumn(dst, fetched)
    return j.drop("_link", *[f"_src_{d}" for d in fields])


def explode_serials(lines: DataFrame, text: str = "serial_no", key: str = "name") -> DataFrame:
    """One row per serial in each line's serial text: line, idx, pos (1-based), serial_no."""
    return lines.select(
        F.col(key).alias("line"), "idx", F.posexplode(serial_tokens(text)).alias("_pos", "serial_no")
    ).select("line", "idx", (F.col("_pos") + 1).cast("int").alias("pos"), "serial_no")


def series_prefix(pattern: str, date: Column) -> Column:
    """Prefix of a naming series such as ``DC-SR-.YY.-.MM.-.#``: the text before
    the ``#`` run with ``.YY.``, ``.YYYY.``, ``.MM.`` and ``.DD.`` filled from ``date``."""
    head = pattern.split("#")[0]
    parts = []
    for token in head.split("."):
        if token == "YYYY":
            parts.append(F.date_format(date, "yyyy"))
        elif token == "YY":
            parts.append(F.date_format(date, "yy"))
        elif token == "MM":
            parts.append(F.date_format(date, "MM"))
        elif token == "DD":
            parts.append(F.date_format(date, "dd"))
        elif token:
            parts.append(F.lit(token))
    return F.concat(*parts) if parts else F.lit("")


def assign_names(
    docs: DataFrame, pattern: str, date: str, order: Sequence[str], counters: DataFrame | None = None,
    out: str = "new_name",
) -> DataFrame:
    """Number documents within their dated prefix, continuing from the last counter.

    The number is the document's position in ``order`` within its prefix plus
    the prefix's counter (``counters``: ``prefix``, ``current``). Positions come
    from an hour-bucketed running count, so a busy prefix is numbered in
    parallel. Digits are zero-padded to the number of ``#`` in the pattern;
    longer numbers are kept whole.
    """
    width = pattern.count("#")
    d = docs.withColumns({"_prefix": series_prefix(pattern, F.col(date)), "_hour": F.date_trunc("hour", F.col(date)), "_one": F.lit(1)})
    numbered = segmented_running_sum(d, ["_prefix"], "_hour", [*order], {"_pos": "_one"})
    if counters is not None:
        numbered = numbered.join(
            counters.select(F.col("prefix").alias("_prefix"), F.col("current").alias("_base")), "_prefix", "left"
        )
    else:
        numbered = numbered.withColumn("_base", F.lit(0))
    number = F.col("_pos") + F.coalesce(F.col("_base"), F.lit(0))
    digits = number.cast("string")
    return numbered.withColumn(out, F.concat(F.col("_prefix"), F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), "0"))).drop(
        "_prefix", "_hour", "_one", "_pos", "_base"
    )


def linked_document_counts(docs: DataFrame, link: str = "serial_no", kind: str = "doctype") -> DataFrame:
    """Documents per linked record and document type (link set)."""
    return docs.where(is_set(link)).groupBy(F.col(link).alias(link), kind).agg(F.count(F.lit(1)).alias("n"))


def duplicate_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose ``column`` value (set) is shared with another row.

    Counts per value with a partial aggregate, keeps the repeated values (a
    small set) and semi-joins back, so a very common value is never gathered
    into one task as rows.
    """
    valued = df.where(is_set(column))
    repeated = valued.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(column)
    return valued.join(repeated, column, "left_semi")


def missing_links(df: DataFrame, column: str, target: DataFrame, target_key: str) -> DataFrame:
    """Rows whose ``column`` (set) names no ``target`` row."""
    t = target.select(F.col(target_key).alias(column))
    return df.where(is_set(column)).join(t, column, "left_anti")
