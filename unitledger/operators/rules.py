"""Field rules held as data and checked in one pass over a table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.operators.documents import violations


@dataclass(frozen=True)
class FieldRule:
    """What one field of a document must hold.

    ``field`` is a column, or ``list.column`` for every entry of a child list. The rule holds for
    ``doctypes`` (all when empty) where the SQL condition ``when`` is true. With ``allowed`` values
    the field must have one of them, exactly, if it is set; without, it must be set.
    """

    field: str
    doctypes: tuple[str, ...] = ()
    allowed: tuple[str, ...] = ()
    when: str = "true"

    @property
    def kind(self) -> str:
        return "allowed" if self.allowed else "required"

    def broken(self, value: Column) -> Column:
        """Whether ``value`` breaks the rule on the document in hand."""
        blank = value.isNull() | (value.cast("string") == "")
        wrong = ~blank & ~value.isin(*self.allowed) if self.allowed else blank
        applies = F.expr(self.when)
        return wrong & (applies & F.col("doctype").isin(*self.doctypes) if self.doctypes else applies)


def rule_violations(docs: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Every broken rule of every document as (doctype, name, idx, rule, detail), equal rows once.

    All rules are checked while a document is in hand, its child lists included, so the table is read
    once however many rules there are. ``docs`` has ``doctype`` and ``name``; ``idx`` is that of the
    list entry, 0 for the document's own fields, and ``detail`` the column's name.
    """
    by_list: dict[str, list[FieldRule]] = defaultdict(list)
    for rule in rules:
        by_list[rule.field.rpartition(".")[0]].append(rule)

    def found(idx: Column, checks: list[FieldRule], entry: Column | None = None) -> Column:
        rows = []
        for rule in checks:
            column = rule.field.rpartition(".")[2]
            value = F.col(column) if entry is None else entry[column]
            row = F.struct(idx.cast("int").alias("idx"), F.lit(rule.kind).alias("rule"), F.lit(column).alias("detail"))
            rows.append(F.when(rule.broken(value), row))
        return F.array_compact(F.array(*rows))

    def in_entries(name: str, checks: list[FieldRule]) -> Column:
        return F.flatten(F.transform(F.coalesce(F.col(name), F.array()), lambda entry: found(entry["idx"], checks, entry)))

    breaks = [in_entries(name, checks) if name else found(F.lit(0), checks) for name, checks in by_list.items()]
    return violations(docs.select("doctype", "name", F.inline(F.concat(*breaks))), F.col("doctype")).distinct()
