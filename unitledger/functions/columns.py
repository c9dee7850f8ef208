"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(18,6)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_set(c: Column | str) -> Column:
    """A text field holds a value: neither NULL nor empty (the ERP's truth test)."""
    c = col(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def is_blank(c: Column | str) -> Column:
    return ~is_set(c)


def nullif_blank(c: Column | str) -> Column:
    """NULL for an empty text, else the text."""
    c = col(c)
    return F.when(is_set(c), c)


def dec(c: Column | str) -> Column:
    """Cast to the export's money and quantity type."""
    return col(c).cast(DEC)


def rounded(c: Column | str, places: int) -> Column:
    """Half-up rounding to ``places``, returned as the export's decimal type."""
    return F.round(col(c), places).cast(DEC)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``, 0 when the divisor is 0 or NULL."""
    return F.coalesce(F.try_divide(col(numerator), col(denominator)), F.lit(0))


def truthy(c: Column | str) -> Column:
    """A boolean flag that treats NULL as false."""
    return F.coalesce(col(c), F.lit(False))


def nonzero(c: Column | str) -> Column:
    """A number that is neither NULL nor 0."""
    return F.coalesce(col(c) != 0, F.lit(False))


def lines_total(lines: str, rate: str) -> Column:
    """Quantity times ``rate`` summed over a document's own lines; a missing value adds 0."""
    total = "decimal(38,12)"
    return F.aggregate(
        lines, F.lit(0).cast(total), lambda acc, line: (acc + F.coalesce(line["qty"] * line[rate], F.lit(0))).cast(total)
    )
