"""Serial numbers packed into text fields.

A line's serial text lists one serial per line or separated by commas; the
export also has ``\\r\\n`` and ``, `` separators and trailing newlines. Splitting
keeps order, case and repeats, and drops empty pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unitledger.functions.columns import col

# Separators between serials in a text: newline or comma (carriage returns and
# blanks around a piece are trimmed away).
SERIAL_SEPARATORS = r"[\n,]"
TRIM_CHARS = " \t\r"


def serial_tokens(text: Column | str) -> Column:
    """The serials in a text, as an array; NULL text gives an empty array."""
    pieces = F.split(F.coalesce(col(text), F.lit("")), SERIAL_SEPARATORS)
    trimmed = F.transform(pieces, lambda p: F.btrim(p, F.lit(TRIM_CHARS)))
    return F.filter(trimmed, lambda p: p != F.lit(""))


def serial_count(text: Column | str) -> Column:
    return F.size(serial_tokens(text))
