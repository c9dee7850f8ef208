"""Column-level helpers (built-in Spark expressions only)."""

from unitledger.functions.columns import (
    DEC,
    dec,
    is_blank,
    is_set,
    nonzero,
    nullif_blank,
    ratio_or_zero,
    rounded,
    truthy,
)
from unitledger.functions.serials import serial_count, serial_tokens

__all__ = [
    "DEC",
    "dec",
    "is_blank",
    "is_set",
    "nonzero",
    "nullif_blank",
    "ratio_or_zero",
    "rounded",
    "serial_count",
    "serial_tokens",
    "truthy",
]
