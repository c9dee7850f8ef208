"""Serial-number trace: which vouchers mention which serials.

Vouchers mention serials in free text (one or many per line). A "contains"
match (the text holds the serial anywhere, so ``AC3-1`` matches ``AC3-10``)
would be a nested-loop join of serials x texts. Instead each distinct text is
cut into its substrings of every length a serial can have, and those are
equi-joined to the serial names: the work grows with text length times the
number of distinct serial lengths, not with the number of serials. A substring
carries a 16-byte digest of its text, never the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.columns import is_set
from unitledger.functions.serials import serial_tokens

DELIVERY_NOTE = "Delivery Note"
SALES_INVOICE = "Sales Invoice"

def serial_mentions(invoices: DataFrame, invoice_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct (search_sn, voucher_type, voucher_no, posting_date) for non-empty
    serial text on submitted invoice lines and submitted delivery items."""
    si = (
        invoice_lines.where((F.col("docstatus") == 1) & is_set("serial_no"))
        .select(F.col("serial_no").alias("search_sn"), F.col("parent").alias("voucher_no"))
        .join(invoices.select(F.col("name").alias("voucher_no"), "posting_date"), "voucher_no")
        .select("search_sn", F.lit(SALES_INVOICE).alias("voucher_type"), "voucher_no", "posting_date")
    )
    dn = (
        deliveries.where(F.col("docstatus") == 1)
        .select(F.col("name").alias("voucher_no"), "posting_date", F.inline("items"))
        .where(is_set("serial_no"))
        .select(F.col("serial_no").alias("search_sn"), F.lit(DELIVERY_NOTE).alias("voucher_type"), "voucher_no", "posting_date")
    )
    return si.unionByName(dn).distinct()


def _serial_lengths(serials: DataFrame) -> list[int]:
    """The distinct lengths of serial names: a few integers, at most the length
    of the longest name, so bringing them to the driver is bounded."""
    return sorted(
        r[0] for r in serials.select(F.length("name").alias("n")).where(F.col("n") > 0).distinct().collect()
    )


def _cut(text, size: int):
    def substring_at(i):
        return F.substring(text, i, size)

    return substring_at


def match_serials(serials: DataFrame, mentions: DataFrame, mode: str = "contains") -> DataFrame:
    """(serial_no, voucher_type, voucher_no) where the voucher's text mentions the serial.

    ``contains``: the text holds the serial as a literal substring, ignoring
    case. ``token``: one of the text's serials (split on newline, carriage
    return or comma, trimmed) equals the serial, ignoring case.
    """
    names = serials.select(F.col("name").alias("serial_no"), F.lower("name").alias("probe"))
    digest = F.unhex(F.md5(F.col("search_sn").cast("binary"))).alias("text")
    texts = mentions.select("search_sn").distinct().select("search_sn", digest)
    if mode == "token":
        pieces = texts.select(
            "text", F.explode(serial_tokens(F.regexp_replace("search_sn", "\r", "\n"))).alias("piece")
        ).select("text", F.lower("piece").alias("probe"))
    elif mode == "contains":
        lengths = _serial_lengths(serials)
        lowered = F.lower(F.col("search_sn"))
        n = F.length(lowered)
        # A text shorter than a length gets no cut of it (sequence(1, k) with
        # k < 1 would count down instead of being empty).
        cuts = [
            F.when(
                n >= F.lit(size), F.transform(F.sequence(F.lit(1), n - F.lit(size - 1)), _cut(lowered, size))
            ).otherwise(F.array().cast("array<string>"))
            for size in lengths
        ]
        probes = F.array_distinct(F.flatten(F.array(*cuts))) if cuts else F.array().cast("array<string>")
        pieces = texts.select("text", F.explode(probes).alias("probe"))
        pieces = pieces.where(F.col("probe") != "")
    else:
        raise ValueError(f"unknown match mode {mode!r}")
    hits = pieces.join(names, "probe").select("text", "serial_no").distinct()
    return (
        hits.join(mentions.select(digest, "voucher_type", "voucher_no"), "text")
        .select("serial_no", "voucher_type", "voucher_no")
        .distinct()
    )


def serial_trace(serials: DataFrame, matches: DataFrame, mentions: DataFrame, serial_no: str | None = None) -> DataFrame:
    """One row per serial and voucher that mentions it: item, expiry dates,
    installation, customer, and the voucher's type, number and date.

    Serials without a mention are absent. Rows stay small however many vouchers
    mention a serial.
    """
    if serial_no is not None:
        serials = serials.where(F.col("name") == serial_no)
        matches = matches.where(F.col("serial_no") == serial_no)
    dated = matches.join(
        mentions.select("voucher_type", "voucher_no", "posting_date").distinct(), ["voucher_type", "voucher_no"]
    )
    head = serials.select(
        F.col("name").alias("serial_no"),
        "item_code",
        "warranty_expiry_date",
        F.col("labor_warranty_expiry_date_cf").alias("labor_warranty_expiry_date"),
        "amc_expiry_date",
        F.col("installation__note_cf").alias("installation_note"),
        F.col("customer").alias("customer_name"),
    )
    return head.join(dated, "serial_no").select(*head.columns, "voucher_type", "voucher_no", "posting_date")
