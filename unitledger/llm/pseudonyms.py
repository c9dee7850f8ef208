"""Format-preserving pseudonyms for personal data in text.

A validated number or date is permuted by a keyed Feistel network within its own format: a
card number keeps its length, its first digit and a valid check digit, a date stays a date in
its own notation, a phone number keeps its country. Under one key the same value always gets the
same pseudonym, so documents stay linked, and two values of a format never share one. Numbers
that only look like cards or dates stay. E-mail addresses are no numbers and get a keyed name
instead. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DATE_ORIGIN = "1930-01-01"
CENTURY = (75, 487)  # 36,525 days: a hundred years with 25 leap days

#: The possessive group is matched in a loop; a plain one recurses once per part of a long host name.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
DATE = r"(?<![\w-])\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
DOTTED_DATE = r"(?<![\w.])(?:0?[1-9]|[12]\d|3[01])\.(?:0?[1-9]|1[0-2])\.(?:1[89]|20)\d\d(?!\w|\.\d)"
SLASHED_DATE = r"(?<![\w/])(?:0?[1-9]|[12]\d|3[01])/(?:0?[1-9]|[12]\d|3[01])/(?:1[89]|20)\d\d(?![\w/])"
DATES = "|".join((DATE, DOTTED_DATE, SLASHED_DATE))
#: Digits in one run, or in the groups printed on cards.
CARD = r"(?<!\w)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|[ -]\d{6}[ -]\d{4,5})(?!\w)"
PHONE = r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\w)"
#: International calling codes of two digits; all others but 1 and 7 have three.
CODES = r"2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d"
ABROAD = rf"(?<!\w)\+(?:[17](?:[ ()./-]{{0,2}}\d){{10}}|(?:{CODES})(?:[ ()./-]{{0,2}}\d){{6,12}})(?!\w)"
#: Ten digits in a row whose area code and exchange exist in the North American plan.
PLAIN_PHONE = r"(?<![\w.,+-])[2-9](?!11)\d\d[2-9]\d{6}(?![\w-]|[.,]\d)"
PERSONAL = "|".join((EMAIL, ADDRESS, DATES, SOCIAL, CARD, PHONE, ABROAD, PLAIN_PHONE))


def permuted(value: Column, high: Column | int, low: Column | int, key: str, kind: Column) -> Column:
    """Permute the whole numbers from 0 to high * low - 1 with an alternating Feistel network."""
    high, low = (x if isinstance(x, Column) else F.lit(x) for x in (high, low))
    halves = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, low).cast("long").alias("b"))

    def turned(pair: Column, turn: Column) -> Column:
        def drawn(half: Column) -> Column:
            text = F.concat_ws("/", F.lit(key), kind, turn.cast("string"), half.cast("string"))
            return F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("long")

        a = F.when(turn % 2 == 0, F.pmod(pair["a"] + drawn(pair["b"]), high)).otherwise(pair["a"])
        b = F.when(turn % 2 == 1, F.pmod(pair["b"] + drawn(pair["a"]), low)).otherwise(pair["b"])
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    turns = F.array(*[F.lit(turn) for turn in range(ROUNDS)])
    return F.aggregate(turns, halves, turned, lambda pair: pair["a"] * low + pair["b"])


def _digits_permuted(digits: Column, key: str) -> Column:
    """Permute a string of up to 18 digits among the strings of its length."""
    powers = F.array(*[F.lit(10**n).cast("long") for n in range(10)])
    length = F.length(digits)
    low = F.element_at(powers, (F.floor(length / 2) + 1).cast("int"))
    high = F.element_at(powers, (F.ceil(length / 2) + 1).cast("int"))
    return F.lpad(permuted(digits.cast("long"), high, low, key, length.cast("string")).cast("string"), length, "0")


def _luhn_sum(digits: Column) -> Column:
    """Weighted digit sum of a card number without its check digit."""
    doubled = F.transform(
        F.split(F.reverse(digits), "(?!^)(?!$)"),
        lambda d, n: F.when(n % 2 == 0, F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10).otherwise(d.cast("int")).cast("long"),
    )
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda total, d: total + d)


def _card(digits: Column, key: str) -> Column:
    """Permute all between the first digit and the check digit; null if the check digit is wrong."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    check = F.substring(digits, F.length(digits), F.lit(1)).cast("long")
    other = F.concat(F.substring(body, 1, 1), _digits_permuted(F.substring(body, F.lit(2), F.length(body) - 1), key))
    valid = F.pmod(_luhn_sum(body) + check, F.lit(10)) == 0
    return F.when(valid, F.concat(other, F.pmod(-_luhn_sum(other), F.lit(10)).cast("string")))


def _phone(token: Column, digits: Column, key: str) -> Column:
    """Permute a number within its country; one of ten digits keeps the range of its first digit."""
    country = F.when(F.startswith(token, F.lit("+")), F.regexp_extract(digits, rf"^(?:[17]|{CODES})", 0)).otherwise("")
    local = F.substring(digits, F.length(country) + 1, F.length(digits))
    number = local.cast("long")
    common = 2_000_000_000 + permuted(number - 2_000_000_000, 80_000, 100_000, key, F.lit("phone"))
    rare = permuted(number, 20_000, 100_000, key, F.lit("old phone"))
    ten = F.lpad(F.when(number >= 2_000_000_000, common).otherwise(rare).cast("string"), 10, "0")
    return F.concat(country, F.when(F.length(local) == 10, ten).otherwise(_digits_permuted(local, key)))


def _date(token: Column, key: str) -> Column:
    """Permute a date within its hundred years, in its own notation; null if it names no day.

    With slashes the month comes first where it can. A date that only makes sense with its day
    first is moved on until that is true of its pseudonym too.
    """
    origin, size = F.lit(DATE_ORIGIN).cast("date"), CENTURY[0] * CENTURY[1]

    def moved(days: Column) -> Column:
        place = permuted(F.pmod(days, F.lit(size)), *CENTURY, key, F.lit("date"))
        return (F.floor(days / size) * size + place).cast("int")

    def read(form: str) -> Column:
        return F.datediff(F.try_to_timestamp(token, F.lit(form)).cast("date"), origin)

    def shown(days: Column, padded: str, short: str) -> Column:
        date = F.date_add(origin, days)
        return F.when(F.length(token) == 10, F.date_format(date, padded)).otherwise(F.date_format(date, short))

    def moved_on(days: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(F.date_add(origin, days)) <= 12, moved(days)).otherwise(days)

    turns = F.array(*[F.lit(turn) for turn in range(40)])
    return (
        F.when(F.contains(token, F.lit("-")), F.date_format(F.date_add(origin, moved(read("yyyy-MM-dd"))), "yyyy-MM-dd"))
        .when(F.contains(token, F.lit(".")), shown(moved(read("d.M.yyyy")), "dd.MM.yyyy", "d.M.yyyy"))
        .when(read("M/d/yyyy").isNotNull(), shown(moved(read("M/d/yyyy")), "MM/dd/yyyy", "M/d/yyyy"))
        .otherwise(shown(F.aggregate(turns, moved(read("d/M/yyyy")), moved_on), "dd/MM/yyyy", "d/M/yyyy"))
    )


def _address(token: Column, key: str) -> Column:
    """Permute the 32 bits of an internet address."""
    parts = F.transform(F.split(token, r"\."), lambda part: part.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    moved = permuted(value, 65_536, 65_536, key, F.lit("address"))
    return F.concat_ws(".", *[F.pmod(F.floor(moved / 256**n), F.lit(256)).cast("string") for n in (3, 2, 1, 0)])


def _filled(template: Column, digits: Column) -> Column:
    """Write digits over the digits of a template, keeping its punctuation."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        text = F.concat(done["text"], F.when(digit, F.substring(digits, done["next"], F.lit(1))).otherwise(char))
        return F.struct(text.alias("text"), (done["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(template, "(?!^)(?!$)"), start, put, lambda done: done["text"])


def pseudonym(token: Column, key: str) -> Column:
    """The pseudonym of one matched value, null if it turns out to be no personal one."""
    digits = F.regexp_replace(token, "[^0-9]", "")
    name = F.substring(F.sha2(F.concat_ws("/", F.lit(key), F.lower(token)), 256), 1, 16)
    return (
        F.when(F.contains(token, F.lit("@")), F.concat(F.lit("person-"), name, F.lit("@mail.example")))
        .when(token.rlike(rf"^(?:{ADDRESS})$"), _address(token, key))
        .when(token.rlike(rf"^(?:{DATES})$"), _date(token, key))
        .when(token.rlike(rf"^(?:{SOCIAL})$"), _filled(token, _digits_permuted(digits, key)))
        .when(token.rlike(rf"^(?:{CARD})$"), _filled(token, _card(digits, key)))
        .otherwise(_filled(token, _phone(token, digits, key)))
    )


def pseudonymized(docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """Documents with personal values in `text` replaced; other columns and texts stay as they are.

    `count` names an optional column for the number of values replaced; a column of that name in
    the table gives way to it. A null text stays null and counts none. Repeated rows stay repeated.
    """
    personal = F.col("text").rlike("[0-9]{3}|@|[0-9][.]|[+][0-9]")
    values = F.when(personal, F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.transform(values, lambda v: F.struct(v.alias("value"), pseudonym(v, key).alias("name"))).alias("found"),
    )
    text = F.col("document.text")
    pairs = F.arrays_zip(F.split(text, PERSONAL, -1).alias("gap"), F.col("found").alias("found"))
    parts = F.transform(pairs, lambda p: F.array(p["gap"], F.coalesce(p["found"]["name"], p["found"]["value"], F.lit(""))))
    changed = F.when(F.size("found") > 0, F.array_join(F.flatten(parts), "")).otherwise(text).alias("text")
    columns = [changed if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c != count]
    if count:
        replaced = F.size(F.filter("found", lambda f: f["name"].isNotNull()))
        columns.append(F.greatest(F.coalesce(replaced, F.lit(0)), F.lit(0)).alias(count))
    return found.select(columns)
