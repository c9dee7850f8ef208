"""Building small typed tables and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from unitledger.sources.tables import SCHEMAS, schema_of


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the declared schema of an export table; fields a row
    does not give are NULL."""
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def dec(x) -> decimal.Decimal:
    return decimal.Decimal(str(x))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _norm(v, places: int):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), places)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    return v


def rows_of(df: DataFrame, places: int = 2) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def duckdb_rows(source: str, sql: str, columns: list[str], places: int = 2) -> Counter:
    """Run reference SQL over an export folder (tables registered as views)."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'")
    out = con.execute(sql).df()[columns]
    return Counter(tuple(_norm(v, places) for v in r) for r in out.itertuples(index=False, name=None))


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    only_actual = actual - expected
    only_expected = expected - actual
    assert not only_actual and not only_expected, (
        f"only in result: {sorted(only_actual.elements(), key=str)[:5]}; "
        f"only in expected: {sorted(only_expected.elements(), key=str)[:5]}"
    )
