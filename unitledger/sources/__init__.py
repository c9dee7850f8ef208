"""Reading the ERP export and writing results."""
from unitledger.sources.tables import SCHEMAS, TABLE_NAMES, Tables, load_tables, read_table, schema_of

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "Tables",
    "load_tables",
    "read_table",
    "schema_of",
]
