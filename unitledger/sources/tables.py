"""Typed access to the ERP export tables.

Every document table is declared once here as a Spark DDL schema, so reads never
infer types. A table is read with its declared schema, then projected and
filtered; Catalyst pushes both into the Parquet scan (``ReadSchema`` and
``PushedFilters`` in the plan), so a job that needs three columns of a wide table
reads three columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEC = "decimal(18,6)"

_PACKED = (
    f"array<struct<name:string,idx:int,parent_item:string,parent_detail_docname:string,"
    f"item_code:string,warehouse:string,qty:{DEC},rate:{DEC}>>"
)
_DOC = "docstatus int, creation timestamp_ntz, modified timestamp_ntz"

SCHEMAS: dict[str, str] = {
    "item": (
        "item_code string, item_name string, description string, item_group string, brand string, "
        f"stock_uom string, is_stock_item boolean, disabled boolean, safety_stock {DEC}, srt_hours_cf {DEC}, "
        "warranty struct<parts_warranty_years:int,labor_warranty_years:int,total_hours:int,"
        "total_warranty_hours:int>, "
        f"bundle_items array<struct<idx:int,item_code:string,qty:{DEC}>>, "
        f"prices array<struct<price_list:string,price_list_rate:{DEC},modified:timestamp_ntz>>, {_DOC}"
    ),
    "party": (
        "name string, party_type string, party_name string, customer_group string, territory string, "
        f"default_price_list string, per_hour_rate_cf {DEC}, city string, state string, {_DOC}"
    ),
    "tree_node": (
        "name string, tree string, parent_node string, is_group boolean, root_type string, "
        f"account_type string, company string, {_DOC}"
    ),
    "sales_invoice": (
        "name string, company string, posting_date date, posting_time string, customer string, "
        "customer_group string, territory string, project string, end_customer_cf string, "
        "end_customer_name_cf string, update_stock boolean, is_return boolean, return_against string, "
        f"is_opening string, base_net_total {DEC}, dc_service_out_of_warranty_cf string, "
        f"sales_team array<struct<idx:int,sales_person:string,allocated_amount:{DEC},incentives:{DEC}>>, "
        f"payment_schedule array<struct<idx:int,payment_term:string,invoice_portion:{DEC},"
        f"payment_amount:{DEC}>>, packed_items {_PACKED}, {_DOC}"
    ),
    "sales_invoice_item": (
        "name string, parent string, idx int, item_code string, item_name string, item_group string, "
        f"brand string, warehouse string, stock_qty {DEC}, base_net_rate {DEC}, base_net_amount {DEC}, "
        "sales_order string, so_detail string, delivery_note string, dn_detail string, cost_center string, "
        f"serial_no string, income_account string, {_DOC}"
    ),
    "delivery_note": (
        "name string, customer string, end_customer_cf string, posting_date date, posting_time string, "
        "is_return boolean, return_against string, installation_remarks_cf string, "
        "selling_price_list string, dc_service_record_cf string, dc_service_out_of_warranty_cf string, "
        "items array<struct<name:string,idx:int,item_code:string,warehouse:string,serial_no:string,"
        f"qty:{DEC},stock_qty:{DEC},rate:{DEC},incoming_rate:{DEC},against_sales_invoice:string,"
        "against_sales_order:string,so_detail:string,expense_account:string>>, "
        f"packed_items {_PACKED}, {_DOC}"
    ),
    "purchase_invoice": (
        "name string, supplier string, posting_date date, posting_time string, bill_no string, "
        "bill_date date, dc_service_record_cf string, "
        f"items array<struct<name:string,idx:int,item_code:string,qty:{DEC},rate:{DEC},base_rate:{DEC},"
        f"conversion_factor:{DEC},project:string,cost_center:string>>, {_DOC}"
    ),
    "stock_ledger_entry": (
        "name string, company string, item_code string, warehouse string, posting_date date, "
        "posting_time string, voucher_type string, voucher_no string, voucher_detail_no string, "
        f"actual_qty {DEC}, qty_after_transaction {DEC}, stock_value {DEC}, valuation_rate {DEC}, "
        f"stock_value_difference {DEC}, is_cancelled boolean, {_DOC}"
    ),
    "gl_entry": (
        f"name string, company string, account string, posting_date date, debit {DEC}, credit {DEC}, "
        "project string, finance_book string, is_closing boolean, is_cancelled boolean, "
        "voucher_type string, voucher_no string, creation timestamp_ntz"
    ),
    "serial_no": (
        "name string, item_code string, item_name string, status string, customer string, "
        "warranty_expiry_date date, amc_expiry_date date, parts_warranty_expiry_date_cf date, "
        "labor_warranty_expiry_date_cf date, total_heater_hours_cf int, total_warranty_hours_cf int, "
        "heater_serial_no_cf string, installation__note_cf string, end_customer_cf string, "
        f"end_customer_name_cf string, {_DOC}"
    ),
    "installation_note": (
        "name string, customer string, inst_date date, remarks string, installed_by_supplier_cf string, "
        "supplier_location_cf string, supervisor_name_cf string, truck_vin_cf string, "
        "truck_number_cf string, heater_serial_no_cf string, end_customer_cf string, "
        "end_customer_name_cf string, sales_order_cf string, "
        "items array<struct<idx:int,item_code:string,serial_no:string>>, "
        "checklist array<struct<idx:int,checklist:string,activity:string,description:string,"
        f"is_checked:boolean>>, {_DOC}"
    ),
    "service_doc": (
        "name string, doctype string, serial_no string, item_name string, customer string, "
        "end_customer string, end_customer_name string, truck_vin string, truck_number string, "
        "parts_warranty_status string, labor_warranty_status string, parts_warranty_expiry_date date, "
        "labor_warranty_expiry_date date, heater_hours int, total_warranty_hours int, "
        "issue_description string, received_date timestamp_ntz, completion_date_time timestamp_ntz, "
        "service_by_supplier string, dc_campaign string, status string, "
        "default_parts_issue_warehouse string, purchase_invoice string, material_issue string, "
        f"description string, start_date_time timestamp_ntz, total_srt_hours {DEC}, total_srt_cost {DEC}, "
        f"job_lines array<struct<idx:int,job_code:string,hours:{DEC}>>, "
        f"part_lines array<struct<idx:int,item:string,qty:{DEC}>>, "
        "members array<struct<idx:int,serial_no:string,dc_campaign_completion_form:string,status:string,"
        "purchase_invoice:string,material_issue:string,completion_date:date,item_code:string,"
        f"item_name:string>>, {_DOC}"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables beside the main documents: details and rates without status or dates of change,
# and stock moved without a sale.
SCHEMAS |= {
    "service_diagnosis": (
        "name string, consumed_heater_hours int, consumed_compressor_hours int, has_heating_issue boolean, "
        "has_cooling_issue boolean, primary_failure string, root_cause string"
    ),
    "stock_entry": (
        "name string, company string, purpose string, warehouse string, posting_date date, posting_time string, "
        f"remarks string, items array<struct<name:string,idx:int,item_code:string,qty:{DEC},basic_rate:{DEC},"
        f"serial_no:string,expense_account:string>>, {_DOC}"
    ),
    "item_detail": (
        f"item_code string, uoms array<struct<idx:int,uom:string,conversion_factor:{DEC}>>, "
        "attributes array<struct<idx:int,attribute:string,attribute_value:string>>"
    ),
    "currency_exchange": f"name string, from_currency string, to_currency string, date date, exchange_rate {DEC}",
}


def schema_of(name: str) -> StructType:
    """The declared schema of one export table."""
    return StructType.fromDDL(SCHEMAS[name])


def _filter_column(column: str, value: Any) -> Column:
    if isinstance(value, (list, tuple, set, frozenset)):
        return F.col(column).isin(list(value))
    if value is None:
        return F.col(column).isNull()
    return F.col(column) == F.lit(value)


def read_table(
    spark: SparkSession,
    source: str,
    name: str,
    columns: Iterable[str] | None = None,
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read one table of a Parquet export with its declared types.

    ``columns`` is the projection and ``filters`` maps a column to a value, a list
    of values (``IN``) or ``None`` (``IS NULL``). Both reach the Parquet scan.
    """
    df = spark.read.schema(schema_of(name)).parquet(f"{source.rstrip('/')}/{name}.parquet")
    for column, value in (filters or {}).items():
        df = df.where(_filter_column(column, value))
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy, cached handles on the tables of one export folder.

    ``tables.sales_invoice`` returns the typed DataFrame; nothing is read until an
    action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name)
        return self._cache[name]


def load_tables(
    spark: SparkSession,
    source: str,
    names: Iterable[str] | None = None,
    filters: Mapping[str, Mapping[str, Any]] | None = None,
    columns: Mapping[str, Iterable[str]] | None = None,
) -> dict[str, DataFrame]:
    """Read several export tables with declared types, projections and equality filters."""
    wanted = list(names) if names is not None else list(TABLE_NAMES)
    filters = filters or {}
    columns = columns or {}
    return {
        name: read_table(spark, source, name, columns.get(name), filters.get(name))
        for name in wanted
    }
