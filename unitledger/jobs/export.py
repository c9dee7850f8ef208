"""Parameters of the after-sales ERP export these jobs run on.

The export holds one company. Its settings document names the accounts, price
lists and claim item used below; the reporting window and the as-of date are
the defaults of the scheduled reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from unitledger.config import Settings
from unitledger.plans.profit import ProfitFilters
from unitledger.sources.tables import Tables

# Company settings of the export.
SETTINGS = Settings(
    company="Frostline Climate Ltd",
    company_cost_center="Main - FCL",
    currency_precision=3,
    float_precision=2,
    job_codes_item_group="Job Codes",
    parts_buy_back_price_list="Parts Buy Back",
    parts_claim_item="SVC-PARTS-CLAIM",
    selling_price_list="Standard Selling",
    after_sales_income_account="After Sales Income - FCL",
    after_sales_cogs_account="After Sales COGS - FCL",
    warranty_repair_account="Warranty Repair - FCL",
    exempt_customers=("CUST-EXEMPT-1", "CUST-EXEMPT-2"),
)

# Reporting window of the gross-profit reports (inclusive).
PROFIT_FROM = dt.date(2021, 1, 1)
PROFIT_TO = dt.date(2024, 12, 31)

PROFIT_FILTERS = ProfitFilters(
    company=SETTINGS.company,
    from_date=PROFIT_FROM,
    to_date=PROFIT_TO,
    currency_precision=SETTINGS.currency_precision,
    float_precision=SETTINGS.float_precision,
)

# Date the warranty and service jobs classify on.
AS_OF = dt.date(2024, 6, 30)

# Ledger reports: the fiscal year and the stock-balance window.
FISCAL_YEAR_START = dt.date(2024, 1, 1)
FISCAL_YEAR_END = dt.date(2024, 12, 31)
STOCK_FROM = dt.date(2024, 1, 1)
STOCK_TO = dt.date(2024, 6, 30)

# Accounts the revenue-against-cost statement focuses on.
FOCUS_INCOME_ACCOUNT = "Sales - FCL"
FOCUS_EXPENSE_ACCOUNT = "Cost of Goods Sold - FCL"
# Group account that the statement by account shows of all expenses.
DIRECT_EXPENSE_ACCOUNT = "Direct Expenses - FCL"

# Currency of all amounts, and the one that ledger entries are also presented in.
COMPANY_CURRENCY = "USD"
PRESENTATION_CURRENCY = "EUR"

# Unit and attributes that stock balances are also shown by.
ALTERNATE_UOM = "Box"
VARIANT_ATTRIBUTES = ("Voltage", "Colour", "Mounting")

# The item whose stock timeline is tracked entry by entry.
HOT_ITEM = "ACU-HOT-1"


def tables(spark: SparkSession, source: str) -> Tables:
    return Tables(spark, source)
