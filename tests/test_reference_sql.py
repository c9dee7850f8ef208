"""Every job with a reference SQL statement returns the same rows as that SQL
run by DuckDB over the same export."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duckdb_rows, rows_of
from unitledger.jobs import (
    campaign,
    documents,
    documents_sql,
    installation,
    ledger,
    outlook_sql,
    profit,
    profit_sql,
    reliability,
    service,
    stock,
    stock_sql,
    streams,
    warranty,
)

CASES = [
    (profit.end_customer_gross_profit, profit_sql.END_CUSTOMER_GROSS_PROFIT),
    (profit.gross_profit_line_costing, profit_sql.GROSS_PROFIT_LINE_COSTING),
    (profit.gross_profit_by_item_code, profit_sql.GROSS_PROFIT_BY_ITEM_CODE),
    (profit.gross_profit_by_item_group, profit_sql.GROSS_PROFIT_BY_ITEM_GROUP),
    (profit.gross_profit_by_brand, profit_sql.GROSS_PROFIT_BY_BRAND),
    (profit.gross_profit_by_warehouse, profit_sql.GROSS_PROFIT_BY_WAREHOUSE),
    (profit.gross_profit_by_customer, profit_sql.GROSS_PROFIT_BY_CUSTOMER),
    (profit.gross_profit_by_customer_group, profit_sql.GROSS_PROFIT_BY_CUSTOMER_GROUP),
    (profit.gross_profit_by_territory, profit_sql.GROSS_PROFIT_BY_TERRITORY),
    (profit.gross_profit_by_project, profit_sql.GROSS_PROFIT_BY_PROJECT),
    (profit.gross_profit_monthly, profit_sql.GROSS_PROFIT_MONTHLY),
    (profit.gross_profit_total_row, profit_sql.GROSS_PROFIT_TOTAL_ROW),
    (profit.gross_profit_by_sales_person, profit_sql.GROSS_PROFIT_BY_SALES_PERSON),
    (profit.gross_profit_by_payment_term, profit_sql.GROSS_PROFIT_BY_PAYMENT_TERM),
    (profit.invoice_lines, documents_sql.INVOICE_LINES),
    (profit.ledger_unit_cost, documents_sql.LEDGER_UNIT_COST),
    (profit.last_purchase_rate, documents_sql.LAST_PURCHASE_RATE),
    (profit.valuation_rate_asof, documents_sql.VALUATION_RATE_ASOF),
    (profit.order_delivery_cost, documents_sql.ORDER_DELIVERY_COST),
    (profit.invoice_delivery_link, documents_sql.INVOICE_DELIVERY_LINK),
    (stock.item_shortage_report, stock_sql.ITEM_SHORTAGE_REPORT),
    (stock.stock_balance, stock_sql.STOCK_BALANCE),
    (stock.stock_balance_by_period, stock_sql.STOCK_BALANCE_BY_PERIOD),
    (stock.stock_ageing, stock_sql.STOCK_AGEING),
    (stock.hot_item_stock_timeline, stock_sql.HOT_ITEM_STOCK_TIMELINE),
    (ledger.account_period_balances, stock_sql.ACCOUNT_PERIOD_BALANCES),
    (ledger.account_rollup, stock_sql.ACCOUNT_ROLLUP),
    (ledger.accumulate_periods, stock_sql.ACCUMULATE_PERIODS),
    (ledger.revenue_vs_cogs, stock_sql.REVENUE_VS_COGS),
    (ledger.revenue_vs_expense_statement, stock_sql.REVENUE_VS_EXPENSE_STATEMENT),
    (ledger.statement_summary, stock_sql.STATEMENT_SUMMARY),
    (installation.installation_violations, documents_sql.INSTALLATION_VIOLATIONS),
    (installation.expand_checklists, documents_sql.EXPAND_CHECKLISTS),
    (installation.checklist_gaps, documents_sql.CHECKLIST_GAPS),
    (installation.delivery_installation_remarks, documents_sql.DELIVERY_INSTALLATION_REMARKS),
    (installation.delivery_installation_audit, documents_sql.DELIVERY_INSTALLATION_AUDIT),
    (installation.installation_lead_time, documents_sql.INSTALLATION_LEAD_TIME),
    (warranty.warranty_status, documents_sql.WARRANTY_STATUS),
    (warranty.serials_in_warranty, documents_sql.SERIALS_IN_WARRANTY),
    (warranty.serials_out_of_warranty, documents_sql.SERIALS_OUT_OF_WARRANTY),
    (service.enrich_service, documents_sql.ENRICH_SERVICE),
    (service.standard_job_hours, documents_sql.STANDARD_JOB_HOURS),
    (service.labour_totals, documents_sql.LABOUR_TOTALS),
    (service.service_violations, documents_sql.SERVICE_VIOLATIONS),
    (service.paid_service_totals, documents_sql.PAID_SERVICE_TOTALS),
    (service.route_income_account, documents_sql.ROUTE_INCOME_ACCOUNT),
    (service.claim_supplier_mismatches, documents_sql.CLAIM_SUPPLIER_MISMATCHES),
    (campaign.campaign_violations, documents_sql.CAMPAIGN_VIOLATIONS),
    (campaign.campaign_hours, documents_sql.CAMPAIGN_HOURS),
    (campaign.form_status, documents_sql.FORM_STATUS),
    (campaign.campaign_progress, documents_sql.CAMPAIGN_PROGRESS),
    (documents.fetch_linked_fields, documents_sql.FETCH_LINKED_FIELDS),
    (documents.tree_descendants, documents_sql.TREE_DESCENDANTS),
    (documents.explode_serials, documents_sql.EXPLODE_SERIALS),
    (documents.constraint_violations, documents_sql.CONSTRAINT_VIOLATIONS),
    (documents.linked_document_counts, documents_sql.LINKED_DOCUMENT_COUNTS),
    (documents.party_links, documents_sql.PARTY_LINKS),
    (streams.stream_gross_profit_by_month, documents_sql.STREAM_GROSS_PROFIT_BY_MONTH),
    (reliability.claims_by_months_in_service, outlook_sql.CLAIMS_BY_MONTHS_IN_SERVICE),
    (reliability.warranty_expiry_calendar, outlook_sql.WARRANTY_EXPIRY_CALENDAR),
    (reliability.warranty_hours_remaining, outlook_sql.WARRANTY_HOURS_REMAINING),
    (documents.field_rule_violations, outlook_sql.FIELD_RULE_VIOLATIONS),
    (documents.follow_up_document_counts, outlook_sql.FOLLOW_UP_DOCUMENT_COUNTS),
    (campaign.recall_campaign_cost, outlook_sql.RECALL_CAMPAIGN_COST),
    (campaign.deleted_campaign_forms, outlook_sql.DELETED_CAMPAIGN_FORMS),
    (stock.stock_year_report, outlook_sql.STOCK_YEAR_REPORT),
    (ledger.revenue_reconciliation, outlook_sql.REVENUE_RECONCILIATION),
    (ledger.income_statement_by_account, outlook_sql.INCOME_STATEMENT_BY_ACCOUNT),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    source = str(data_dir / folder)
    result = job(spark, source)
    assert_same_rows(rows_of(result), duckdb_rows(source, sql, result.columns))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_warranty_reserve_matches_reference_sql(spark, data_dir, folder):
    # Sums of floating-point rates: a third decimal keeps them off the rounding border.
    result = reliability.warranty_reserve(spark, str(data_dir / folder))
    expected = duckdb_rows(str(data_dir / folder), outlook_sql.WARRANTY_RESERVE, result.columns, 3)
    assert_same_rows(rows_of(result, 3), expected)


@pytest.mark.parametrize(
    "job,sql",
    [
        (profit.end_customer_gross_profit, profit_sql.END_CUSTOMER_GROSS_PROFIT),
        (profit.gross_profit_line_costing, profit_sql.GROSS_PROFIT_LINE_COSTING),
    ],
    ids=["end_customer_gross_profit", "gross_profit_line_costing"],
)
def test_matches_reference_sql_larger(spark, data_dir, job, sql):
    source = str(data_dir / "sf0.01")
    result = job(spark, source)
    assert_same_rows(rows_of(result), duckdb_rows(source, sql, result.columns))
