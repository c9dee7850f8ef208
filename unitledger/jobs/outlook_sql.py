"""Reference SQL (DuckDB dialect) for the reliability, warranty-outlook, field-rule, campaign-cost
and year-report jobs: plain restatements that the tests compare the jobs with. Dates and
accounts are those of :mod:`unitledger.jobs.export`.
"""


def _months(start: str, day: str) -> str:
    """The most months that can be added to ``start`` without passing ``day``."""
    calendar = f"datediff('month', {start}, {day})"
    return f"({calendar} - CASE WHEN CAST({start} + to_months(CAST({calendar} AS INTEGER)) AS DATE) > {day} THEN 1 ELSE 0 END)"


_YEAR_END = "DATE '2024-12-31'"

_LIFE_TABLE = f"""
units AS (
  SELECT s.name AS serial_no, s.item_code, n.inst_date, {_months("n.inst_date", _YEAR_END)} AS age,
    greatest(s.parts_warranty_expiry_date_cf, s.labor_warranty_expiry_date_cf) AS covered_until
  FROM serial_no s JOIN installation_note n ON n.name = s.installation__note_cf
  WHERE n.docstatus = 1 AND n.inst_date <= {_YEAR_END}
), made AS (
  SELECT u.item_code, {_months("u.inst_date", "CAST(d.received_date AS DATE)")} AS age
  FROM service_doc d JOIN units u ON u.serial_no = d.serial_no
  WHERE d.doctype = 'DC Service Record' AND d.docstatus = 1
    AND CAST(d.received_date AS DATE) BETWEEN u.inst_date AND {_YEAR_END}
), months AS (
  SELECT item_code, unnest(range(0, max(age) + 1)) AS month_in_service FROM units GROUP BY item_code
), counted AS (
  SELECT m.item_code, CAST(m.month_in_service AS INTEGER) AS month_in_service,
    (SELECT count(*) FROM units u WHERE u.item_code = m.item_code AND u.age >= m.month_in_service) AS units,
    (SELECT count(*) FROM made c WHERE c.item_code = m.item_code AND c.age = m.month_in_service) AS claims
  FROM months m
), life_table AS (
  SELECT *, claims / units AS claim_rate,
    sum(claims / units) OVER (PARTITION BY item_code ORDER BY month_in_service) AS cumulative_rate
  FROM counted
)
"""

CLAIMS_BY_MONTHS_IN_SERVICE = f"WITH {_LIFE_TABLE} SELECT * FROM life_table"

WARRANTY_RESERVE = f"""
WITH {_LIFE_TABLE}, average AS (
  SELECT item_code, max(month_in_service) AS last, sum(claims) / sum(units) AS rate FROM life_table GROUP BY item_code
), ahead AS (
  SELECT item_code, serial_no, unnest(range(age + 1, {_months("inst_date", "covered_until")} + 1)) AS month_in_service
  FROM units WHERE covered_until > {_YEAR_END}
), expected AS (
  SELECT a.item_code, sum(coalesce(l.claim_rate, v.rate)) AS claims
  FROM ahead a JOIN average v ON v.item_code = a.item_code
  LEFT JOIN life_table l ON l.item_code = a.item_code AND l.month_in_service = a.month_in_service
  GROUP BY a.item_code
), repaid AS (
  SELECT p.dc_service_record_cf AS record, coalesce(u.i.qty * u.i.base_rate, 0) AS amount
  FROM purchase_invoice p LEFT JOIN unnest(p.items) AS u(i) ON true
  WHERE p.docstatus = 1 AND p.dc_service_record_cf IN
    (SELECT name FROM service_doc WHERE doctype = 'DC Service Record' AND docstatus = 1)
), cost AS (SELECT coalesce(CAST(sum(amount) AS DOUBLE) / count(DISTINCT record), 0) AS per_claim FROM repaid)
SELECT u.item_code, count(*) AS covered_units, coalesce(any_value(e.claims), 0) AS expected_claims,
  any_value(c.per_claim) AS cost_per_claim, coalesce(any_value(e.claims), 0) * any_value(c.per_claim) AS reserve
FROM units u LEFT JOIN expected e ON e.item_code = u.item_code, cost c
WHERE u.covered_until > {_YEAR_END} GROUP BY u.item_code
"""

WARRANTY_EXPIRY_CALENDAR = """
WITH ends AS (
  SELECT name, item_code, nullif(end_customer_cf, '') AS end_customer, 'parts' AS kind, parts_warranty_expiry_date_cf AS day
  FROM serial_no WHERE installation__note_cf IS NOT NULL
  UNION ALL
  SELECT name, item_code, nullif(end_customer_cf, ''), 'labor', labor_warranty_expiry_date_cf
  FROM serial_no WHERE installation__note_cf IS NOT NULL
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, item_code, end_customer,
  count(*) FILTER (WHERE kind = 'parts') AS parts_ending, count(*) FILTER (WHERE kind = 'labor') AS labor_ending,
  count(DISTINCT name) AS serials
FROM ends WHERE day >= DATE '2024-06-30' GROUP BY ALL
"""

WARRANTY_HOURS_REMAINING = """
WITH readings AS (
  SELECT d.serial_no, d.received_date, g.consumed_heater_hours AS hours,
    row_number() OVER (PARTITION BY d.serial_no ORDER BY d.received_date DESC NULLS LAST, g.consumed_heater_hours DESC) AS n
  FROM service_diagnosis g JOIN service_doc d ON d.name = g.name
  WHERE d.docstatus = 1 AND g.consumed_heater_hours > 0
)
SELECT s.name AS serial_no, s.total_warranty_hours_cf AS warranty_hours, r.hours AS heater_hours,
  CAST(r.received_date AS DATE) AS reading_date, s.total_warranty_hours_cf - r.hours AS remaining_hours
FROM serial_no s LEFT JOIN readings r ON r.serial_no = s.name AND r.n = 1
WHERE s.total_warranty_hours_cf > 0
"""


def _required(column: str, table: str, where: str = "true", entries: str | None = None) -> str:
    source = f"{table} d, unnest(d.{entries}) AS u(e)" if entries else f"{table} d"
    value, idx = (f"u.e.{column}", "u.e.idx") if entries else (f"d.{column}", "0")
    return (
        f"SELECT doctype, name, {idx} AS idx, 'required' AS rule, '{column}' AS detail "
        f"FROM {source} WHERE ({value} IS NULL OR CAST({value} AS VARCHAR) = '') AND ({where})"
    )


def _allowed(column: str, values: str, where: str = "true") -> str:
    return (
        f"SELECT doctype, name, 0 AS idx, 'allowed' AS rule, '{column}' AS detail "
        f"FROM services WHERE coalesce({column}, '') NOT IN ('', {values}) AND ({where})"
    )


_STATUSES, _FORM_STATES = "'Under Warranty', 'Warranty Expired'", "'Open', 'In Progress', 'Finished'"

FIELD_RULE_VIOLATIONS = """
WITH services AS (
  SELECT d.*, g.consumed_heater_hours FROM service_doc d LEFT JOIN service_diagnosis g ON g.name = d.name
  WHERE d.docstatus IN (0, 1)
), notes AS (SELECT 'Installation Note' AS doctype, * FROM installation_note WHERE docstatus IN (0, 1))
""" + " UNION ".join([
    _required("serial_no", "services", "doctype <> 'DC Campaign'"),
    _required("issue_description", "services", "doctype <> 'DC Campaign'"),
    _required("service_by_supplier", "services", "doctype = 'DC Service Record'"),
    _required("consumed_heater_hours", "services", "doctype IN ('DC Service Record', 'DC Service Out Of Warranty')"),
    _required("item_name", "services", "doctype = 'DC Campaign Completion Form'"),
    _required("dc_campaign", "services", "doctype = 'DC Campaign Completion Form'"),
    _required("status", "services", "doctype IN ('DC Campaign Completion Form', 'DC Campaign')"),
    _required("default_parts_issue_warehouse", "services", "doctype = 'DC Campaign Completion Form' AND len(part_lines) > 0"),
    _required("description", "services", "doctype = 'DC Campaign'"),
    _required("job_code", "services", entries="job_lines"),
    _required("hours", "services", entries="job_lines"),
    _required("item", "services", entries="part_lines"),
    _required("qty", "services", entries="part_lines"),
    _required("installed_by_supplier_cf", "notes"),
    _required("truck_vin_cf", "notes"),
    _required("supplier_location_cf", "notes", "coalesce(installed_by_supplier_cf, '') <> ''"),
    _required("activity", "notes", entries="checklist"),
    _allowed("parts_warranty_status", _STATUSES),
    _allowed("labor_warranty_status", _STATUSES),
    _allowed("status", "'Active', 'Complete'", "doctype = 'DC Campaign'"),
    _allowed("status", _FORM_STATES, "doctype = 'DC Campaign Completion Form'"),
    "SELECT doctype, name, u.e.idx, 'allowed', 'status' FROM services d, unnest(d.members) AS u(e) "
    f"WHERE doctype = 'DC Campaign' AND coalesce(u.e.status, '') NOT IN ('', {_FORM_STATES})",
])

FOLLOW_UP_DOCUMENT_COUNTS = """
WITH kinds(doctype, linked_doctype) AS (VALUES
  ('DC Service Record', 'Purchase Invoice'), ('DC Service Record', 'Delivery Note'),
  ('DC Service Out Of Warranty', 'Delivery Note'), ('DC Campaign', 'DC Campaign Completion Form'))
SELECT d.name, d.doctype, k.linked_doctype, CASE
  WHEN k.linked_doctype = 'Purchase Invoice' THEN (SELECT count(*) FROM purchase_invoice p WHERE p.dc_service_record_cf = d.name)
  WHEN d.doctype = 'DC Service Record' THEN (SELECT count(*) FROM delivery_note n WHERE n.dc_service_record_cf = d.name)
  WHEN d.doctype = 'DC Campaign' THEN (SELECT count(*) FROM service_doc f
    WHERE f.doctype = 'DC Campaign Completion Form' AND f.dc_campaign = d.name)
  ELSE (SELECT count(*) FROM delivery_note n WHERE n.dc_service_out_of_warranty_cf = d.name) END AS n
FROM service_doc d JOIN kinds k ON k.doctype = d.doctype
"""

RECALL_CAMPAIGN_COST = """
WITH forms AS (SELECT * FROM service_doc WHERE doctype = 'DC Campaign Completion Form' AND docstatus = 1),
labor AS (
  SELECT f.dc_campaign, sum(u.i.qty * u.i.base_rate) AS cost
  FROM (SELECT DISTINCT dc_campaign, purchase_invoice FROM forms) f
  JOIN purchase_invoice p ON p.name = f.purchase_invoice AND p.docstatus = 1, unnest(p.items) AS u(i) GROUP BY 1
), material AS (
  SELECT f.dc_campaign, sum(u.i.qty * u.i.basic_rate) AS cost
  FROM (SELECT DISTINCT dc_campaign, material_issue FROM forms) f
  JOIN stock_entry e ON e.name = f.material_issue AND e.docstatus = 1, unnest(e.items) AS u(i) GROUP BY 1
), summed AS (
  SELECT c.name, (SELECT count(DISTINCT nullif(serial_no, '')) FROM forms f WHERE f.dc_campaign = c.name) AS units,
    coalesce(l.cost, 0) AS labor_cost, coalesce(m.cost, 0) AS material_cost
  FROM service_doc c LEFT JOIN labor l ON l.dc_campaign = c.name LEFT JOIN material m ON m.dc_campaign = c.name
  WHERE c.doctype = 'DC Campaign'
)
SELECT *, labor_cost + material_cost AS total_cost,
  CASE WHEN units = 0 THEN 0 ELSE (labor_cost + material_cost) / units END AS cost_per_unit
FROM summed
"""

DELETED_CAMPAIGN_FORMS = """
SELECT f.name, f.dc_campaign, f.serial_no FROM service_doc f
WHERE f.doctype = 'DC Campaign Completion Form' AND f.docstatus = 0 AND f.name IN (
  SELECT u.m.dc_campaign_completion_form
  FROM service_doc c, unnest(c.members) AS u(m) JOIN serial_no s ON s.name = u.m.serial_no
  WHERE c.doctype = 'DC Campaign' AND coalesce(s.installation__note_cf, '') = '')
"""

_QUARTERS = [("2024-01-01", "2024-03-31"), ("2024-04-01", "2024-06-30"), ("2024-07-01", "2024-09-30"), ("2024-10-01", "2024-12-31")]

STOCK_YEAR_REPORT = (
    "SELECT item_code, warehouse, "
    + ", ".join(
        f"coalesce(sum(actual_qty) FILTER (WHERE posting_date < DATE '{a}'), 0) AS opening_qty_{n}, "
        f"coalesce(sum(stock_value_difference) FILTER (WHERE posting_date < DATE '{a}'), 0) AS opening_val_{n}, "
        f"coalesce(sum(actual_qty) FILTER (WHERE posting_date <= DATE '{b}'), 0) AS bal_qty_{n}, "
        f"coalesce(sum(stock_value_difference) FILTER (WHERE posting_date <= DATE '{b}'), 0) AS bal_val_{n}"
        for n, (a, b) in enumerate(_QUARTERS, 1)
    )
    + """,
  opening_qty_1 AS opening_qty, opening_val_1 AS opening_val,
  coalesce(sum(actual_qty) FILTER (WHERE posting_date >= DATE '2024-01-01' AND actual_qty >= 0), 0) AS in_qty,
  coalesce(sum(stock_value_difference) FILTER (WHERE posting_date >= DATE '2024-01-01' AND actual_qty >= 0), 0) AS in_val,
  -coalesce(sum(actual_qty) FILTER (WHERE posting_date >= DATE '2024-01-01' AND actual_qty < 0), 0) AS out_qty,
  -coalesce(sum(stock_value_difference) FILTER (WHERE posting_date >= DATE '2024-01-01' AND actual_qty < 0), 0) AS out_val,
  bal_qty_4 AS bal_qty, bal_val_4 AS bal_val,
  CASE WHEN bal_qty_4 = 0 THEN 0 ELSE bal_val_4 / bal_qty_4 END AS val_rate
FROM stock_ledger_entry WHERE NOT is_cancelled AND posting_date <= DATE '2024-12-31' GROUP BY item_code, warehouse
HAVING opening_qty <> 0 OR opening_val <> 0 OR in_qty <> 0 OR in_val <> 0 OR out_qty <> 0 OR out_val <> 0 OR bal_qty <> 0 OR bal_val <> 0
"""
)

_MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_BY_MONTH = ", ".join(
    [f"coalesce(sum(amount) FILTER (WHERE month = {n}), 0) AS {m}_2024" for n, m in enumerate(_MONTH_NAMES, 1)]
    + ["coalesce(sum(amount), 0) AS total"]
)

INCOME_STATEMENT_BY_ACCOUNT = f"""
WITH RECURSIVE above(account, top, depth) AS (
  SELECT name, name, 0 FROM tree_node WHERE tree = 'Account'
  UNION ALL
  SELECT a.account, t.parent_node, a.depth + 1 FROM above a JOIN tree_node t ON t.name = a.top AND t.tree = 'Account'
  WHERE t.parent_node IS NOT NULL
), entries AS (
  SELECT DISTINCT ON (g.name) g.account, t.root_type, month(g.posting_date) AS month,
    CASE WHEN t.root_type = 'Income' THEN g.credit - g.debit ELSE g.debit - g.credit END AS amount
  FROM gl_entry g JOIN tree_node t ON t.name = g.account AND t.tree = 'Account'
  WHERE t.root_type IN ('Income', 'Expense') AND NOT g.is_cancelled AND NOT g.is_closing AND g.finance_book IS NULL
    AND year(g.posting_date) = 2024
), direct AS (
  SELECT e.* FROM entries e JOIN above a ON a.account = e.account WHERE a.top = 'Direct Expenses - FCL'
), rows AS (
  SELECT t.name AS account, t.parent_node AS parent_account, t.root_type,
    (SELECT max(depth) FROM above a WHERE a.account = t.name) AS indent, e.month, e.amount, true AS hide
  FROM tree_node t JOIN above a ON a.top = t.name JOIN entries e ON e.account = a.account
  WHERE t.tree = 'Account' AND t.root_type = 'Income'
  UNION ALL
  SELECT 'Expenses - FCL', NULL, 'Expense', 0, month, amount, false FROM direct
  UNION ALL
  SELECT 'Direct Expenses - FCL', 'Expenses - FCL', 'Expense', 1, month, amount, false FROM direct
  UNION ALL
  SELECT 'Total Income', NULL, 'Income', 0, month, amount, false FROM entries WHERE root_type = 'Income'
  UNION ALL
  SELECT 'Total Expense', NULL, 'Expense', 0, month, amount, false FROM direct
  UNION ALL
  SELECT 'Net', NULL, NULL, 0, month, amount, false FROM entries WHERE root_type = 'Income'
  UNION ALL
  SELECT 'Net', NULL, NULL, 0, month, -amount, false FROM direct
), wide AS (
  SELECT account, parent_account, root_type, indent, any_value(hide) AS hide, {_BY_MONTH}
  FROM rows GROUP BY account, parent_account, root_type, indent
)
SELECT * EXCLUDE (hide) FROM wide WHERE NOT hide OR {" OR ".join(f"{m}_2024 <> 0" for m in _MONTH_NAMES)}
"""

REVENUE_RECONCILIATION = """
WITH income AS (
  SELECT DISTINCT ON (g.name) g.* FROM gl_entry g JOIN tree_node t ON t.name = g.account AND t.tree = 'Account'
  WHERE t.root_type = 'Income' AND NOT g.is_cancelled AND NOT g.is_closing AND year(g.posting_date) = 2024
), report AS (
  SELECT date_trunc('month', i.posting_date) AS month, i.name AS voucher_no, sum(l.base_net_amount) AS amount
  FROM sales_invoice i JOIN sales_invoice_item l ON l.parent = i.name JOIN item ON item.item_code = l.item_code
  WHERE i.docstatus = 1 AND i.company = 'Frostline Climate Ltd' AND i.is_opening = 'No' AND year(i.posting_date) = 2024
    AND NOT (coalesce(i.is_return, false) AND i.return_against IS NOT NULL)
  GROUP BY ALL
), ledger AS (
  SELECT date_trunc('month', posting_date) AS month, voucher_no, sum(credit - debit) AS amount
  FROM income WHERE finance_book IS NULL GROUP BY ALL
), both_sides AS (
  SELECT coalesce(r.month, l.month) AS month, coalesce(r.voucher_no, l.voucher_no) AS voucher_no,
    coalesce(r.amount, 0) AS report_revenue, coalesce(l.amount, 0) AS ledger_income
  FROM report r FULL JOIN ledger l ON l.month = r.month AND l.voucher_no = r.voucher_no
)
SELECT CAST(b.month AS DATE) AS month, b.voucher_no, CASE
    WHEN i.name IS NULL THEN 'no_invoice' WHEN i.docstatus <> 1 THEN 'not_submitted'
    WHEN coalesce(i.return_against, '') <> '' THEN 'linked_return' WHEN coalesce(i.is_opening, '') <> 'No' THEN 'opening'
    WHEN b.voucher_no IN (SELECT voucher_no FROM income WHERE finance_book IS NOT NULL) THEN 'other_book'
    ELSE 'amount' END AS reason,
  b.report_revenue, b.ledger_income, b.report_revenue - b.ledger_income AS difference
FROM both_sides b LEFT JOIN sales_invoice i ON i.name = b.voucher_no
WHERE b.report_revenue <> b.ledger_income
"""
