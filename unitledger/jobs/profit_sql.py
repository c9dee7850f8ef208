"""Reference SQL (DuckDB dialect) for the gross-profit jobs.

Each statement restates what a job returns, written as plain row-by-row SQL
with correlated lookups instead of the Spark plan's joins and windows. Tests run
it over the same export, registered as views under the table names, and compare
results. Company and dates are those of :mod:`unitledger.jobs.export`.
"""

# Costed lines: the eligible lines with their waterfall cost, one row per line.
_COSTED_LINES = """
WITH inv AS (
  SELECT * FROM sales_invoice
  WHERE docstatus = 1 AND is_opening = 'No' AND company = 'Frostline Climate Ltd'
    AND NOT (coalesce(is_return, false) AND return_against IS NOT NULL)
    AND posting_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
),
f AS (
  SELECT li.name AS line, li.parent AS invoice, li.idx, li.item_code, li.item_name, li.item_group, li.brand,
         li.warehouse, li.stock_qty AS qty, li.base_net_amount, li.sales_order, li.so_detail, li.delivery_note,
         li.dn_detail, li.cost_center, inv.posting_date, inv.posting_time, inv.project, inv.customer,
         inv.customer_group, inv.territory, inv.end_customer_cf, inv.end_customer_name_cf, inv.is_return,
         coalesce(inv.update_stock, false) AS update_stock,
         CASE WHEN coalesce(inv.update_stock, false) THEN li.name
              WHEN coalesce(li.dn_detail <> '', false) THEN li.dn_detail ELSE li.name END AS item_row,
         CASE WHEN coalesce(inv.update_stock, false) THEN 'Sales Invoice'
              WHEN coalesce(li.dn_detail <> '', false) THEN 'Delivery Note' END AS pk_type,
         CASE WHEN coalesce(inv.update_stock, false) THEN li.parent
              WHEN coalesce(li.dn_detail <> '', false) THEN li.delivery_note END AS pk_no
  FROM sales_invoice_item li JOIN inv ON inv.name = li.parent JOIN item ON item.item_code = li.item_code
),
sle AS (
  SELECT *, lag(stock_value) OVER (PARTITION BY item_code, warehouse
                                   ORDER BY posting_date, posting_time, creation, name) AS prev_value
  FROM stock_ledger_entry WHERE company = 'Frostline Climate Ltd' AND NOT is_cancelled
),
unit AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY voucher_type, voucher_no, voucher_detail_no, item_code, warehouse
                                   ORDER BY posting_date DESC, posting_time DESC, creation DESC, name DESC) AS rn
    FROM sle s) WHERE rn = 1
),
packed AS (
  SELECT 'Sales Invoice' AS vt, s.name AS vno, u.p.parent_item, u.p.parent_detail_docname, u.p.item_code,
         u.p.warehouse, u.p.name AS pname
  FROM sales_invoice s, unnest(s.packed_items) AS u(p) WHERE s.docstatus = 1
  UNION ALL
  SELECT 'Delivery Note', d.name, u.p.parent_item, u.p.parent_detail_docname, u.p.item_code, u.p.warehouse, u.p.name
  FROM delivery_note d, unnest(d.packed_items) AS u(p) WHERE d.docstatus = 1
),
dni AS (
  SELECT d.name AS dn, d.creation, u.i.name AS dn_line, u.i.idx, u.i.item_code, u.i.warehouse,
         u.i.against_sales_invoice, u.i.against_sales_order, u.i.so_detail, u.i.incoming_rate, u.i.stock_qty
  FROM delivery_note d, unnest(d.items) AS u(i) WHERE d.docstatus = 1
),
pil AS (
  SELECT p.name AS pinv, p.posting_date, u.i.idx, u.i.item_code, u.i.base_rate, u.i.conversion_factor
  FROM purchase_invoice p, unnest(p.items) AS u(i)
  WHERE p.docstatus = 1 AND p.posting_date <= DATE '2024-12-31'
),
fb AS (
  SELECT f.*, EXISTS (SELECT 1 FROM packed k WHERE k.vt = f.pk_type AND k.vno = f.pk_no
                      AND k.parent_item = f.item_code) AS is_bundle
  FROM f
),
probes AS (
  SELECT fb.*, fb.item_code AS probe_item, fb.warehouse AS probe_wh FROM fb WHERE NOT is_bundle
  UNION ALL
  SELECT fb.*, k.item_code, k.warehouse FROM fb JOIN packed k
    ON k.vt = fb.pk_type AND k.vno = fb.pk_no AND k.parent_item = fb.item_code
   AND k.parent_detail_docname = fb.item_row
  WHERE fb.is_bundle
),
p1 AS (
  SELECT p.*,
    coalesce((SELECT NOT i.is_stock_item FROM item i WHERE i.item_code = p.probe_item), false) AS non_stock,
    EXISTS (SELECT 1 FROM sle s WHERE s.item_code = p.probe_item AND s.warehouse = p.probe_wh) AS has_ledger,
    (SELECT dn FROM dni WHERE dni.against_sales_invoice = p.invoice AND dni.item_code = p.item_code
       ORDER BY creation DESC, dn DESC, idx DESC LIMIT 1) AS link_dn,
    (SELECT dn_line FROM dni WHERE dni.against_sales_invoice = p.invoice AND dni.item_code = p.item_code
       ORDER BY creation DESC, dn DESC, idx DESC LIMIT 1) AS link_line,
    (SELECT sum(CAST(incoming_rate AS DOUBLE) * CAST(stock_qty AS DOUBLE)) FROM dni
       WHERE dni.against_sales_order = p.sales_order AND dni.so_detail = p.so_detail
         AND dni.item_code = p.probe_item) AS order_cost,
    coalesce((SELECT CAST(base_rate AS DOUBLE) / nullif(CAST(conversion_factor AS DOUBLE), 0) FROM pil
       WHERE pil.item_code = p.probe_item ORDER BY posting_date DESC, pinv DESC, idx DESC LIMIT 1), 0) AS prate,
    coalesce((SELECT valuation_rate FROM stock_ledger_entry s
       WHERE NOT s.is_cancelled AND s.item_code = p.probe_item AND s.warehouse = p.probe_wh
         AND (s.posting_date < p.posting_date OR (s.posting_date = p.posting_date AND s.posting_time <= p.posting_time))
       ORDER BY s.posting_date DESC, s.posting_time DESC, s.creation DESC, s.name DESC LIMIT 1), 0) AS val
  FROM probes p
),
p2 AS (
  SELECT p1.*,
    CASE WHEN non_stock AND (coalesce(project <> '', false) OR coalesce(cost_center <> '', false)) THEN 'purchase'
         WHEN (update_stock OR coalesce(dn_detail <> '', false)) AND has_ledger THEN 'ledger_line'
         WHEN link_dn IS NOT NULL THEN 'ledger_delivery'
         WHEN coalesce(sales_order <> '', false) AND coalesce(so_detail <> '', false) THEN 'order_delivery'
         ELSE 'valuation' END AS step
  FROM p1
),
p3 AS (
  SELECT p2.*,
    CASE WHEN step = 'ledger_line' THEN CASE WHEN coalesce(dn_detail <> '', false) THEN 'Delivery Note' ELSE 'Sales Invoice' END
         WHEN step = 'ledger_delivery' THEN 'Delivery Note' END AS lv_type,
    CASE WHEN step = 'ledger_line' THEN CASE WHEN coalesce(dn_detail <> '', false) THEN delivery_note ELSE invoice END
         WHEN step = 'ledger_delivery' THEN link_dn END AS lv_no,
    CASE WHEN step = 'ledger_line' THEN item_row WHEN step = 'ledger_delivery' THEN link_line END AS lv_detail
  FROM p2
),
p4 AS (
  SELECT p3.*, u.name IS NOT NULL AS matched, u.prev_value, u.stock_value, u.actual_qty
  FROM p3 LEFT JOIN unit u ON u.voucher_type = p3.lv_type AND u.voucher_no = p3.lv_no
   AND u.voucher_detail_no = p3.lv_detail AND u.item_code = p3.probe_item AND u.warehouse = p3.probe_wh
),
p5 AS (
  SELECT line, is_bundle,
    CASE WHEN step = 'order_delivery' AND coalesce(order_cost, 0) = 0 THEN 'valuation' ELSE step END AS step,
    CASE
      WHEN step = 'purchase' THEN CAST(qty AS DOUBLE) * prate
      WHEN step IN ('ledger_line', 'ledger_delivery') THEN
        CASE WHEN NOT matched THEN 0
             WHEN prev_value IS NOT NULL AND prev_value <> 0 AND actual_qty <> 0
               THEN abs(CAST(prev_value AS DOUBLE) - CAST(stock_value AS DOUBLE)) * CAST(qty AS DOUBLE)
                    / abs(CAST(actual_qty AS DOUBLE))
             ELSE CAST(qty AS DOUBLE) * CAST(val AS DOUBLE) END
      WHEN step = 'order_delivery' AND coalesce(order_cost, 0) <> 0 THEN order_cost
      ELSE CAST(qty AS DOUBLE) * CAST(val AS DOUBLE)
    END AS amount
  FROM p4
),
per_line AS (
  SELECT line, round(sum(amount), 3) AS buying_amount,
         CASE WHEN bool_or(is_bundle) THEN 'packed' ELSE min(step) END AS cost_source
  FROM p5 GROUP BY line
),
costed AS (
  SELECT f.*, coalesce(pl.buying_amount, 0) AS buying_amount, coalesce(pl.cost_source, 'packed') AS cost_source,
         round(CAST(f.base_net_amount AS DOUBLE), 3) AS base_amount
  FROM fb f LEFT JOIN per_line pl ON pl.line = f.line
)
"""

GROSS_PROFIT_LINE_COSTING = (
    _COSTED_LINES
    + """
SELECT line, invoice, item_code, warehouse, cost_source,
  CAST(qty AS DECIMAL(18,6)) AS qty,
  CAST(base_amount AS DECIMAL(18,6)) AS base_amount,
  CAST(buying_amount AS DECIMAL(18,6)) AS buying_amount,
  CAST(round(base_amount - buying_amount, 3) AS DECIMAL(18,6)) AS gross_profit,
  CAST(CASE WHEN base_amount = 0 THEN 0 ELSE round(round(base_amount - buying_amount, 3) * 100 / base_amount, 3) END
       AS DECIMAL(18,6)) AS gross_profit_percent,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(base_amount / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS selling_rate,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(buying_amount / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS buying_rate
FROM costed
"""
)


def _grouped(key: str, label_sql: str, with_qty: bool = True) -> str:
    null = "CAST(NULL AS DECIMAL(18,6))"
    qty = "CAST(qty AS DECIMAL(18,6))" if with_qty else null
    sel = "CAST(CASE WHEN qty = 0 THEN 0 ELSE round(b / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6))"
    buy = "CAST(CASE WHEN qty = 0 THEN 0 ELSE round(c / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6))"
    return f"""
, grouped AS (
  SELECT {key} AS k, {label_sql} AS label, sum(qty) AS qty, sum(base_amount) AS b, sum(buying_amount) AS c
  FROM costed WHERE coalesce({key} <> '', false) GROUP BY {key}
)
SELECT k AS key, label, {qty} AS qty,
  CAST(b AS DECIMAL(18,6)) AS base_amount,
  CAST(c AS DECIMAL(18,6)) AS buying_amount,
  CAST(round(b - c, 3) AS DECIMAL(18,6)) AS gross_profit,
  CAST(CASE WHEN b = 0 THEN 0 ELSE round(round(b - c, 3) * 100 / b, 3) END AS DECIMAL(18,6)) AS gross_profit_percent,
  {sel if with_qty else null} AS selling_rate,
  {buy if with_qty else null} AS buying_rate
FROM grouped
"""


END_CUSTOMER_GROSS_PROFIT = (
    _COSTED_LINES
    + f"""
, grouped AS (
  SELECT end_customer_cf AS k,
    arg_min(end_customer_name_cf, (posting_date, posting_time, invoice, idx)) AS end_customer_name,
    arg_min(customer_group, (posting_date, posting_time, invoice, idx)) AS customer_group,
    sum(qty) AS qty, sum(base_amount) AS b, sum(buying_amount) AS c
  FROM costed WHERE coalesce(end_customer_cf <> '', false) GROUP BY end_customer_cf
)
SELECT k AS end_customer, end_customer_name, customer_group,
  CAST(qty AS DECIMAL(18,6)) AS qty,
  CAST(b AS DECIMAL(18,6)) AS base_amount,
  CAST(c AS DECIMAL(18,6)) AS buying_amount,
  CAST(round(b - c, 3) AS DECIMAL(18,6)) AS gross_profit,
  CAST(CASE WHEN b = 0 THEN 0 ELSE round(round(b - c, 3) * 100 / b, 3) END AS DECIMAL(18,6)) AS gross_profit_percent,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(b / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS selling_rate,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(c / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS buying_rate
FROM grouped
"""
)

_ARGMIN = "arg_min({c}, (posting_date, posting_time, invoice, idx))"

GROSS_PROFIT_BY_ITEM_CODE = _COSTED_LINES + _grouped("item_code", _ARGMIN.format(c="item_name"))
GROSS_PROFIT_BY_ITEM_GROUP = _COSTED_LINES + _grouped("item_group", "CAST(NULL AS VARCHAR)")
GROSS_PROFIT_BY_BRAND = _COSTED_LINES + _grouped("brand", "CAST(NULL AS VARCHAR)")
GROSS_PROFIT_BY_WAREHOUSE = _COSTED_LINES + _grouped("warehouse", "CAST(NULL AS VARCHAR)")
GROSS_PROFIT_BY_CUSTOMER = _COSTED_LINES + _grouped("customer", _ARGMIN.format(c="customer_group"))
GROSS_PROFIT_BY_CUSTOMER_GROUP = _COSTED_LINES + _grouped("customer_group", "CAST(NULL AS VARCHAR)")
GROSS_PROFIT_BY_TERRITORY = _COSTED_LINES + _grouped("territory", "CAST(NULL AS VARCHAR)", with_qty=False)
GROSS_PROFIT_BY_PROJECT = _COSTED_LINES + _grouped("project", "CAST(NULL AS VARCHAR)", with_qty=False)

GROSS_PROFIT_MONTHLY = (
    _COSTED_LINES
    + """
, grouped AS (
  SELECT date_trunc('month', posting_date) AS m, sum(qty) AS qty, sum(base_amount) AS b, sum(buying_amount) AS c
  FROM costed GROUP BY 1
)
SELECT strftime(m, '%b %Y') AS month,
  CAST(qty AS DECIMAL(18,6)) AS qty,
  CAST(b AS DECIMAL(18,6)) AS base_amount,
  CAST(c AS DECIMAL(18,6)) AS buying_amount,
  CAST(round(b - c, 3) AS DECIMAL(18,6)) AS gross_profit,
  CAST(CASE WHEN b = 0 THEN 0 ELSE round(round(b - c, 3) * 100 / b, 3) END AS DECIMAL(18,6)) AS gross_profit_percent,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(b / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS selling_rate,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(c / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS buying_rate
FROM grouped
"""
)

GROSS_PROFIT_TOTAL_ROW = (
    _COSTED_LINES
    + """
, grouped AS (
  SELECT sum(qty) AS qty, sum(base_amount) AS b, sum(buying_amount) AS c
  FROM costed WHERE coalesce(end_customer_cf <> '', false)
)
SELECT
  CAST(qty AS DECIMAL(18,6)) AS qty,
  CAST(b AS DECIMAL(18,6)) AS base_amount,
  CAST(c AS DECIMAL(18,6)) AS buying_amount,
  CAST(round(b - c, 3) AS DECIMAL(18,6)) AS gross_profit,
  CAST(CASE WHEN b = 0 THEN 0 ELSE round(round(b - c, 3) * 100 / b, 3) END AS DECIMAL(18,6)) AS gross_profit_percent,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(b / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS selling_rate,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(c / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS buying_rate
FROM grouped
"""
)

GROSS_PROFIT_BY_SALES_PERSON = (
    _COSTED_LINES
    + """
, credited AS (
  SELECT c.*, u.t.sales_person, u.t.allocated_amount
  FROM costed c JOIN sales_invoice s ON s.name = c.invoice, unnest(s.sales_team) AS u(t)
),
grouped AS (
  SELECT sales_person AS k,
    arg_min(allocated_amount, (posting_date, posting_time, invoice, idx)) AS allocated_amount,
    sum(qty) AS qty, sum(base_amount) AS b, sum(buying_amount) AS c
  FROM credited WHERE coalesce(sales_person <> '', false) GROUP BY sales_person
)
SELECT k AS sales_person, CAST(allocated_amount AS DECIMAL(18,6)) AS allocated_amount,
  CAST(qty AS DECIMAL(18,6)) AS qty,
  CAST(b AS DECIMAL(18,6)) AS base_amount,
  CAST(c AS DECIMAL(18,6)) AS buying_amount,
  CAST(round(b - c, 3) AS DECIMAL(18,6)) AS gross_profit,
  CAST(CASE WHEN b = 0 THEN 0 ELSE round(round(b - c, 3) * 100 / b, 3) END AS DECIMAL(18,6)) AS gross_profit_percent,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(b / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS selling_rate,
  CAST(CASE WHEN qty = 0 THEN 0 ELSE round(c / CAST(qty AS DOUBLE), 2) END AS DECIMAL(18,6)) AS buying_rate
FROM grouped
"""
)

GROSS_PROFIT_BY_PAYMENT_TERM = (
    _COSTED_LINES
    + """
, shares AS (
  SELECT 'Sales Return' AS term, base_amount AS b, buying_amount AS c FROM costed WHERE coalesce(is_return, false)
  UNION ALL
  SELECT 'No Terms', base_amount, buying_amount FROM costed c
  WHERE NOT coalesce(is_return, false)
    AND coalesce(len((SELECT payment_schedule FROM sales_invoice s WHERE s.name = c.invoice)), 0) = 0
  UNION ALL
  SELECT coalesce(u.ps.payment_term, 'No Terms'),
    base_amount * pct / 100, buying_amount * pct / 100
  FROM (
    SELECT c.*, u.ps,
      CASE WHEN coalesce(u.ps.invoice_portion <> 0, false) THEN CAST(u.ps.invoice_portion AS DOUBLE)
           WHEN c.base_net_amount = 0 THEN 0
           ELSE coalesce(CAST(u.ps.payment_amount AS DOUBLE) * 100 / CAST(c.base_net_amount AS DOUBLE), 0) END AS pct
    FROM costed c JOIN sales_invoice s ON s.name = c.invoice, unnest(s.payment_schedule) AS u(ps)
    WHERE NOT coalesce(c.is_return, false)
  ) AS u
),
grouped AS (SELECT term, round(sum(b), 3) AS b, round(sum(c), 3) AS c FROM shares GROUP BY term)
SELECT term AS payment_term,
  CAST(b AS DECIMAL(18,6)) AS base_amount,
  CAST(c AS DECIMAL(18,6)) AS buying_amount,
  CAST(round(b - c, 3) AS DECIMAL(18,6)) AS gross_profit,
  CAST(CASE WHEN b = 0 THEN 0 ELSE round(round(b - c, 3) * 100 / b, 3) END AS DECIMAL(18,6)) AS gross_profit_percent
FROM grouped
"""
)
