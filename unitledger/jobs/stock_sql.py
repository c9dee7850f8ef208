"""Reference SQL (DuckDB dialect) for the stock and general-ledger jobs.

Row-by-row restatements of what the jobs return, used by the tests as an
independent check. Dates are those of :mod:`unitledger.jobs.export`.
"""

ITEM_SHORTAGE_REPORT = """
WITH bins AS (
  SELECT item_code, warehouse, sum(actual_qty) AS actual_qty
  FROM stock_ledger_entry WHERE NOT is_cancelled GROUP BY 1, 2
)
SELECT b.item_code, i.item_name, i.item_group, b.warehouse,
  CAST(b.actual_qty AS DECIMAL(18,6)) AS actual_qty,
  CAST(coalesce(i.safety_stock, 0) AS DECIMAL(18,6)) AS safety_stock,
  CAST(round(b.actual_qty - coalesce(i.safety_stock, 0), 1) AS DECIMAL(18,6)) AS buffer,
  CAST(CASE WHEN coalesce(i.safety_stock, 0) > 0
            THEN round(CAST(b.actual_qty AS DOUBLE) / CAST(i.safety_stock AS DOUBLE), 1) ELSE 0 END
       AS DECIMAL(18,6)) AS ratio
FROM bins b JOIN item i ON i.item_code = b.item_code
WHERE b.actual_qty - coalesce(i.safety_stock, 0) <= 0
"""

STOCK_BALANCE = """
WITH s AS (SELECT * FROM stock_ledger_entry WHERE NOT is_cancelled AND posting_date <= DATE '2024-06-30'),
g AS (
  SELECT item_code, warehouse,
    coalesce(sum(actual_qty) FILTER (WHERE posting_date < DATE '2024-01-01'), 0) AS opening_qty,
    coalesce(sum(stock_value_difference) FILTER (WHERE posting_date < DATE '2024-01-01'), 0) AS opening_val,
    coalesce(sum(actual_qty) FILTER (WHERE posting_date >= DATE '2024-01-01' AND actual_qty > 0), 0) AS in_qty,
    coalesce(sum(stock_value_difference) FILTER (WHERE posting_date >= DATE '2024-01-01' AND actual_qty > 0), 0) AS in_val,
    coalesce(-sum(actual_qty) FILTER (WHERE posting_date >= DATE '2024-01-01' AND actual_qty < 0), 0) AS out_qty,
    coalesce(-sum(stock_value_difference) FILTER (WHERE posting_date >= DATE '2024-01-01' AND actual_qty < 0), 0) AS out_val
  FROM s GROUP BY 1, 2
),
b AS (SELECT *, opening_qty + in_qty - out_qty AS bal_qty, opening_val + in_val - out_val AS bal_val FROM g)
SELECT item_code, warehouse,
  CAST(opening_qty AS DECIMAL(18,6)) AS opening_qty, CAST(opening_val AS DECIMAL(18,6)) AS opening_val,
  CAST(in_qty AS DECIMAL(18,6)) AS in_qty, CAST(in_val AS DECIMAL(18,6)) AS in_val,
  CAST(out_qty AS DECIMAL(18,6)) AS out_qty, CAST(out_val AS DECIMAL(18,6)) AS out_val,
  CAST(bal_qty AS DECIMAL(18,6)) AS bal_qty, CAST(bal_val AS DECIMAL(18,6)) AS bal_val,
  CAST(CASE WHEN bal_qty = 0 THEN 0 ELSE CAST(bal_val AS DOUBLE) / CAST(bal_qty AS DOUBLE) END AS DECIMAL(18,6)) AS val_rate
FROM b
WHERE opening_qty <> 0 OR opening_val <> 0 OR in_qty <> 0 OR in_val <> 0 OR out_qty <> 0 OR out_val <> 0
   OR bal_qty <> 0 OR bal_val <> 0
"""

STOCK_BALANCE_BY_PERIOD = """
WITH s AS (SELECT * FROM stock_ledger_entry WHERE NOT is_cancelled AND posting_date <= DATE '2024-12-31'),
keys AS (SELECT DISTINCT item_code, warehouse FROM s),
periods AS (
  SELECT * FROM (VALUES (DATE '2024-01-01', DATE '2024-03-31'), (DATE '2024-04-01', DATE '2024-06-30'),
                        (DATE '2024-07-01', DATE '2024-09-30'), (DATE '2024-10-01', DATE '2024-12-31')) p(ps, pe)
)
SELECT k.item_code, k.warehouse, p.ps AS period_start, p.pe AS period_end,
  CAST(coalesce((SELECT sum(actual_qty) FROM s WHERE s.item_code = k.item_code AND s.warehouse = k.warehouse
                 AND s.posting_date < p.ps), 0) AS DECIMAL(18,6)) AS opening_qty,
  CAST(coalesce((SELECT sum(stock_value_difference) FROM s WHERE s.item_code = k.item_code
                 AND s.warehouse = k.warehouse AND s.posting_date < p.ps), 0) AS DECIMAL(18,6)) AS opening_val,
  CAST(coalesce((SELECT sum(actual_qty) FROM s WHERE s.item_code = k.item_code AND s.warehouse = k.warehouse
                 AND s.posting_date <= p.pe), 0) AS DECIMAL(18,6)) AS bal_qty,
  CAST(coalesce((SELECT sum(stock_value_difference) FROM s WHERE s.item_code = k.item_code
                 AND s.warehouse = k.warehouse AND s.posting_date <= p.pe), 0) AS DECIMAL(18,6)) AS bal_val
FROM keys k, periods p
"""

STOCK_AGEING = """
WITH s AS (SELECT * FROM stock_ledger_entry WHERE NOT is_cancelled AND posting_date <= DATE '2024-06-30'),
issued AS (SELECT item_code, warehouse, -sum(actual_qty) AS issued FROM s WHERE actual_qty < 0 GROUP BY 1, 2),
receipts AS (
  SELECT item_code, warehouse, posting_date, actual_qty,
    sum(actual_qty) OVER (PARTITION BY item_code, warehouse ORDER BY posting_date, posting_time, name
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_in
  FROM s WHERE actual_qty > 0
),
r AS (
  SELECT r.item_code, r.warehouse, DATE '2024-06-30' - r.posting_date AS age,
    least(r.actual_qty, greatest(0, r.cum_in - coalesce(i.issued, 0))) AS remaining
  FROM receipts r LEFT JOIN issued i ON i.item_code = r.item_code AND i.warehouse = r.warehouse
)
SELECT item_code, warehouse, CAST(sum(remaining) AS DECIMAL(18,6)) AS remaining_qty,
  sum(CAST(remaining AS DOUBLE) * age) / sum(CAST(remaining AS DOUBLE)) AS average_age,
  CAST(max(age) AS INTEGER) AS oldest_age, CAST(min(age) AS INTEGER) AS newest_age
FROM r WHERE remaining > 0 GROUP BY 1, 2
"""

HOT_ITEM_STOCK_TIMELINE = """
SELECT name, warehouse, posting_date,
  CAST(sum(actual_qty) OVER w AS DECIMAL(18,6)) AS run_qty,
  CAST(sum(stock_value_difference) OVER w AS DECIMAL(18,6)) AS run_value
FROM stock_ledger_entry
WHERE item_code = 'ACU-HOT-1' AND NOT is_cancelled
WINDOW w AS (PARTITION BY warehouse ORDER BY posting_date, posting_time, creation, name
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_BALANCES = """
WITH gl AS (
  SELECT DISTINCT ON (name) * FROM gl_entry
  WHERE NOT is_cancelled AND NOT is_closing AND finance_book IS NULL
    AND posting_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
),
acc AS (SELECT name, root_type, parent_node FROM tree_node WHERE tree = 'Account'),
bal AS (
  SELECT gl.account, acc.root_type, CAST(date_trunc('month', gl.posting_date) AS DATE) AS period_start,
    sum(CASE WHEN acc.root_type = 'Income' THEN gl.credit - gl.debit ELSE gl.debit - gl.credit END) AS amount
  FROM gl JOIN acc ON acc.name = gl.account
  WHERE acc.root_type IN ('Income', 'Expense')
  GROUP BY 1, 2, 3
),
months AS (SELECT CAST(range AS DATE) AS period_start FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))
"""

ACCOUNT_PERIOD_BALANCES = _BALANCES + """
SELECT account, root_type, period_start, CAST(amount AS DECIMAL(18,6)) AS amount FROM bal
"""

ACCUMULATE_PERIODS = _BALANCES + """
, grid AS (SELECT a.account, m.period_start FROM (SELECT DISTINCT account FROM bal) a, months m)
SELECT g.account, g.period_start,
  CAST(sum(coalesce(b.amount, 0)) OVER (PARTITION BY g.account ORDER BY g.period_start
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,6)) AS amount
FROM grid g LEFT JOIN bal b ON b.account = g.account AND b.period_start = g.period_start
"""


def _series(income_filter: str, expense_filter: str) -> str:
    return _BALANCES + f"""
, per AS (
  SELECT m.period_start,
    coalesce((SELECT sum(amount) FROM bal b WHERE b.period_start = m.period_start AND {income_filter}), 0) AS inc,
    coalesce((SELECT sum(amount) FROM bal b WHERE b.period_start = m.period_start AND {expense_filter}), 0) AS exp
  FROM months m
)
SELECT 'Income' AS series, period_start, CAST(inc AS DECIMAL(18,6)) AS amount FROM per
UNION ALL SELECT 'Expense', period_start, CAST(exp AS DECIMAL(18,6)) FROM per
UNION ALL SELECT 'Net', period_start, CAST(inc - exp AS DECIMAL(18,6)) FROM per
"""


REVENUE_VS_COGS = _series("b.account = 'Sales - FCL'", "b.account = 'Cost of Goods Sold - FCL'")
REVENUE_VS_EXPENSE_STATEMENT = _series("b.root_type = 'Income'", "b.root_type = 'Expense'")
STATEMENT_SUMMARY = (
    "SELECT series, CAST(sum(amount) AS DECIMAL(18,6)) AS amount FROM ("
    + REVENUE_VS_EXPENSE_STATEMENT
    + ") GROUP BY series"
)

ACCOUNT_ROLLUP = _BALANCES.replace("WITH gl AS", "WITH RECURSIVE gl AS") + """
, closure AS (
  SELECT name AS ancestor, name AS node, 0 AS depth FROM acc WHERE root_type IN ('Income', 'Expense')
  UNION ALL
  SELECT a.parent_node, c.node, c.depth + 1 FROM closure c JOIN acc a ON a.name = c.ancestor
  WHERE a.parent_node IS NOT NULL
),
nodes AS (SELECT name, parent_node FROM acc WHERE root_type IN ('Income', 'Expense')),
depth AS (SELECT node, CAST(max(depth) AS INTEGER) AS indent FROM closure GROUP BY node),
grid AS (
  SELECT n.name AS account, n.parent_node, m.period_start,
    coalesce((SELECT sum(b.amount) FROM closure c JOIN bal b ON b.account = c.node
              WHERE c.ancestor = n.name AND b.period_start = m.period_start), 0) AS amount
  FROM nodes n, months m
)
SELECT g.account, g.parent_node, d.indent, g.period_start, CAST(g.amount AS DECIMAL(18,6)) AS amount
FROM grid g JOIN depth d ON d.node = g.account
WHERE g.account IN (SELECT account FROM grid GROUP BY account HAVING max(abs(amount)) <> 0)
"""
