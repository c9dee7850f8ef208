"""Reference SQL (DuckDB dialect) for the installation, warranty,
service, campaign, costing-lookup and shared-document jobs.

Row-by-row restatements of what the jobs return, used by the tests as an
independent check. Settings and dates are those of :mod:`unitledger.jobs.export`.
"""

# Serial lists in text: split on newline and comma, trim blanks and carriage
# returns, drop empty pieces (DuckDB spelling of the library's rule).
_TOKENS = "list_filter(list_transform(string_split_regex(coalesce({t}, ''), '[\\n,]'), lambda x: trim(x, ' \t\r')), lambda x: x <> '')"


def _tokens(text: str) -> str:
    return _TOKENS.format(t=text)


INSTALLATION_VIOLATIONS = f"""
WITH live AS (SELECT * FROM installation_note WHERE docstatus IN (0, 1)),
lines AS (
  SELECT n.name, n.heater_serial_no_cf, u.i.idx, u.i.item_code, u.i.serial_no,
         len({_tokens("u.i.serial_no")}) AS n_serials
  FROM live n, unnest(n.items) AS u(i)
),
first_serial AS (
  SELECT name, min(idx) AS first_idx FROM lines
  WHERE coalesce(heater_serial_no_cf <> '', false) AND n_serials > 0 GROUP BY name
)
SELECT 'Installation Note' AS doctype, name, 0 AS idx, 'no_supervisor' AS rule, '' AS detail
FROM live WHERE NOT coalesce(supervisor_name_cf <> '', false)
UNION ALL
SELECT 'Installation Note', name, 0, 'missing_at_submit',
  CASE WHEN NOT coalesce(heater_serial_no_cf <> '', false) THEN 'heater_serial_no_cf'
       WHEN NOT coalesce(truck_number_cf <> '', false) THEN 'truck_number_cf'
       ELSE 'truck_vin_cf' END
FROM live WHERE docstatus = 1 AND NOT (coalesce(heater_serial_no_cf <> '', false)
  AND coalesce(truck_number_cf <> '', false) AND coalesce(truck_vin_cf <> '', false))
UNION ALL
SELECT 'Installation Note', l.name, l.idx, 'unknown_serial', l.serial_no
FROM lines l WHERE coalesce(l.serial_no <> '', false) AND l.serial_no NOT IN (SELECT name FROM serial_no)
UNION ALL
SELECT 'Installation Note', l.name, l.idx, 'other_item', l.serial_no
FROM lines l JOIN serial_no s ON s.name = l.serial_no WHERE s.item_code IS DISTINCT FROM l.item_code
UNION ALL
SELECT 'Installation Note', name, idx, 'several_serials', coalesce(serial_no, '')
FROM lines WHERE coalesce(heater_serial_no_cf <> '', false) AND n_serials > 1
UNION ALL
SELECT 'Installation Note', l.name, l.idx, 'line_after_serial', coalesce(l.serial_no, '')
FROM lines l JOIN first_serial f ON f.name = l.name WHERE l.idx > f.first_idx
"""

EXPAND_CHECKLISTS = """
SELECT n.name AS note, u.c.idx, u.c.checklist, u.c.activity, u.c.description, u.c.is_checked
FROM installation_note n, unnest(n.checklist) AS u(c)
"""

CHECKLIST_GAPS = """
SELECT n.name AS note, count(*) AS unchecked, CAST(min(u.c.idx) AS INTEGER) AS first_idx
FROM installation_note n, unnest(n.checklist) AS u(c)
WHERE u.c.is_checked = false GROUP BY n.name
"""

_DELIVERY_SERIALS = f"""
WITH ds AS (
  SELECT d.name AS delivery_note, d.customer, d.docstatus, d.installation_remarks_cf, u.i.idx,
         g.pos, g.serial
  FROM delivery_note d, unnest(d.items) AS u(i),
       (SELECT unnest({_tokens("u.i.serial_no")}) AS serial, generate_subscripts({_tokens("u.i.serial_no")}, 1) AS pos) g
  WHERE d.customer NOT IN ('CUST-EXEMPT-1', 'CUST-EXEMPT-2')
)
"""

DELIVERY_INSTALLATION_REMARKS = _DELIVERY_SERIALS + """
, firsts AS (
  SELECT ds.delivery_note, arg_min(s.installation__note_cf, (ds.idx, ds.pos)) AS note
  FROM ds JOIN serial_no s ON s.name = ds.serial
  WHERE ds.docstatus = 1 AND ds.installation_remarks_cf IS NULL AND coalesce(s.installation__note_cf <> '', false)
  GROUP BY ds.delivery_note
)
SELECT f.delivery_note,
  'Installed at ' || coalesce(p.party_name, '') || ', ' || coalesce(p.city, '') || ' ' || coalesce(p.state, '') AS remark
FROM firsts f LEFT JOIN installation_note n ON n.name = f.note
LEFT JOIN party p ON p.name = n.installed_by_supplier_cf
"""

DELIVERY_INSTALLATION_AUDIT = _DELIVERY_SERIALS + """
SELECT DISTINCT 'Delivery Note' AS doctype, ds.delivery_note AS name, ds.idx,
  CASE WHEN NOT coalesce(s.installation__note_cf <> '', false) THEN 'not_installed' ELSE 'other_customer' END AS rule,
  ds.serial AS detail
FROM ds LEFT JOIN serial_no s ON s.name = ds.serial
LEFT JOIN installation_note n ON n.name = s.installation__note_cf
WHERE ds.docstatus = 1
  AND (NOT coalesce(s.installation__note_cf <> '', false) OR n.customer IS DISTINCT FROM ds.customer)
"""

WARRANTY_STATUS = """
SELECT name AS serial_no,
  CASE WHEN parts_warranty_expiry_date_cf IS NULL THEN NULL
       WHEN parts_warranty_expiry_date_cf >= DATE '2024-06-30' THEN 'Under Warranty' ELSE 'Warranty Expired' END
    AS parts_warranty_status,
  CASE WHEN labor_warranty_expiry_date_cf IS NULL THEN NULL
       WHEN labor_warranty_expiry_date_cf >= DATE '2024-06-30' THEN 'Under Warranty' ELSE 'Warranty Expired' END
    AS labor_warranty_status
FROM serial_no
"""

SERIALS_IN_WARRANTY = """
SELECT name AS serial_no, item_code FROM serial_no
WHERE status IN ('Delivered', 'Inactive') AND installation__note_cf IS NOT NULL
  AND (parts_warranty_expiry_date_cf >= DATE '2024-06-30' OR labor_warranty_expiry_date_cf >= DATE '2024-06-30')
"""

SERIALS_OUT_OF_WARRANTY = """
SELECT name AS serial_no, item_code FROM serial_no
WHERE installation__note_cf IS NOT NULL
  AND parts_warranty_expiry_date_cf < DATE '2024-06-30' AND labor_warranty_expiry_date_cf < DATE '2024-06-30'
"""

ENRICH_SERVICE = """
SELECT d.name, s.item_name, s.end_customer_cf AS end_customer,
  s.parts_warranty_expiry_date_cf AS parts_warranty_expiry_date,
  s.labor_warranty_expiry_date_cf AS labor_warranty_expiry_date,
  CASE WHEN s.parts_warranty_expiry_date_cf IS NULL THEN NULL
       WHEN s.parts_warranty_expiry_date_cf >= DATE '2024-06-30' THEN 'Under Warranty' ELSE 'Warranty Expired' END
    AS parts_warranty_status,
  CASE WHEN s.labor_warranty_expiry_date_cf IS NULL THEN NULL
       WHEN s.labor_warranty_expiry_date_cf >= DATE '2024-06-30' THEN 'Under Warranty' ELSE 'Warranty Expired' END
    AS labor_warranty_status,
  CASE WHEN coalesce(n.truck_vin_cf <> '', false) THEN n.truck_vin_cf ELSE d.truck_vin END AS truck_vin,
  CASE WHEN coalesce(n.truck_number_cf <> '', false) THEN n.truck_number_cf ELSE d.truck_number END AS truck_number,
  CASE WHEN coalesce(n.customer <> '', false) THEN n.customer ELSE d.customer END AS customer
FROM service_doc d LEFT JOIN serial_no s ON s.name = d.serial_no
LEFT JOIN installation_note n ON n.name = s.installation__note_cf
WHERE d.doctype IN ('DC Service Record', 'DC Service Out Of Warranty')
"""

STANDARD_JOB_HOURS = """
WITH RECURSIVE below(name) AS (
  SELECT name FROM tree_node WHERE tree = 'Item Group' AND parent_node = 'Job Codes'
  UNION ALL
  SELECT t.name FROM tree_node t JOIN below b ON t.parent_node = b.name WHERE t.tree = 'Item Group'
)
SELECT d.name, u.j.idx, u.j.job_code,
  CAST(CASE WHEN i.srt_hours_cf IS NOT NULL AND i.srt_hours_cf <> 0 THEN i.srt_hours_cf ELSE u.j.hours END
       AS DECIMAL(18,6)) AS hours,
  coalesce(i.item_group IN (SELECT name FROM below), false) AS is_job_code
FROM service_doc d, unnest(d.job_lines) AS u(j)
LEFT JOIN item i ON i.item_code = u.j.job_code
"""

LABOUR_TOTALS = """
SELECT d.name,
  CAST(coalesce((SELECT sum(coalesce(u.j.hours, 0)) FROM unnest(d.job_lines) AS u(j)), 0) AS DECIMAL(18,6)) AS total_hours,
  CAST(CASE WHEN coalesce(d.service_by_supplier <> '', false)
            THEN coalesce((SELECT sum(coalesce(u.j.hours, 0)) FROM unnest(d.job_lines) AS u(j)
                           WHERE coalesce(u.j.job_code <> '', false)), 0) * coalesce(p.per_hour_rate_cf, 0)
            ELSE 0 END AS DECIMAL(18,6)) AS total_cost
FROM service_doc d LEFT JOIN party p ON p.name = d.service_by_supplier AND p.party_type = 'Supplier'
WHERE d.doctype IN ('DC Service Record', 'DC Campaign Completion Form')
"""

_PRICES = """
prices AS (
  SELECT i.item_code, u.p.price_list, arg_max(u.p.price_list_rate, (u.p.modified, u.p.price_list_rate)) AS rate
  FROM item i, unnest(i.prices) AS u(p) GROUP BY 1, 2
)
"""

SERVICE_VIOLATIONS = "WITH " + _PRICES + """
SELECT d.doctype, d.name, 0 AS idx, 'no_rate' AS rule, '' AS detail
FROM service_doc d LEFT JOIN party p ON p.name = d.service_by_supplier AND p.party_type = 'Supplier'
WHERE (d.doctype = 'DC Service Record'
       OR (d.doctype = 'DC Campaign Completion Form' AND coalesce(d.service_by_supplier <> '', false)))
  AND coalesce(p.per_hour_rate_cf, 0) = 0
UNION ALL
SELECT 'DC Service Record', d.name, u.l.idx, 'no_buy_back', ''
FROM service_doc d, unnest(d.part_lines) AS u(l)
WHERE d.doctype = 'DC Service Record'
  AND NOT EXISTS (SELECT 1 FROM prices WHERE prices.item_code = u.l.item AND prices.price_list = 'Parts Buy Back')
UNION ALL
SELECT doctype, name, 0, 'no_completion', '' FROM service_doc
WHERE docstatus = 1 AND doctype IN ('DC Service Record', 'DC Service Out Of Warranty', 'DC Campaign Completion Form')
  AND completion_date_time IS NULL
UNION ALL
SELECT doctype, name, 0, 'no_end_customer', '' FROM service_doc
WHERE docstatus = 1 AND doctype = 'DC Service Out Of Warranty' AND NOT coalesce(end_customer <> '', false)
"""

PAID_SERVICE_TOTALS = "WITH " + _PRICES + """
, jobs AS (
  SELECT d.name, u.j.job_code, u.j.hours,
    coalesce((SELECT rate FROM prices WHERE prices.item_code = u.j.job_code AND prices.price_list = c.default_price_list),
             (SELECT rate FROM prices WHERE prices.item_code = u.j.job_code AND prices.price_list = 'Standard Selling'),
             0) AS rate
  FROM service_doc d, unnest(d.job_lines) AS u(j)
  LEFT JOIN party c ON c.name = d.end_customer AND c.party_type = 'Customer'
  WHERE d.doctype = 'DC Service Out Of Warranty'
)
SELECT d.name,
  CAST(coalesce((SELECT sum(coalesce(u.j.hours, 0)) FROM unnest(d.job_lines) AS u(j)), 0) AS DECIMAL(18,6)) AS total_hours,
  CAST(coalesce((SELECT sum(hours * rate) FROM jobs WHERE jobs.name = d.name AND coalesce(jobs.job_code <> '', false)), 0)
       AS DECIMAL(18,6)) AS total_cost
FROM service_doc d WHERE d.doctype = 'DC Service Out Of Warranty'
"""

ROUTE_INCOME_ACCOUNT = """
SELECT l.name AS line,
  CASE WHEN coalesce(s.dc_service_out_of_warranty_cf <> '', false) THEN 'After Sales Income - FCL'
       ELSE l.income_account END AS income_account
FROM sales_invoice_item l LEFT JOIN sales_invoice s ON s.name = l.parent
"""

CLAIM_SUPPLIER_MISMATCHES = """
SELECT 'Purchase Invoice' AS doctype, p.name, 0 AS idx,
  CASE WHEN d.name IS NULL THEN 'missing_record' ELSE 'supplier_mismatch' END AS rule,
  p.dc_service_record_cf AS detail
FROM purchase_invoice p LEFT JOIN service_doc d ON d.name = p.dc_service_record_cf
WHERE coalesce(p.dc_service_record_cf <> '', false)
  AND (d.name IS NULL OR p.supplier IS DISTINCT FROM d.service_by_supplier)
"""

CAMPAIGN_VIOLATIONS = """
WITH m AS (
  SELECT d.name, d.status AS campaign_status, u.m.idx, u.m.serial_no, u.m.status,
    row_number() OVER (PARTITION BY d.name, u.m.serial_no ORDER BY u.m.idx) AS n
  FROM service_doc d, unnest(d.members) AS u(m) WHERE d.doctype = 'DC Campaign'
)
SELECT 'DC Campaign' AS doctype, name, idx, 'repeated_serial' AS rule, coalesce(serial_no, '') AS detail FROM m WHERE n > 1
UNION ALL
SELECT 'DC Campaign', name, idx, 'unfinished', coalesce(serial_no, '') FROM m
WHERE campaign_status = 'Complete' AND status IS DISTINCT FROM 'Finished'
"""

CAMPAIGN_HOURS = """
SELECT d.name,
  CAST(coalesce((SELECT sum(coalesce(u.j.hours, 0)) FROM unnest(d.job_lines) AS u(j)), 0) AS DECIMAL(18,6)) AS total_hours
FROM service_doc d WHERE d.doctype = 'DC Campaign'
"""

FORM_STATUS = """
SELECT name,
  CASE WHEN docstatus = 0 THEN 'Open'
       WHEN coalesce(purchase_invoice <> '', false) OR coalesce(material_issue <> '', false) THEN 'Finished'
       ELSE 'In Progress' END AS status
FROM service_doc WHERE doctype = 'DC Campaign Completion Form' AND docstatus IN (0, 1)
"""

CAMPAIGN_PROGRESS = """
WITH f AS (
  SELECT d.dc_campaign AS campaign, d.docstatus,
    CASE WHEN d.docstatus = 0 THEN 'Open'
         WHEN coalesce(d.purchase_invoice <> '', false) OR coalesce(d.material_issue <> '', false) THEN 'Finished'
         ELSE 'In Progress' END AS status,
    (coalesce(d.purchase_invoice <> '', false) OR coalesce(d.material_issue <> '', false))
      AND (NOT coalesce(d.purchase_invoice <> '', false) OR coalesce(p.docstatus = 1, false))
      AND (NOT coalesce(d.material_issue <> '', false) OR coalesce(e.docstatus = 1, false)) AS settled
  FROM service_doc d LEFT JOIN purchase_invoice p ON p.name = d.purchase_invoice
  LEFT JOIN stock_entry e ON e.name = d.material_issue
  WHERE d.doctype = 'DC Campaign Completion Form'
), g AS (
  SELECT campaign,
    count(*) FILTER (WHERE docstatus = 0) AS forms_open,
    count(*) FILTER (WHERE docstatus = 1 AND status = 'In Progress') AS forms_in_progress,
    count(*) FILTER (WHERE docstatus = 1 AND status = 'Finished') AS forms_finished,
    count(*) FILTER (WHERE docstatus = 2) AS forms_cancelled,
    count(*) FILTER (WHERE docstatus IN (0, 1) AND settled) AS forms_settled
  FROM f GROUP BY campaign
)
SELECT c.name AS campaign, c.status AS campaign_status,
  coalesce(len(c.members), 0) AS members,
  coalesce(len(list_filter(c.members, lambda m: coalesce(m.dc_campaign_completion_form <> '', false))), 0)
    AS members_with_form,
  coalesce(g.forms_open, 0) AS forms_open, coalesce(g.forms_in_progress, 0) AS forms_in_progress,
  coalesce(g.forms_finished, 0) AS forms_finished, coalesce(g.forms_cancelled, 0) AS forms_cancelled,
  coalesce(g.forms_settled, 0) AS forms_settled,
  CAST(CASE WHEN coalesce(len(c.members), 0) = 0 THEN 0
       ELSE round(coalesce(g.forms_finished, 0) * 100.0 / len(c.members), 2) END AS DECIMAL(18,6))
    AS finished_percent
FROM service_doc c LEFT JOIN g ON g.campaign = c.name
WHERE c.doctype = 'DC Campaign'
"""

FETCH_LINKED_FIELDS = """
SELECT n.name,
  CASE WHEN coalesce(n.end_customer_name_cf <> '', false) THEN n.end_customer_name_cf ELSE p.party_name END
    AS end_customer_name
FROM installation_note n LEFT JOIN party p ON p.name = n.end_customer_cf
"""

TREE_DESCENDANTS = """
WITH RECURSIVE closure(ancestor, node, depth) AS (
  SELECT name, name, 0 FROM tree_node
  UNION ALL
  SELECT t.parent_node, c.node, c.depth + 1 FROM closure c JOIN tree_node t ON t.name = c.ancestor
  WHERE t.parent_node IS NOT NULL
)
SELECT ancestor, node, CAST(depth AS INTEGER) AS depth FROM closure
"""

EXPLODE_SERIALS = f"""
SELECT l.name AS line, l.idx, CAST(g.pos AS INTEGER) AS pos, g.serial AS serial_no
FROM sales_invoice_item l,
  (SELECT unnest({_tokens("l.serial_no")}) AS serial, generate_subscripts({_tokens("l.serial_no")}, 1) AS pos) g
"""

CONSTRAINT_VIOLATIONS = """
WITH live AS (SELECT * FROM installation_note WHERE docstatus < 2 AND coalesce(truck_vin_cf <> '', false)),
dup AS (SELECT truck_vin_cf FROM live GROUP BY 1 HAVING count(*) > 1)
SELECT 'Installation Note' AS doctype, name, 0 AS idx, 'duplicate_vin' AS rule, truck_vin_cf AS detail
FROM live WHERE truck_vin_cf IN (SELECT truck_vin_cf FROM dup)
UNION ALL
SELECT 'Installation Note', n.name, u.i.idx, 'unknown_item', u.i.item_code
FROM installation_note n, unnest(n.items) AS u(i)
WHERE coalesce(u.i.item_code <> '', false) AND u.i.item_code NOT IN (SELECT item_code FROM item)
"""

LINKED_DOCUMENT_COUNTS = """
SELECT serial_no, doctype, count(*) AS n FROM service_doc
WHERE coalesce(serial_no <> '', false) GROUP BY 1, 2
"""

PARTY_LINKS = """
SELECT n.name, p.city, p.state FROM installation_note n JOIN party p ON p.name = n.installed_by_supplier_cf
"""

INVOICE_LINES = """
WITH RECURSIVE groups(name) AS (
  SELECT 'Equipment'
  UNION ALL
  SELECT t.name FROM tree_node t JOIN groups g ON t.parent_node = g.name WHERE t.tree = 'Item Group'
)
SELECT li.name AS line, li.parent AS invoice, li.idx, li.item_code, li.item_group, li.warehouse,
  li.stock_qty AS qty, li.base_net_amount AS base_amount, si.posting_date, si.customer, si.end_customer_cf,
  si.update_stock, si.is_return
FROM sales_invoice_item li JOIN sales_invoice si ON si.name = li.parent
JOIN item i ON i.item_code = li.item_code
WHERE si.docstatus = 1 AND si.is_opening = 'No' AND si.company = 'Frostline Climate Ltd'
  AND NOT (coalesce(si.is_return, false) AND si.return_against IS NOT NULL)
  AND si.posting_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
  AND li.item_group IN (SELECT name FROM groups)
"""

LEDGER_UNIT_COST = """
WITH s AS (
  SELECT *, lag(stock_value) OVER (PARTITION BY item_code, warehouse
                                   ORDER BY posting_date, posting_time, creation, name) AS prev
  FROM stock_ledger_entry WHERE company = 'Frostline Climate Ltd' AND NOT is_cancelled
),
newest AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY voucher_type, voucher_no, voucher_detail_no, item_code, warehouse
                                   ORDER BY posting_date DESC, posting_time DESC, creation DESC, name DESC) AS rn
    FROM s) WHERE rn = 1
)
SELECT voucher_type, voucher_no, voucher_detail_no, item_code, warehouse,
  CAST(CASE WHEN prev IS NOT NULL AND prev <> 0 AND actual_qty <> 0
            THEN abs(CAST(prev AS DOUBLE) - CAST(stock_value AS DOUBLE)) / abs(CAST(actual_qty AS DOUBLE)) END
       AS DECIMAL(18,6)) AS unit_cost
FROM newest
"""

LAST_PURCHASE_RATE = """
SELECT u.i.item_code,
  CAST(arg_max(CAST(u.i.base_rate AS DOUBLE) / nullif(CAST(u.i.conversion_factor AS DOUBLE), 0),
               (p.posting_date, p.name, u.i.idx)) AS DECIMAL(18,6)) AS rate
FROM purchase_invoice p, unnest(p.items) AS u(i)
WHERE p.docstatus = 1 AND p.posting_date <= DATE '2024-12-31'
GROUP BY 1
"""

VALUATION_RATE_ASOF = """
SELECT l.name AS line,
  CAST(coalesce((SELECT s.valuation_rate FROM stock_ledger_entry s
                 WHERE NOT s.is_cancelled AND s.item_code = l.item_code AND s.warehouse = l.warehouse
                   AND (s.posting_date < si.posting_date
                        OR (s.posting_date = si.posting_date AND s.posting_time <= si.posting_time))
                 ORDER BY s.posting_date DESC, s.posting_time DESC, s.creation DESC, s.name DESC LIMIT 1), 0)
       AS DECIMAL(18,6)) AS valuation_rate
FROM sales_invoice_item l JOIN sales_invoice si ON si.name = l.parent
WHERE l.warehouse IS NOT NULL
"""

ORDER_DELIVERY_COST = """
SELECT u.i.against_sales_order AS sales_order, u.i.so_detail, u.i.item_code,
  CAST(sum(u.i.incoming_rate * u.i.stock_qty) AS DECIMAL(18,6)) AS cost
FROM delivery_note d, unnest(d.items) AS u(i)
WHERE d.docstatus = 1 AND coalesce(u.i.so_detail <> '', false)
GROUP BY 1, 2, 3
"""

INVOICE_DELIVERY_LINK = """
SELECT u.i.against_sales_invoice AS invoice, u.i.item_code,
  arg_max(u.i.name, (d.creation, d.name, u.i.idx)) AS dn_detail,
  arg_max(u.i.warehouse, (d.creation, d.name, u.i.idx)) AS warehouse
FROM delivery_note d, unnest(d.items) AS u(i)
WHERE d.docstatus = 1 AND coalesce(u.i.against_sales_invoice <> '', false)
GROUP BY 1, 2
"""

STREAM_GROSS_PROFIT_BY_MONTH = """
SELECT CAST(date_trunc('month', s.posting_date) AS DATE) AS month, CAST(sum(l.base_net_amount) AS DECIMAL(18,6)) AS base_amount
FROM sales_invoice_item l JOIN sales_invoice s ON s.name = l.parent
WHERE s.docstatus = 1 AND s.is_opening = 'No'
GROUP BY 1
"""

INSTALLATION_LEAD_TIME = f"""
WITH inst AS (
  SELECT n.installed_by_supplier_cf AS supplier, n.inst_date AS d, unnest({_tokens("u.i.serial_no")}) AS serial
  FROM installation_note n, unnest(n.items) AS u(i)
  WHERE n.docstatus = 1
), dlv AS (
  SELECT dn.name AS delivery_note, dn.posting_date AS d, unnest({_tokens("u.i.serial_no")}) AS serial
  FROM delivery_note dn, unnest(dn.items) AS u(i)
  WHERE dn.docstatus = 1 AND NOT coalesce(dn.is_return, false)
), matched AS (
  SELECT i.supplier, i.d,
    (SELECT max(v.d) FROM dlv v WHERE v.serial = i.serial AND v.d <= i.d) AS delivered_on
  FROM inst i
)
SELECT supplier, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS installed,
  count(delivered_on) AS with_delivery,
  CAST(round(avg(d - delivered_on), 2) AS DECIMAL(18,6)) AS avg_days,
  max(d - delivered_on) AS max_days
FROM matched GROUP BY ALL
"""
