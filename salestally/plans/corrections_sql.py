"""SQL equivalents of the data quality reports."""

from salestally.plans.shared_sql import (
    AMOUNT,
    IS_SALE,
    IS_VALID_ORDER,
    LINE_GROUPS_CTE,
    SALES,
    cents,
    month_of,
    rounded_quotient,
)

BLANKED_REVENUE_INVOICES = f"""
WITH {LINE_GROUPS_CTE}
SELECT branch_id, invoice_id, issue_date, count(*) - count(net) AS blank_groups,
       CAST(sum(line_count) FILTER (net IS NULL) AS BIGINT) AS blank_lines,
       {cents("coalesce(sum(net), 0)")} AS known_net
FROM line_groups GROUP BY ALL HAVING blank_groups > 0
"""

BLANKED_SALES_ORDERS = f"""
WITH {SALES}
SELECT DISTINCT day, sector, basis, order_id, customer_id
FROM dated QUALIFY count(amount) OVER (PARTITION BY day, sector, basis) = 0
"""

AMBIGUOUS_ADDRESSES = f"""
WITH {SALES},
listed AS (
    SELECT customer_id, address_id, count(*) AS listings
    FROM addresses WHERE billing_flag = 'S' GROUP BY ALL HAVING listings > 1),
in_zones AS (
    SELECT customer_id, address_id, count(*) AS zone_rows, count(DISTINCT [sector]) AS names FROM billing GROUP BY ALL),
once AS (
    SELECT customer_id, address_id, {month_of("day")} AS month, basis, count(DISTINCT order_id) AS orders,
           sum({AMOUNT}) AS true_sales
    FROM (SELECT *, unnest(['EMISSAO', 'BAIXA']) AS basis, unnest([issue_date, settle_date]) AS day
          FROM order_lines JOIN fiscal_codes USING (fiscal_code) JOIN sales_orders USING (order_id))
    WHERE {IS_SALE} AND {IS_VALID_ORDER} AND {AMOUNT} IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
reported AS (SELECT customer_id, address_id, month, basis, sum(amount) AS reported_sales FROM dated GROUP BY ALL)
SELECT listed.*, coalesce(zone_rows, 0) AS reported_listings, coalesce(names, 0) AS sectors, month, basis,
       coalesce(orders, 0) AS order_count, coalesce(true_sales, 0) AS sales,
       coalesce(reported_sales - true_sales, 0) AS overcounted
FROM listed LEFT JOIN in_zones USING (customer_id, address_id) LEFT JOIN once USING (customer_id, address_id)
LEFT JOIN reported USING (customer_id, address_id, month, basis)
"""

INVOICE_TAX_OUTLIERS = f"""
WITH {LINE_GROUPS_CTE},
charges AS (
    SELECT *, CAST({rounded_quotient("charge", "goods", 4)} AS DECIMAL(19,4)) AS rate
    FROM (SELECT *, unnest(['icms', 'pis', 'cofins']) AS tax, unnest([icms_sum, pis_sum, cofins_sum]) AS charge
          FROM line_groups)
    WHERE charge IS NOT NULL),
usual AS (
    SELECT branch_id, fiscal_code, tax, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS rate
    FROM charges WHERE goods > 0 GROUP BY ALL),
compared AS (SELECT *, {cents("goods * usual.rate")} AS due FROM charges JOIN usual USING (branch_id, fiscal_code, tax))
SELECT branch_id, invoice_id, tax, CAST(sum(line_count) AS BIGINT) AS line_count,
       {cents("sum(charge)")} AS charged, {cents("sum(due)")} AS expected
FROM compared WHERE abs(charge - due) > 0.01 * line_count + 0.002 * abs(goods) GROUP BY branch_id, invoice_id, tax
"""

MISSED_FEED_EVENTS = """
WITH imports AS (
    SELECT replace(order_ref, ',', '') AS order_id, substr(note, 24, 8) AS external_ref, event_date,
           CAST(recorded_at AS DATE) AS entered,
           coalesce(order_ref IN (SELECT order_ref FROM order_routes), false) AS routed
    FROM tracking_events
    WHERE event_code = '1810' AND order_id IN (SELECT replace(order_ref, ',', '') FROM order_routes))
SELECT order_id, external_ref, event_date, min(entered) AS entered_on,
       CASE WHEN event_date IS NULL THEN 'undated' WHEN bool_or(routed) THEN 'entered_late'
            ELSE 'written_otherwise' END AS reason
FROM imports GROUP BY order_id, external_ref, event_date
HAVING count(*) FILTER (routed AND entered <= event_date + 1) = 0
"""
