"""SQL equivalents of the reconciliation jobs for the default dates."""

from salestally.plans.shared_sql import (
    AMOUNT,
    IS_SALE,
    IS_VALID_ORDER,
    LINE_GROUPS_CTE,
    SALES,
    YTD_SALES,
    cents,
    month_of,
    ratio,
)

_IN_PERIOD = "amount IS NOT NULL AND day BETWEEN '2023-01-01' AND '2023-10-31'"

YTD_MONTHLY_RECONCILIATION = f"""
WITH monthly AS (
    WITH {SALES}
    SELECT sector, basis, sum(amount) AS monthly_rule,
           coalesce(sum(amount) FILTER (customer_flag IS DISTINCT FROM 'S'), 0) AS unflagged
    FROM dated LEFT JOIN customers USING (customer_id) WHERE {_IN_PERIOD} GROUP BY ALL),
yearly AS (WITH {YTD_SALES} SELECT sector, basis, sum(amount) AS sales FROM dated WHERE {_IN_PERIOD} GROUP BY ALL)
SELECT m.*, monthly_rule - unflagged - coalesce(sales, 0) AS repeated_address, coalesce(sales, 0) AS ytd_rule
FROM monthly m LEFT JOIN yearly y ON m.basis = y.basis AND m.sector IS NOT DISTINCT FROM y.sector
"""

LATE_ENTRY_RESTATEMENT = f"""
WITH {SALES}
SELECT month, sector, coalesce(sum(amount) FILTER (NOT late), 0) AS sales_at_close, sum(amount) AS final_sales,
       count(DISTINCT order_id) FILTER (late) AS late_orders,
       CAST(max(CAST(recorded_at AS DATE) - day) FILTER (late) AS INT) AS max_delay_days
FROM (SELECT *, recorded_at >= month + INTERVAL 1 MONTH AS late FROM issued) GROUP BY month, sector
"""

ORDERED_VS_INVOICED = f"""
WITH settled AS (
    SELECT {month_of("settle_date")} AS month, customer_id, sum({AMOUNT}) AS order_sum
    FROM order_lines JOIN fiscal_codes USING (fiscal_code) JOIN sales_orders USING (order_id)
    WHERE {IS_SALE} AND {IS_VALID_ORDER} GROUP BY ALL),
billed AS (
    SELECT {month_of("issue_date")} AS month, customer_id, sum({AMOUNT}) AS invoice_sum
    FROM invoice_lines JOIN fiscal_codes USING (fiscal_code) JOIN invoices USING (branch_id, invoice_id)
    WHERE {IS_SALE} AND status = 'N' GROUP BY ALL)
SELECT month, customer_id, {cents("coalesce(order_sum, 0)")} AS ordered,
       {cents("coalesce(invoice_sum, 0)")} AS invoiced, {cents("ordered - invoiced")} AS difference
FROM settled FULL JOIN billed USING (month, customer_id)
WHERE month IS NOT NULL AND customer_id IS NOT NULL AND abs(difference) > 1
"""

BRANCH_TAX_BRIDGE = f"""
WITH {LINE_GROUPS_CTE},
months AS (
    SELECT {month_of("issue_date")} AS month, branch_id, {cents("sum(goods)")} AS goods,
           {cents("sum(freight)")} AS freight, {cents("sum(icms_sum)")} AS icms, {cents("sum(pis_sum)")} AS pis,
           {cents("sum(cofins_sum)")} AS cofins, {cents("sum(net)")} AS net
    FROM line_groups WHERE net IS NOT NULL AND issue_date IS NOT NULL GROUP BY 1, 2)
SELECT *, {ratio("icms + pis + cofins", "goods + freight")} AS tax_share FROM months
"""
