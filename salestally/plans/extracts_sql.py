"""SQL equivalents of the extracts for the default run date."""

from salestally.plans.shared_sql import (
    AMOUNT,
    IS_SALE,
    IS_VALID_ORDER,
    IS_WORKING_DAY,
    LINE_GROUPS_CTE,
    SALES,
    cents,
    month_of,
)

SECTOR_SALES_EXTRACT = f"""
WITH {SALES}
SELECT day, sector, basis, sales FROM daily WHERE day BETWEEN '2024-05-01' AND '2024-05-22' OR month = '2023-05-01'
"""

SECTOR_ORDER_EXTRACT = f"""
WITH {SALES},
own AS (
    SELECT order_id, count(*) AS line_count, sum({AMOUNT}) AS amount
    FROM order_lines JOIN fiscal_codes USING (fiscal_code) WHERE {IS_SALE} GROUP BY order_id)
SELECT sector, order_id, basis, day, customer_id, address_id, line_count, own.amount,
       count(*) // line_count AS copies, sum(dated.amount) AS sales
FROM dated JOIN own USING (order_id) WHERE day BETWEEN '2024-05-01' AND '2024-05-22' GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

ORDER_DAY_BOOK = f"""
SELECT order_id, fiscal_code, unit_price, quantity, count(*) AS line_count, sum({AMOUNT}) AS amount,
       customer_id, address_id, status, ({IS_VALID_ORDER} AND {IS_SALE}) IS TRUE AS is_sale
FROM order_lines JOIN sales_orders USING (order_id) LEFT JOIN fiscal_codes USING (fiscal_code)
WHERE issue_date = '2024-05-22' GROUP BY ALL
"""

INVOICE_NET_EXTRACT = f"""
WITH {LINE_GROUPS_CTE}
SELECT branch_id, invoice_id, fiscal_code, book_value, icms, pis, cofins, customer_id, issue_date,
       goods, {cents("freight")} AS freight, {cents("gross")} AS gross, {cents("net")} AS net
FROM line_groups WHERE issue_date BETWEEN '2024-05-01' AND '2024-05-22'
"""

WORKING_DAY_CALENDAR = f"""
WITH runs AS (
    SELECT run_date, run_date - 1 AS through_date, {month_of("run_date - 1")} AS month,
           last_day(run_date - 1) AS month_end
    FROM (SELECT CAST(unnest(generate_series(min(issue_date), max(issue_date), INTERVAL 1 DAY)) AS DATE) AS run_date
          FROM sales_orders)),
days AS (SELECT *, CAST(unnest(generate_series(month, month_end, INTERVAL 1 DAY)) AS DATE) AS day FROM runs)
SELECT run_date, through_date, month, month_end, CAST(count(*) AS INT) AS days_in_month,
       CAST(count(*) FILTER ({IS_WORKING_DAY}) AS INT) AS working_days,
       CAST(count(*) FILTER ({IS_WORKING_DAY} AND day <= through_date) AS INT) AS elapsed_days,
       CAST(through_date - INTERVAL 1 YEAR AS DATE) AS prior_year_date
FROM days GROUP BY run_date, through_date, month, month_end
"""
