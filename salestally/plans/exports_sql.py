"""SQL equivalents of the CSV export jobs."""

from salestally.plans.shared_sql import AMOUNT, DECODED_NAME, SALES, strict_sum

SECTOR_SALES_CSV_EXPORT = f"""
WITH {SALES},
totals AS (
    SELECT row_number() OVER (ORDER BY sector NULLS LAST) AS row_no, sector,
           CAST({strict_sum("sales")} AS VARCHAR) AS amount
    FROM daily WHERE basis = 'EMISSAO' AND day BETWEEN '2024-05-01' AND '2024-05-22' GROUP BY sector)
SELECT CAST(0 AS BIGINT) AS row_no, '"";"MES";"SETOR";"TIPO";"VALOR"' AS line
UNION ALL
SELECT row_no, '"' || row_no || '";2024-05-01;' || coalesce('"' || replace(sector, '"', '""') || '"', 'NA')
       || ';"EMISSAO";' || coalesce(replace(rtrim(rtrim(amount, '0'), '.'), '.', ','), 'NA')
FROM totals
"""

REGIONAL_CSV_ROUND_TRIP = f"""
SELECT order_id, issue_date, name, amount
FROM sales_orders
LEFT JOIN (SELECT customer_id, {DECODED_NAME} AS name FROM customers) USING (customer_id)
LEFT JOIN (SELECT order_id, sum({AMOUNT}) AS amount FROM order_lines GROUP BY order_id) USING (order_id)
"""
