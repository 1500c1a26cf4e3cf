"""Shared expressions and CTEs for the SQL definitions. Joins are at row level, without pre-aggregation."""


def rounded_quotient(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for a decimal quotient rounded half away from zero, using integers since DuckDB divides in doubles."""
    dividend = f"CAST(CAST({numerator} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    divisor = (
        f"nullif(CAST(CAST({denominator} AS DECIMAL(38,6)) * 1000000 AS HUGEINT), 0)"
    )
    unscaled_value = f"sign({dividend}) * sign({divisor}) * (({2 * 10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(CAST({unscaled_value} AS DECIMAL(28,0)) * {10**-scale:.{scale}f})"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio in the published format: a double rounded to three decimal places."""
    return f"CAST({rounded_quotient(numerator, denominator, 3)} AS DOUBLE)"


def pace_variance(
    actual: str, target: str, elapsed_days: str, working_days: str
) -> str:
    """Return SQL for rounded attainment divided by unrounded expected attainment, minus one."""
    return ratio(
        f"{rounded_quotient(actual, target, 3)} * {working_days} - {elapsed_days}",
        elapsed_days,
    )


def cents(amount: str) -> str:
    """Return SQL that rounds an amount to cents."""
    return f"CAST(round({amount}, 2) AS DECIMAL(18,2))"


def strict_sum(amount: str) -> str:
    """Return SQL for a sum that is null if any input is null."""
    return f"CASE WHEN count({amount}) = count(*) THEN sum({amount}) END"


def month_of(day: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"CAST(date_trunc('month', {day}) AS DATE)"


AMOUNT = "CAST(unit_price AS DECIMAL(28,4)) * quantity"
IS_SALE = "nature IN ('V', 'R', 'SR')"
IS_VALID_ORDER = "status <> 'C' AND fin_flag IN ('S', 'L', 'N')"
# These join conditions expect the current table to be aliased as t and the other table as o.
ADDRESS_JOIN_CONDITION = "o.customer_id = t.customer_id AND o.address_id = t.address_id"
INVOICE_JOIN_CONDITION = "o.branch_id = t.branch_id AND o.invoice_id = t.invoice_id"

_BILLING = """
billing AS (
    SELECT customer_id, address_id, sector FROM addresses JOIN zones USING (zone_id)
    WHERE billing_flag = 'S' AND zone_id BETWEEN 20 AND 28)"""


def _build_sales_ctes(addresses_query: str) -> str:
    return f"""{_BILLING},
places AS ({addresses_query}),
sold AS (
    SELECT order_id, customer_id, address_id, sector, nature, issue_date, settle_date, recorded_at, {AMOUNT} AS amount
    FROM order_lines JOIN fiscal_codes USING (fiscal_code) JOIN sales_orders USING (order_id)
    JOIN places USING (customer_id, address_id)
    WHERE {IS_SALE} AND {IS_VALID_ORDER}),
dated AS (
    SELECT *, {month_of("day")} AS month
    FROM (SELECT *, 'EMISSAO' AS basis, issue_date AS day FROM sold
          UNION ALL SELECT *, 'BAIXA', settle_date FROM sold)
    WHERE day IS NOT NULL),
daily AS (SELECT day, month, sector, basis, sum(amount) AS sales FROM dated GROUP BY ALL),
issued AS (SELECT * FROM dated WHERE basis = 'EMISSAO' AND amount IS NOT NULL)"""


# CTEs: sold (sale lines with their sector), dated (one row per sale line and date basis),
# daily (daily totals per sector and basis) and issued (priced lines by issue date).
SALES = _build_sales_ctes("SELECT * FROM billing")
YTD_SALES = _build_sales_ctes(
    "SELECT DISTINCT billing.* FROM billing JOIN customers USING (customer_id) WHERE customer_flag = 'S'"
)

SECTOR_TARGETS_CTE = f"""
targets AS (
    SELECT target_date AS month, sector, count(*) AS target_rows, {cents(strict_sum("target"))} AS target
    FROM sector_targets WHERE day(target_date) = 1 GROUP BY ALL)"""

BRANCH_TARGETS_CTE = f"""
branch_plan AS (
    SELECT target_date AS month, branch_id, {cents(strict_sum("target"))} AS target
    FROM branch_targets WHERE day(target_date) = 1 GROUP BY ALL)"""

LINE_GROUPS_CTE = f"""
line_groups AS (
    SELECT *, goods + freight AS gross, goods + freight - icms_sum - pis_sum - cofins_sum AS net
    FROM (
        SELECT branch_id, invoice_id, fiscal_code, book_value, icms, pis, cofins, customer_id, issue_date,
               count(*) AS line_count, {cents(f"sum({AMOUNT})")} AS goods, sum(freight) AS freight,
               sum(icms) AS icms_sum, sum(pis) AS pis_sum, sum(cofins) AS cofins_sum
        FROM invoice_lines JOIN invoices USING (branch_id, invoice_id) JOIN fiscal_codes USING (fiscal_code)
        WHERE status = 'N' AND branch_id <> 1 AND {IS_SALE}
          AND (line_flag = 'N' OR (line_flag = 'S' AND fin_flag IS NOT NULL))
        GROUP BY ALL))"""

IS_WORKING_DAY = """isodow(day) <= 5 AND CAST(day AS VARCHAR) NOT IN (
    '2024-01-01', '2024-02-13', '2024-03-29', '2024-04-21', '2024-05-01', '2024-05-30', '2024-11-15', '2024-12-25')"""

CALENDAR_CTE = f"""
calendar AS (
    SELECT *, count(*) FILTER (is_working) OVER (PARTITION BY month ORDER BY day) AS elapsed,
           count(*) FILTER (is_working) OVER (PARTITION BY month) AS working
    FROM (SELECT DATE '2024-01-01' + CAST(n AS INT) AS day, {month_of("day")} AS month, {IS_WORKING_DAY} AS is_working
          FROM range(366) AS days(n)))"""

FEED_EVENTS_CTE = """
feed_events AS (
    SELECT replace(order_ref, ',', '') AS order_id, substr(note, 24, 8) AS external_ref, 'N' AS status,
           strftime(event_date, '%Y.%m.%-d') AS event_day, event_date, recorded_at
    FROM tracking_events
    WHERE event_code = '1810' AND event_date IS NOT NULL AND order_ref IN (SELECT order_ref FROM order_routes))"""

STAGE_EVENTS_CTE = """
stages AS (
    SELECT *, lead(event_code) OVER in_order AS next_code, lead(event_date) OVER in_order - event_date AS days
    FROM (SELECT DISTINCT replace(order_ref, ',', '') AS order_id, event_date, recorded_at, event_code
          FROM tracking_events WHERE order_ref IS NOT NULL AND event_code IS NOT NULL AND event_date IS NOT NULL)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY event_date, recorded_at, event_code))"""

# Decode the Latin-1 name by mapping each byte to the character with the same code point.
DECODED_NAME = """
CASE WHEN octet_length(name_latin1) = 0 THEN '' ELSE array_to_string(
    [chr(CAST('0x' || byte AS INT)) FOR byte IN regexp_extract_all(hex(name_latin1), '..')], '') END"""
