"""Reference SQL for the holiday audit with the default holidays."""

from salestally.plans.shared_sql import IS_VALID_ORDER, IS_WORKING_DAY, SALES, month_of

HOLIDAY_AUDIT = f"""
WITH {SALES},
papers AS (
    SELECT 'sector' AS kind, sector AS unit, issue_date AS day
    FROM sales_orders JOIN (SELECT DISTINCT * FROM billing) USING (customer_id, address_id) WHERE {IS_VALID_ORDER}
    UNION ALL SELECT 'branch', CAST(branch_id AS VARCHAR), issue_date FROM invoices WHERE status = 'N'),
counted AS (FROM papers WHERE unit IS NOT NULL UNION ALL SELECT kind, NULL, day FROM papers),
spans AS (
    SELECT DISTINCT kind, unit, {month_of("day")} AS month, min(day) OVER own AS first_day, max(day) OVER own AS end_day
    FROM counted WINDOW own AS (PARTITION BY kind, unit)),
weekdays AS (
    FROM (SELECT *, month + CAST(unnest(range(31)) AS INT) AS day FROM spans)
    WHERE day BETWEEN first_day AND least(end_day, last_day(month)) AND isodow(day) <= 5),
traded AS (
    SELECT w.kind, w.unit, month, w.day, count(c.day) AS documents
    FROM weekdays w LEFT JOIN counted c ON c.kind = w.kind AND c.unit IS NOT DISTINCT FROM w.unit AND c.day = w.day
    GROUP BY ALL),
judged AS (
    SELECT *, NOT ({IS_WORKING_DAY}) AS listed, CASE WHEN usual >= 20 THEN 4 * documents < usual END AS quiet
    FROM (SELECT *, quantile_disc(documents, 0.5) OVER (PARTITION BY kind, unit, month) AS usual FROM traded))
SELECT u.kind, u.unit, u.day, u.documents, u.usual,
       CASE WHEN NOT u.listed THEN 'unlisted_closure' WHEN u.quiet THEN 'closed_as_listed'
            WHEN NOT u.quiet THEN 'traded_on_holiday' ELSE 'too_few_documents' END AS finding
FROM judged u JOIN judged a ON a.kind = u.kind AND a.day = u.day AND a.unit IS NULL
WHERE (u.listed OR u.quiet) AND (u.unit IS NULL OR (u.quiet IS NOT NULL AND u.quiet IS DISTINCT FROM a.quiet))
"""
