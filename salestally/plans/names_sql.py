"""SQL equivalents of the customer name jobs."""

from salestally.plans.shared_sql import DECODED_NAME

DECODE_CUSTOMER_NAMES = f"""
SELECT customer_id, name, CAST(length(name) AS INT) AS char_count, CAST(strlen(name) AS INT) AS utf8_bytes
FROM (SELECT customer_id, {DECODED_NAME} AS name FROM customers)
"""

# Normalizes Latin-1 letters to match the Unicode root collation, which also ignores most control characters.
COLLATED_NAME_GROUPS = rf"""
SELECT min(customer_id) AS first_customer_id, arg_min(name, customer_id) AS name,
       count(*) AS customer_count, count(DISTINCT name) AS spellings
FROM (SELECT customer_id, {DECODED_NAME} AS name FROM customers)
WHERE rtrim(name, ' ') <> ''
GROUP BY regexp_replace(
    replace(replace(translate(strip_accents(lower(rtrim(name, ' '))), 'ªºøð¹²³', 'aood123'), 'ß', 'ss'), 'æ', 'ae'),
    '[\x00-\x08\x0e-\x1f\x7f-\x84\x86-\x9f\xad]', '', 'g')
HAVING count(*) > 1
"""
