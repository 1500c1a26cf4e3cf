-- The sector of each billing address of a flagged customer.
-- Databases ignore trailing spaces when they compare text; appending a mark makes it compare exactly.
SELECT customer_id, address_id, MIN(sector) AS sector
FROM (
    SELECT addresses.customer_id, addresses.address_id, zones.sector, zones.sector || '.' AS exact_sector
    FROM addresses
    JOIN zones ON zones.zone_id = addresses.zone_id
    JOIN customers ON customers.customer_id = addresses.customer_id
    WHERE addresses.billing_flag || '.' = 'S.'
      AND customers.customer_flag || '.' = 'S.'
      AND zones.zone_id BETWEEN 20 AND 28
) billing
GROUP BY customer_id, address_id, exact_sector
