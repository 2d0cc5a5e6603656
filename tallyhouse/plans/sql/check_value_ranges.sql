-- Parsed values outside their ranges, and segments outside the default allowed set.
WITH o AS (
  SELECT CASE WHEN regexp_full_match(sales, '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(sales AS DECIMAL(12,2)) END AS s,
         CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN try_cast(quantity AS INTEGER) END AS q,
         CASE WHEN regexp_full_match(discount, '[+-]?[0-9]{1,3}(\.[0-9]{1,2})?') THEN CAST(discount AS DECIMAL(5,2)) END AS d
  FROM order_feed),
p AS (SELECT * FROM o WHERE s IS NOT NULL AND q IS NOT NULL AND d IS NOT NULL)
SELECT 'sales_negative' AS rule, (SELECT count(*) FROM p WHERE s < 0) AS violations
UNION ALL SELECT 'quantity_not_positive', (SELECT count(*) FROM p WHERE q <= 0)
UNION ALL SELECT 'discount_out_of_range', (SELECT count(*) FROM p WHERE d < 0 OR d > 1)
UNION ALL SELECT 'segment_not_allowed',
  (SELECT count(*) FROM customer_feed
   WHERE segment IS NULL OR segment NOT IN ('Retail', 'Business', 'Wholesale', 'Public Sector'))
