-- Customer rows over a length limit, and every row of an id with two different rows in one batch date.
WITH c AS (
  SELECT source_file, line_no, coalesce(customer_id, '') AS customer_id, coalesce(customer_name, '') AS n,
         coalesce(segment, '') AS s, regexp_extract(source_file, '([0-9]{8})', 1) AS b
  FROM customer_feed),
k AS (SELECT b, customer_id FROM c GROUP BY b, customer_id HAVING count(DISTINCT (n, s)) > 1),
r AS (
  SELECT c.source_file, c.line_no, c.customer_id, list_sort(list_filter([
    CASE WHEN k.customer_id IS NOT NULL THEN 'conflict' END,
    CASE WHEN length(c.customer_id) > 50 OR length(c.s) > 50 OR length(c.n) > 150 THEN 'too_long' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM c LEFT JOIN k ON c.b = k.b AND c.customer_id = k.customer_id)
SELECT * FROM r WHERE len(reasons) > 0
