-- Ids with more than one attribute set within one batch date.
WITH c AS (
  SELECT CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS batch_date,
         coalesce(customer_id, '') AS id, (coalesce(customer_name, ''), coalesce(segment, '')) AS a
  FROM customer_feed),
p AS (
  SELECT CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS batch_date,
         coalesce(product_id, '') AS id,
         (coalesce(product_name, ''), coalesce(category, ''), coalesce(sub_category, '')) AS a
  FROM order_feed)
SELECT batch_date, 'customer' AS entity, id, count(DISTINCT a) AS variants, count(*) AS rows
FROM c GROUP BY batch_date, id HAVING count(DISTINCT a) > 1
UNION ALL
SELECT batch_date, 'product' AS entity, id, count(DISTINCT a) AS variants, count(*) AS rows
FROM p GROUP BY batch_date, id HAVING count(DISTINCT a) > 1
