-- Files, records and first landing time of each feed per calendar date of the batch range.
WITH f AS (
  SELECT 'orders' AS feed, CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS batch_date,
         source_file, landed_at FROM order_feed
  UNION ALL
  SELECT 'customers', CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE),
         source_file, landed_at FROM customer_feed),
c AS (SELECT feed, batch_date, count(DISTINCT source_file) AS files, count(*) AS records,
             min(landed_at) AS first_landed_at FROM f GROUP BY feed, batch_date),
d AS (SELECT CAST(unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS DATE) AS batch_date FROM f),
g AS (SELECT feed, batch_date FROM d, (VALUES ('orders'), ('customers')) t(feed))
SELECT g.feed, g.batch_date, coalesce(c.files, 0) AS files, coalesce(c.records, 0) AS records,
       coalesce(c.files, 0) = 0 AS missing, c.first_landed_at
FROM g LEFT JOIN c ON g.feed = c.feed AND g.batch_date = c.batch_date
