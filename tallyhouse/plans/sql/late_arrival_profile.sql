-- Per batch date: lines, lines older than the batch, greatest lag, unreadable dates and file lateness.
WITH l AS (
  SELECT CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS batch_date,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS od,
         landed_at
  FROM order_feed)
SELECT batch_date, count(*) AS lines,
       count(*) FILTER (WHERE od < batch_date) AS late_lines,
       CAST(coalesce(max(CASE WHEN od < batch_date THEN date_diff('day', od, batch_date) END), 0) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE od IS NULL) AS unreadable_dates,
       max(landed_at) AS last_landed_at,
       max(landed_at) >= CAST(batch_date AS TIMESTAMP) + INTERVAL 2 DAY AS late_file
FROM l GROUP BY batch_date
