-- Each distinct order date text with its yyyyMMdd key, NULL unless it is a real y-M-d date.
SELECT order_date,
       CAST(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y%m%d') END AS INTEGER) AS date_key
FROM (SELECT DISTINCT order_date FROM order_feed)
