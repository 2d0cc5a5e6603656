-- Order lines a strict load rejects, with the sorted codes of every rule they break.
WITH l AS (
  SELECT source_file, line_no, coalesce(order_id, '') AS order_id,
         coalesce(quantity, '') AS q, coalesce(sales, '') AS s, coalesce(profit, '') AS p,
         coalesce(discount, '') AS d, coalesce(order_date, '') AS od, coalesce(ship_date, '') AS sd,
         greatest(length(coalesce(order_id, '')) > 50, length(coalesce(customer_id, '')) > 50,
                  length(coalesce(ship_mode, '')) > 50, length(coalesce(product_id, '')) > 50,
                  length(coalesce(category, '')) > 50, length(coalesce(sub_category, '')) > 50,
                  length(coalesce(region, '')) > 50, length(coalesce(order_date, '')) > 30,
                  length(coalesce(ship_date, '')) > 30, length(coalesce(city, '')) > 100,
                  length(coalesce(state, '')) > 100, length(coalesce(country, '')) > 100) AS long_text
  FROM order_feed),
r AS (
  SELECT source_file, line_no, order_id, list_sort(list_filter([
    CASE WHEN NOT (regexp_full_match(q, '[+-]?[0-9]+') AND try_cast(q AS INTEGER) IS NOT NULL) THEN 'bad_quantity' END,
    CASE WHEN NOT regexp_full_match(s, '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'bad_sales' END,
    CASE WHEN NOT regexp_full_match(p, '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'bad_profit' END,
    CASE WHEN NOT regexp_full_match(d, '[+-]?[0-9]{1,3}(\.[0-9]{1,2})?') THEN 'bad_discount' END,
    CASE WHEN long_text THEN 'too_long' END,
    CASE WHEN NOT (regexp_full_match(od, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(od, '%Y-%m-%d') IS NOT NULL) THEN 'bad_order_date' END,
    CASE WHEN sd <> '' AND NOT (regexp_full_match(sd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(sd, '%Y-%m-%d') IS NOT NULL) THEN 'bad_ship_date' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM l)
SELECT * FROM r WHERE len(reasons) > 0
