-- The 7 declared rules of the order source, rows failing each.
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE cityCode IS NULL) AS "cityCode|not_null",
    count(*) FILTER (WHERE regexp_full_match(cityCode, '[ \t\n\x0B\f\r\x{00A0}]*')) AS "cityCode|not_empty",
    0 AS "cityCode|is_string",
    count(*) FILTER (WHERE cityCode NOT IN (SELECT city_code FROM city_codes)) AS "cityCode|in_set",
    count(*) FILTER (WHERE orderId IS NULL) AS "orderId|not_null", 0 AS "orderId|not_empty", 0 AS "orderId|numeric"
  FROM delivery_orders
)
SELECT 'orders' AS table_name,
       split_part(k, '|', 1) AS field, split_part(k, '|', 2) AS rule,
       n AS rows_checked, CAST(v AS BIGINT) AS rows_failed, v = 0 AS passed
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME k VALUE v)
