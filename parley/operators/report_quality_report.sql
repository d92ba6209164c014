-- The 26 declared rules of the conversation report (a view named report), rows failing each.
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE order_id IS NULL) AS "order_id|not_null", 0 AS "order_id|not_empty", 0 AS "order_id|numeric",
    count(*) FILTER (WHERE city_code IS NULL) AS "city_code|not_null",
    count(*) FILTER (WHERE regexp_full_match(city_code, '[ \t\n\x0B\f\r\x{00A0}]*')) AS "city_code|not_empty",
    0 AS "city_code|is_string",
    count(*) FILTER (WHERE city_code NOT IN (SELECT city_code FROM city_codes)) AS "city_code|in_set",
    0 AS "first_courier_message|timestamp_or_null",
    0 AS "first_customer_message|timestamp_or_null",
    count(*) FILTER (WHERE coalesce(num_messages_courier < 0, true)) AS "num_messages_courier|positive",
    count(*) FILTER (WHERE coalesce(num_messages_customer < 0, true)) AS "num_messages_customer|positive",
    count(*) FILTER (WHERE first_message_by IS NULL) AS "first_message_by|not_null",
    count(*) FILTER (WHERE regexp_full_match(first_message_by, '[ \t\n\x0B\f\r\x{00A0}]*')) AS "first_message_by|not_empty",
    0 AS "first_message_by|is_string",
    count(*) FILTER (WHERE first_message_by NOT IN ('Courier', 'Customer')) AS "first_message_by|in_set",
    count(*) FILTER (WHERE conversation_started_at IS NULL) AS "conversation_started_at|not_null",
    0 AS "conversation_started_at|not_empty",
    count(*) FILTER (WHERE conversation_started_at IS NULL) AS "conversation_started_at|timestamp",
    count(*) FILTER (WHERE last_message_time IS NULL) AS "last_message_time|not_null",
    0 AS "last_message_time|not_empty",
    count(*) FILTER (WHERE last_message_time IS NULL) AS "last_message_time|timestamp",
    count(*) FILTER (WHERE last_message_order_stage IS NULL) AS "last_message_order_stage|not_null",
    count(*) FILTER (WHERE regexp_full_match(last_message_order_stage, '[ \t\n\x0B\f\r\x{00A0}]*')) AS "last_message_order_stage|not_empty",
    0 AS "last_message_order_stage|is_string",
    count(*) FILTER (WHERE last_message_order_stage NOT IN (SELECT stage FROM order_stages)) AS "last_message_order_stage|in_set",
    count(*) FILTER (WHERE first_response_time_delay_seconds < 0) AS "first_response_time_delay_seconds|positive_or_null"
  FROM report
)
SELECT 'customer_courier_conversations' AS table_name,
       split_part(k, '|', 1) AS field, split_part(k, '|', 2) AS rule,
       n AS rows_checked, CAST(v AS BIGINT) AS rows_failed, v = 0 AS passed
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME k VALUE v)
