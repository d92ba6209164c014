-- The 26 declared rules of the chat message source, rows failing each.
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE senderAppType IS NULL) AS "senderAppType|not_null",
    count(*) FILTER (WHERE regexp_full_match(senderAppType, '[ \t\n\x0B\f\r\x{00A0}]*')) AS "senderAppType|not_empty",
    0 AS "senderAppType|is_string",
    count(*) FILTER (WHERE senderAppType NOT IN ('Customer iOS', 'Customer Android', 'Courier iOS', 'Courier Android')) AS "senderAppType|in_set",
    count(*) FILTER (WHERE customerId IS NULL) AS "customerId|not_null", 0 AS "customerId|not_empty", 0 AS "customerId|numeric",
    count(*) FILTER (WHERE fromId IS NULL) AS "fromId|not_null", 0 AS "fromId|not_empty", 0 AS "fromId|numeric",
    count(*) FILTER (WHERE toId IS NULL) AS "toId|not_null", 0 AS "toId|not_empty", 0 AS "toId|numeric",
    count(*) FILTER (WHERE orderId IS NULL) AS "orderId|not_null", 0 AS "orderId|not_empty", 0 AS "orderId|numeric",
    count(*) FILTER (WHERE orderStage IS NULL) AS "orderStage|not_null",
    count(*) FILTER (WHERE regexp_full_match(orderStage, '[ \t\n\x0B\f\r\x{00A0}]*')) AS "orderStage|not_empty",
    0 AS "orderStage|is_string",
    count(*) FILTER (WHERE orderStage NOT IN (SELECT stage FROM order_stages)) AS "orderStage|in_set",
    count(*) FILTER (WHERE courierId IS NULL) AS "courierId|not_null", 0 AS "courierId|not_empty", 0 AS "courierId|numeric",
    count(*) FILTER (WHERE messageSentTime IS NULL) AS "messageSentTime|not_null",
    count(*) FILTER (WHERE regexp_full_match(messageSentTime, '[ \t\n\x0B\f\r\x{00A0}]*')) AS "messageSentTime|not_empty",
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(messageSentTime),
        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
        AND try_cast(trim(messageSentTime) AS TIMESTAMPTZ) IS NOT NULL, false)) AS "messageSentTime|timestamp"
  FROM chat_messages
)
SELECT 'customer_courier_chat_messages' AS table_name,
       split_part(k, '|', 1) AS field, split_part(k, '|', 2) AS rule,
       n AS rows_checked, CAST(v AS BIGINT) AS rows_failed, v = 0 AS passed
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME k VALUE v)
