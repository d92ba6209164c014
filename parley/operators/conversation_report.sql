-- Conversation report: one row per order with both a message and an order row.
WITH m AS (
  SELECT orderId AS order_id,
         CASE WHEN regexp_full_match(trim(messageSentTime),
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN date_trunc('second', try_cast(trim(messageSentTime) AS TIMESTAMPTZ)) END AS t,
         orderStage AS order_stage,
         regexp_extract(senderAppType, '^[A-Za-z0-9_]+', 0) AS sender_type
  FROM chat_messages
  WHERE orderId IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY order_id ORDER BY t ASC,
             CASE order_stage WHEN 'PICKING_UP' THEN 1 WHEN 'DELIVERING' THEN 2
                              WHEN 'DELIVERED' THEN 3 ELSE 0 END ASC,
             sender_type ASC NULLS FIRST, order_stage ASC NULLS FIRST) AS up,
         row_number() OVER (PARTITION BY order_id ORDER BY t DESC,
             CASE order_stage WHEN 'PICKING_UP' THEN 1 WHEN 'DELIVERING' THEN 2
                              WHEN 'DELIVERED' THEN 3 ELSE 0 END DESC,
             sender_type DESC NULLS LAST, order_stage DESC NULLS LAST) AS down
  FROM m WHERE t IS NOT NULL
),
agg AS (
  SELECT order_id,
         min(t) FILTER (WHERE sender_type = 'Courier') AS first_courier_message,
         min(t) FILTER (WHERE sender_type = 'Customer') AS first_customer_message,
         count(*) FILTER (WHERE sender_type = 'Courier') AS num_messages_courier,
         count(*) FILTER (WHERE sender_type = 'Customer') AS num_messages_customer,
         min(t) AS conversation_started_at,
         max(t) AS last_message_time
  FROM m GROUP BY order_id
),
o AS (
  SELECT orderId AS order_id, min(cityCode) AS city_code
  FROM delivery_orders WHERE orderId IS NOT NULL GROUP BY orderId
)
SELECT a.order_id, o.city_code, a.first_courier_message, a.first_customer_message,
       a.num_messages_courier, a.num_messages_customer,
       f.sender_type AS first_message_by,
       a.conversation_started_at, a.last_message_time,
       l.order_stage AS last_message_order_stage,
       abs(epoch(a.first_customer_message)::BIGINT - epoch(a.first_courier_message)::BIGINT)
         AS first_response_time_delay_seconds
FROM agg a
JOIN o ON o.order_id = a.order_id
LEFT JOIN ranked f ON f.order_id = a.order_id AND f.up = 1
LEFT JOIN ranked l ON l.order_id = a.order_id AND l.down = 1
