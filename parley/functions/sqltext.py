"""SQL text fragments (DuckDB dialect) for the reference queries kept beside operators.

They restate the column builders of this package in SQL, so each reference query
can be read on its own against tables registered under their own names.
"""

from __future__ import annotations

# Sending-time shape: date, 'T', time, optional fraction, 'Z' or ±HH:MM.
SENT_TIME_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"
BLANK_PATTERN = r"[ \t\n\x0B\f\r\x{00A0}]*"


def t(c: str = "messageSentTime") -> str:
    """Parsed sending time, cut to whole seconds, NULL when malformed."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{SENT_TIME_PATTERN}') "
            f"THEN date_trunc('second', try_cast(trim({c}) AS TIMESTAMPTZ)) END)")


def sender_type(c: str = "senderAppType") -> str:
    return f"regexp_extract({c}, '^[A-Za-z0-9_]+', 0)"


def role(c: str = "senderAppType") -> str:
    st = sender_type(c)
    return f"(CASE WHEN {st} IN ('Courier', 'Customer') THEN {st} END)"


def stage_rank(c: str = "orderStage") -> str:
    return (f"(CASE {c} WHEN 'PICKING_UP' THEN 1 WHEN 'DELIVERING' THEN 2 "
            f"WHEN 'DELIVERED' THEN 3 ELSE 0 END)")


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def utc_hour(ts: str) -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {ts})))"


def epoch(ts: str) -> str:
    return f"CAST(epoch({ts}) AS BIGINT)"


def blank(c: str) -> str:
    return f"regexp_full_match(CAST({c} AS VARCHAR), '{BLANK_PATTERN}')"


def _jtype(f: str) -> str:
    return f"(CASE WHEN is_obj THEN json_type(record, '$.{f}') END)"


def _jlong(f: str) -> str:
    return f"(CASE WHEN {_jtype(f)} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(record, '$.{f}') AS BIGINT) END) AS {f}"


def _jbool(f: str) -> str:
    return f"(CASE WHEN {_jtype(f)} = 'BOOLEAN' THEN CAST(json_extract(record, '$.{f}') AS BOOLEAN) END) AS {f}"


def _jtext(f: str) -> str:
    return (f"(CASE WHEN {_jtype(f)} = 'VARCHAR' THEN json_extract_string(record, '$.{f}') "
            f"WHEN {_jtype(f)} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract(record, '$.{f}') AS VARCHAR) END) AS {f}")


LANDED = ("(SELECT *, CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' "
          "ELSE false END AS is_obj FROM landing_records)")

# Message drop records of landing_records under the nine-field schema.
MESSAGE_RECORDS = (
    f"(SELECT {_jtext('senderAppType')}, {_jlong('customerId')}, {_jlong('fromId')}, "
    f"{_jlong('toId')}, {_jbool('chatStartedByMessage')}, {_jlong('orderId')}, "
    f"{_jtext('orderStage')}, {_jlong('courierId')}, {_jtext('messageSentTime')}, "
    f"file_name, record_no, arrived_at FROM {LANDED} "
    f"WHERE is_obj AND starts_with(file_name, 'customer_courier_chat_messages_'))")

# Order drop records of landing_records under (orderId, cityCode).
ORDER_RECORDS = (
    f"(SELECT {_jlong('orderId')}, {_jtext('cityCode')}, file_name, record_no, arrived_at "
    f"FROM {LANDED} WHERE is_obj AND starts_with(file_name, 'orders_'))")

MESSAGE_COLUMNS = ("senderAppType, customerId, fromId, toId, chatStartedByMessage, orderId, "
                   "orderStage, courierId, messageSentTime")

# Every message row with its arrival, from the landed table and the drop records.
ALL_MESSAGES = (f"(SELECT {MESSAGE_COLUMNS}, ingested_at AS arrived_at, source_file FROM chat_messages "
                f"UNION ALL SELECT {MESSAGE_COLUMNS}, arrived_at, file_name FROM {MESSAGE_RECORDS})")
ALL_ORDERS = ("(SELECT orderId, cityCode, ingested_at AS arrived_at, source_file FROM delivery_orders "
              f"UNION ALL SELECT orderId, cityCode, arrived_at, file_name FROM {ORDER_RECORDS})")


def report_over(messages: str, orders: str) -> str:
    """The conversation report over any message and order relations, as a subquery."""
    return f"""(
  WITH m AS (
    SELECT orderId AS order_id, {t()} AS t, orderStage AS order_stage,
           {sender_type()} AS sender_type
    FROM {messages} WHERE orderId IS NOT NULL
  ),
  ranked AS (
    SELECT *,
      row_number() OVER (PARTITION BY order_id ORDER BY t, {stage_rank('order_stage')},
        sender_type NULLS FIRST, order_stage NULLS FIRST) AS up,
      row_number() OVER (PARTITION BY order_id ORDER BY t DESC, {stage_rank('order_stage')} DESC,
        sender_type DESC NULLS LAST, order_stage DESC NULLS LAST) AS down
    FROM m WHERE t IS NOT NULL
  ),
  agg AS (
    SELECT order_id,
      min(t) FILTER (WHERE sender_type = 'Courier') AS first_courier_message,
      min(t) FILTER (WHERE sender_type = 'Customer') AS first_customer_message,
      count(*) FILTER (WHERE sender_type = 'Courier') AS num_messages_courier,
      count(*) FILTER (WHERE sender_type = 'Customer') AS num_messages_customer,
      min(t) AS conversation_started_at, max(t) AS last_message_time
    FROM m GROUP BY order_id
  ),
  o AS (SELECT orderId AS order_id, min(cityCode) AS city_code FROM {orders}
        WHERE orderId IS NOT NULL GROUP BY orderId)
  SELECT a.order_id, o.city_code, a.first_courier_message, a.first_customer_message,
    a.num_messages_courier, a.num_messages_customer, f.sender_type AS first_message_by,
    a.conversation_started_at, a.last_message_time, l.order_stage AS last_message_order_stage,
    abs({epoch('a.first_customer_message')} - {epoch('a.first_courier_message')})
      AS first_response_time_delay_seconds
  FROM agg a JOIN o ON o.order_id = a.order_id
  LEFT JOIN ranked f ON f.order_id = a.order_id AND f.up = 1
  LEFT JOIN ranked l ON l.order_id = a.order_id AND l.down = 1
)"""


REPORT = report_over("chat_messages", "delivery_orders")
FULL_REPORT = report_over(ALL_MESSAGES, ALL_ORDERS)
