"""Declared schemas of the drop records, the landed tables and the report."""

from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType, TimestampType,
)

# The nine fields of a chat message record, in drop-file order.
MESSAGE_FIELDS = (
    "senderAppType", "customerId", "fromId", "toId", "chatStartedByMessage",
    "orderId", "orderStage", "courierId", "messageSentTime",
)
MESSAGE_SCHEMA = StructType([
    StructField("senderAppType", StringType()),
    StructField("customerId", LongType()),
    StructField("fromId", LongType()),
    StructField("toId", LongType()),
    StructField("chatStartedByMessage", BooleanType()),
    StructField("orderId", LongType()),
    StructField("orderStage", StringType()),
    StructField("courierId", LongType()),
    StructField("messageSentTime", StringType()),
])

ORDER_FIELDS = ("orderId", "cityCode")
ORDER_SCHEMA = StructType([
    StructField("orderId", LongType()),
    StructField("cityCode", StringType()),
])

# One landed record of a drop file, as text, with its place in the file.
LANDING_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("record_no", LongType()),
    StructField("record", StringType()),
    StructField("arrived_at", TimestampType()),
])

REPORT_COLUMNS = (
    "order_id", "city_code", "first_courier_message", "first_customer_message",
    "num_messages_courier", "num_messages_customer", "first_message_by",
    "conversation_started_at", "last_message_time", "last_message_order_stage",
    "first_response_time_delay_seconds",
)
REPORT_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("city_code", StringType()),
    StructField("first_courier_message", TimestampType()),
    StructField("first_customer_message", TimestampType()),
    StructField("num_messages_courier", LongType()),
    StructField("num_messages_customer", LongType()),
    StructField("first_message_by", StringType()),
    StructField("conversation_started_at", TimestampType()),
    StructField("last_message_time", TimestampType()),
    StructField("last_message_order_stage", StringType()),
    StructField("first_response_time_delay_seconds", LongType()),
])

# File-name prefixes that tell the two kinds of drop file apart.
MESSAGE_PREFIX = "customer_courier_chat_messages_"
ORDER_PREFIX = "orders_"
