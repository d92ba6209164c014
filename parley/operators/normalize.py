"""Projection of raw records to the fields the analysis uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import sqltext as sql
from parley.functions.text import sender_type
from parley.functions.time import parse_sent_time


def normalize_messages(messages: DataFrame) -> DataFrame:
    """order_id, message_sent_time, order_stage, sender_type; drops no rows."""
    return messages.select(
        F.col("orderId").alias("order_id"),
        parse_sent_time("messageSentTime").alias("message_sent_time"),
        F.col("orderStage").alias("order_stage"),
        sender_type("senderAppType").alias("sender_type"),
    )


def normalize_orders(orders: DataFrame) -> DataFrame:
    """One row per non-null order id: least non-null city as stored, and its row count.

    Reducing orders to one row per key before any join keeps repeated order rows
    from multiplying message counts.
    """
    return (orders.where(F.col("orderId").isNotNull())
            .groupBy(F.col("orderId").alias("order_id"))
            .agg(F.min("cityCode").alias("city_code"),
                 F.count(F.lit(1)).alias("order_rows")))


# Reference SQL (DuckDB) of the two projections.
NORMALIZE_MESSAGES_SQL = f"""
SELECT orderId AS order_id, {sql.t()} AS message_sent_time, orderStage AS order_stage,
       {sql.sender_type()} AS sender_type
FROM chat_messages"""

NORMALIZE_ORDERS_SQL = """
SELECT orderId AS order_id, min(cityCode) AS city_code, count(*) AS order_rows
FROM delivery_orders WHERE orderId IS NOT NULL GROUP BY orderId"""

MESSAGES_WITH_CITY_SQL = f"""
SELECT m.orderId AS order_id, {sql.t('m.messageSentTime')} AS message_sent_time,
       m.orderStage AS order_stage, {sql.sender_type('m.senderAppType')} AS sender_type,
       o.cityCode AS city_code
FROM chat_messages m JOIN delivery_orders o ON o.orderId = m.orderId"""
