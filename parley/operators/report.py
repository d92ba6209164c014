"""The conversation report: one summary row per order.

The report is built from a mergeable per-order state computed *before* the join
with orders: role minima, role counts, overall minimum and maximum time, and the
least and greatest tie-break key. States of disjoint message sets merge with
min / sum / max, which is what the incremental and streaming paths rely on.
Aggregating first means each message is shuffled once (after map-side partial
aggregation, which also flattens a hot order) and the join works on one row per
order on each side, co-partitioned by ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from parley.functions.text import COURIER, CUSTOMER, sender_type, stage_rank
from parley.functions.time import parse_sent_time, seconds_apart
from parley.operators.joins import join_hot
from parley.operators.normalize import normalize_orders
from parley.schemas import REPORT_COLUMNS

# Tie-break key of a message: (t, stage rank, sender type, orderStage).
KEY_TYPE = StructType([
    StructField("t", TimestampType()), StructField("rank", IntegerType()),
    StructField("sender_type", StringType()), StructField("order_stage", StringType()),
])

STATE_COLUMNS = (
    "order_id", "first_courier", "first_customer", "n_courier", "n_customer",
    "started_at", "last_at", "first_key", "last_key",
)


def message_keys(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per message: order_id, time t, sender type, stage and the tie-break key.

    The key orders messages by (t, stage rank, sender type, orderStage) with NULLs
    lowest; it is NULL as a whole when t is NULL so untimed rows never win.
    """
    t = parse_sent_time("messageSentTime")
    st = sender_type("senderAppType")
    base = messages.select(
        F.col("orderId").alias("order_id"), t.alias("t"), st.alias("sender_type"),
        F.col("orderStage").alias("order_stage"), *keep)
    key = F.when(F.col("t").isNotNull(), F.struct(
        F.col("t"), stage_rank("order_stage").alias("rank"),
        F.col("sender_type"), F.col("order_stage")))
    return base.withColumn("key", key)


def state_aggregates(weight: str | None = None) -> list[Column]:
    """Aggregates of ``message_keys`` rows into one state row per order.

    With ``weight``, a row stands for that many identical messages.
    """
    is_courier = F.col("sender_type") == COURIER
    is_customer = F.col("sender_type") == CUSTOMER
    if weight is None:
        n_courier, n_customer = F.count_if(is_courier), F.count_if(is_customer)
    else:
        w = F.col(weight).cast("bigint")
        n_courier = F.coalesce(F.sum(F.when(is_courier, w)), F.lit(0)).cast("bigint")
        n_customer = F.coalesce(F.sum(F.when(is_customer, w)), F.lit(0)).cast("bigint")
    return [
        F.min(F.when(is_courier, F.col("t"))).alias("first_courier"),
        F.min(F.when(is_customer, F.col("t"))).alias("first_customer"),
        n_courier.alias("n_courier"),
        n_customer.alias("n_customer"),
        F.min("t").alias("started_at"),
        F.max("t").alias("last_at"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    ]


def merge_aggregates() -> list[Column]:
    """Aggregates that merge several state rows of one order into one."""
    return [
        F.min("first_courier").alias("first_courier"),
        F.min("first_customer").alias("first_customer"),
        F.coalesce(F.sum("n_courier"), F.lit(0)).alias("n_courier"),
        F.coalesce(F.sum("n_customer"), F.lit(0)).alias("n_customer"),
        F.min("started_at").alias("started_at"),
        F.max("last_at").alias("last_at"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
    ]


def message_state(messages: DataFrame, weight: str | None = None) -> DataFrame:
    """Mergeable per-order state of raw message rows (non-null order ids only)."""
    keep = (weight,) if weight else ()
    keyed = message_keys(messages, keep).where(F.col("order_id").isNotNull())
    return keyed.groupBy("order_id").agg(*state_aggregates(weight))


def order_state(orders: DataFrame) -> DataFrame:
    """Mergeable per-order state of order rows: least city and row count."""
    return normalize_orders(orders)


def report_from_states(msg_state: DataFrame, ord_state: DataFrame) -> DataFrame:
    """Report rows for orders present in both states."""
    return report_columns(msg_state.join(ord_state.select("order_id", "city_code"), "order_id", "inner"))


def report_columns(states: DataFrame, *keep: str) -> DataFrame:
    """The report's columns from merged states that also carry ``city_code``."""
    return states.select(
        *keep, F.col("order_id"), F.col("city_code"),
        F.col("first_courier").alias("first_courier_message"),
        F.col("first_customer").alias("first_customer_message"),
        F.col("n_courier").cast("bigint").alias("num_messages_courier"),
        F.col("n_customer").cast("bigint").alias("num_messages_customer"),
        F.col("first_key.sender_type").alias("first_message_by"),
        F.col("started_at").alias("conversation_started_at"),
        F.col("last_at").alias("last_message_time"),
        F.col("last_key.order_stage").alias("last_message_order_stage"),
        seconds_apart("first_courier", "first_customer").alias("first_response_time_delay_seconds"),
    )


def conversation_report(messages: DataFrame, orders: DataFrame,
                        weight: str | None = None) -> DataFrame:
    """Raw message rows and order rows → one report row per order having both.

    ``weight`` names a column giving how many identical copies a message row stands for.
    """
    return report_from_states(message_state(messages, weight), order_state(orders))


def summarize_by_order(normalized: DataFrame) -> DataFrame:
    """Report columns except the city from already normalized messages
    (order_id, message_sent_time, order_stage, sender_type)."""
    key = F.when(F.col("t").isNotNull(), F.struct(
        F.col("t"), stage_rank("order_stage").alias("rank"),
        F.col("sender_type"), F.col("order_stage")))
    keyed = (normalized.where(F.col("order_id").isNotNull())
             .select("order_id", F.col("message_sent_time").alias("t"), "sender_type",
                     "order_stage")
             .withColumn("key", key))
    return keyed.groupBy("order_id").agg(*state_aggregates())


def attach_city(normalized: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner equi-join of normalized messages to raw order rows on the order id.

    A message matching k order rows appears k times, as a plain join does; NULL keys
    never match. Messages of orders that hold a large share of them are split over many tasks.
    """
    o = orders.select(F.col("orderId").alias("order_id"), F.col("cityCode").alias("city_code"))
    return join_hot(normalized, o, "order_id").select(
        "order_id", "message_sent_time", "order_stage", "sender_type", "city_code")


def conversation_report_file_order(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Report as a plain join-then-group computes it over records in file order.

    ``messages`` and ``orders`` carry ``file_name`` and ``record_no``. The opener is
    the sender at the earliest file position, the last stage the stage at the latest
    one (even NULL), the city that of the earliest order record, and counts are
    multiplied by the number of order records. Each side is reduced per order
    before the join instead of materializing the multiplied rows.
    """
    t = parse_sent_time("messageSentTime")
    st = sender_type("senderAppType")
    pos = F.struct(F.col("file_name"), F.col("record_no"))
    m = (messages.where(F.col("orderId").isNotNull())
         .select(F.col("orderId").alias("order_id"), t.alias("t"), st.alias("st"),
                 F.col("orderStage").alias("stage"), pos.alias("pos")))
    m_state = m.groupBy("order_id").agg(
        F.min(F.when(F.col("st") == COURIER, F.col("t"))).alias("first_courier"),
        F.min(F.when(F.col("st") == CUSTOMER, F.col("t"))).alias("first_customer"),
        F.count_if(F.col("st") == COURIER).alias("n_courier"),
        F.count_if(F.col("st") == CUSTOMER).alias("n_customer"),
        F.min("t").alias("started_at"), F.max("t").alias("last_at"),
        F.min_by("st", "pos").alias("first_by"),
        F.max_by("stage", "pos").alias("last_stage"))
    o = (orders.where(F.col("orderId").isNotNull())
         .groupBy(F.col("orderId").alias("order_id"))
         .agg(F.min_by("cityCode", F.struct("file_name", "record_no")).alias("city_code"),
              F.count(F.lit(1)).alias("k")))
    joined = m_state.join(o, "order_id", "inner")
    return joined.select(
        "order_id", "city_code",
        F.col("first_courier").alias("first_courier_message"),
        F.col("first_customer").alias("first_customer_message"),
        (F.col("n_courier") * F.col("k")).alias("num_messages_courier"),
        (F.col("n_customer") * F.col("k")).alias("num_messages_customer"),
        F.col("first_by").alias("first_message_by"),
        F.col("started_at").alias("conversation_started_at"),
        F.col("last_at").alias("last_message_time"),
        F.col("last_stage").alias("last_message_order_stage"),
        seconds_apart("first_courier", "first_customer").alias("first_response_time_delay_seconds"),
    )


def select_report(df: DataFrame) -> DataFrame:
    """The eleven report columns in report order."""
    return df.select(*REPORT_COLUMNS)
