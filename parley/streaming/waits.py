"""Alerts on customers who wait too long for the courier's answer, kept right as messages arrive.

Spark's streaming aggregation counts the messages of each order and instant in the stream's
checkpoint, so one order with very many messages is spread over many small states. After each
micro-batch the waits of the orders it touched are worked out again, and only what changed is
published: new, changed and withdrawn alerts. A record may come at any time after it was sent; a
late one can end a wait that an alert was raised for, or cut it in two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.functions import sqltext as sql
from parley.functions.text import COURIER, CUSTOMER, sender_type
from parley.functions.time import epoch_seconds, parse_sent_time, utc_date
from parley.sources.drops import read_message_drops
from parley.streaming.drops import landing_stream

TARGET_SECONDS = 1800
# Each of them loads and writes files of its own in every micro-batch, however few messages come.
STATE_PARTITIONS = 32
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_INSTANTS = "order_id long, t timestamp, courier long, customer long, batch long"
_CHANGES = "order_id long, waiting_since timestamp, customer_messages long, answered_at timestamp, wait_seconds long, action string, batch long"


def instants(messages: DataFrame) -> DataFrame:
    """Courier and customer messages per order and sending time, of a table or a stream."""
    side = sender_type("senderAppType")
    rows = messages.select(F.col("orderId").alias("order_id"), parse_sent_time("messageSentTime").alias("t"), side.alias("side"))
    return (rows.where(F.col("order_id").isNotNull() & F.col("t").isNotNull() & F.col("side").isin(COURIER, CUSTOMER))
            .groupBy("order_id", "t").agg(F.count_if(F.col("side") == COURIER).alias("courier"),
                                          F.count_if(F.col("side") == CUSTOMER).alias("customer")))


def waits(counted: DataFrame) -> DataFrame:
    """Every wait: the customer messages of an order that the same courier message answers.

    An order's days are searched apart and joined by the first courier message of each day. Both
    searches run backwards in time, as a running minimum takes one step for each row.
    """
    by_courier = F.when(F.col("courier") > 0, F.col("t"))
    ahead = Window.partitionBy("order_id", "day").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    days = (counted.withColumn("day", F.unix_date(utc_date("t")))
            .withColumn("answered_at", F.min(by_courier).over(ahead)).withColumn("reply", by_courier)
            .groupBy("order_id", "day", "answered_at").agg(
                F.min(F.when(F.col("customer") > 0, F.col("t"))).alias("waiting_since"),
                F.sum("customer").alias("customer_messages"), F.min("reply").alias("reply")))
    later = Window.partitionBy("order_id").orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, -1)
    joined = days.withColumn("answered_at", F.coalesce("answered_at", F.min("reply").over(later)))
    return (joined.where(F.col("customer_messages") > 0).groupBy("order_id", "answered_at")
            .agg(F.min("waiting_since").alias("waiting_since"), F.sum("customer_messages").alias("customer_messages"))
            .select("order_id", "waiting_since", "customer_messages", "answered_at",
                    (epoch_seconds("answered_at") - epoch_seconds("waiting_since")).alias("wait_seconds")))


def overdue(all_waits: DataFrame, target_seconds: int = TARGET_SECONDS) -> DataFrame:
    """The waits that are unanswered or took longer than ``target_seconds``."""
    return all_waits.where(F.col("answered_at").isNull() | (F.col("wait_seconds") > target_seconds))


def _latest(changes: DataFrame) -> DataFrame:
    """The alerts that stand after all ``changes``."""
    keys = ["order_id", "waiting_since"]
    values = F.struct("batch", "action", "customer_messages", "answered_at", "wait_seconds")
    last = changes.groupBy(*keys).agg(F.max_by(values, "batch").alias("last"))
    return last.where("last.action <> 'withdrawn'").select(*keys, "last.customer_messages", "last.answered_at", "last.wait_seconds")


class WaitAlerts:
    """Published changes of alerts, and the message counts behind them, under one folder.

    Each micro-batch has folders of its own, which are replaced as a whole if it runs again.
    """

    def __init__(self, spark: SparkSession, root: str, target_seconds: int = TARGET_SECONDS):
        self.spark, self.root, self.target_seconds = spark, root.rstrip("/"), target_seconds

    def _read(self, name: str, schema: str, before: Column) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(before)

    def start_from(self, messages: DataFrame) -> None:
        """Take the messages that landed before the stream as its starting state."""
        counted = instants(messages)
        counted.write.mode("overwrite").parquet(f"{self.root}/instants/batch=-1")
        stored = self._read("instants", _INSTANTS, F.col("batch") == -1)
        overdue(waits(stored), self.target_seconds).withColumn("action", F.lit("new")).write.mode("overwrite").parquet(f"{self.root}/changes/batch=-1")

    def publish(self, counted: DataFrame, batch_id: int) -> None:
        """foreachBatch function: store the counts that changed, and how that changes the alerts."""
        counted.write.mode("overwrite").parquet(f"{self.root}/instants/batch={batch_id}")
        self.corrections(batch_id).write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")

    def corrections(self, batch_id: int) -> DataFrame:
        """How the stored counts of this micro-batch change the alerts published before it."""
        stored = self._read("instants", _INSTANTS, F.col("batch") <= batch_id)
        # Read from the folder of their own, so Spark knows that they are few and broadcasts them.
        # It would otherwise shuffle all stored counts and alerts to find theirs.
        touched = self.spark.read.schema("order_id long").parquet(f"{self.root}/instants/batch={batch_id}").distinct()
        streamed = F.col("batch") >= 0

        def total(side: str) -> Column:
            # The stream's counts run on from batch to batch, beside those of the starting state.
            return (F.coalesce(F.max(F.when(streamed, F.col(side))), F.lit(0)) + F.coalesce(F.max(F.when(~streamed, F.col(side))), F.lit(0))).alias(side)

        counts = stored.join(touched, "order_id", "left_semi").groupBy("order_id", "t").agg(total("courier"), total("customer"))
        now = overdue(waits(counts), self.target_seconds)
        before = _latest(self._read("changes", _CHANGES, F.col("batch") < batch_id).join(touched, "order_id", "left_semi"))
        keys, values = ["order_id", "waiting_since"], ["customer_messages", "answered_at", "wait_seconds"]
        both = now.select(*keys, F.struct(*values).alias("now")).join(before.select(*keys, F.struct(*values).alias("before")), keys, "full")
        action = F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "withdrawn").otherwise("changed")
        changes = both.where(~F.col("now").eqNullSafe(F.col("before"))).select(*keys, F.coalesce("now", "before").alias("alert"), action.alias("action"))
        return changes.select(*keys, "alert.*", "action")

    def changes(self) -> DataFrame:
        """All published changes, with the micro-batch that made each."""
        return self._read("changes", _CHANGES, F.lit(True))

    def alerts(self) -> DataFrame:
        """The alerts as they stand now."""
        return _latest(self.changes())


def stream_overdue_replies(alerts: WaitAlerts, source: str, checkpoint: str, files_per_trigger: int | None = None,
                           available_now: bool = True, state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Keep ``alerts`` current as drop files land under ``source``; call ``start_from`` first.

    ``state_partitions`` is the most parts that the counts are kept in; the checkpoint fixes it at the first start.
    """
    counted = instants(read_message_drops(landing_stream(alerts.spark, source, files_per_trigger)))
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(alerts.publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    settings = alerts.spark.conf
    before = settings.get(_SHUFFLE_PARTITIONS)
    # The stream takes a copy of the settings when it starts.
    settings.set(_SHUFFLE_PARTITIONS, str(min(int(before), state_partitions)))
    try:
        return writer.start()
    finally:
        settings.set(_SHUFFLE_PARTITIONS, before)


# Reference SQL (DuckDB) of the alerts after every file has been read.
STREAM_OVERDUE_REPLIES_SQL = f"""
WITH m AS (
  SELECT orderId AS order_id, {sql.t()} AS t, {sql.sender_type()} AS side FROM chat_messages
  UNION ALL SELECT orderId, {sql.t()}, {sql.sender_type()} FROM {sql.MESSAGE_RECORDS}
), timed AS (
  SELECT * FROM m WHERE order_id IS NOT NULL AND t IS NOT NULL AND side IN ('Courier', 'Customer')
), answered AS (
  SELECT *, min(t) FILTER (WHERE side = 'Courier') OVER (
    PARTITION BY order_id ORDER BY t RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS answered_at FROM timed
), w AS (
  SELECT order_id, min(t) AS waiting_since, count(*) AS customer_messages, answered_at
  FROM answered WHERE side = 'Customer' GROUP BY order_id, answered_at
)
SELECT *, {sql.epoch('answered_at')} - {sql.epoch('waiting_since')} AS wait_seconds FROM w
WHERE answered_at IS NULL OR {sql.epoch('answered_at')} - {sql.epoch('waiting_since')} > {TARGET_SECONDS}"""
