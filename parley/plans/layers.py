"""Late data: the speed layer, multiset merge of layers, and reports as of a moment.

Arrival time (``ingested_at`` for landed tables, ``arrived_at`` for drop records)
decides what a layer holds, never the sending time, so a message that arrives
days late still lands in the layer that exists to catch it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import sqltext as sql
from parley.operators.report import conversation_report, message_keys, report_columns, state_aggregates
from parley.schemas import MESSAGE_FIELDS, REPORT_COLUMNS
from parley.session import deal_out
from parley.sources.drops import landed_messages, landed_orders

DEFAULT_AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime) -> F.Column:
    """Timestamp literal of an instant; naive values are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def arrived_between(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows whose ``arrived_at`` lies in (start, end]."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("arrived_at") > _ts(start))
    if end is not None:
        cond = cond & (F.col("arrived_at") <= _ts(end))
    return df.where(cond)


def speed_layer(messages: DataFrame, landing: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                hours: int = 24) -> DataFrame:
    """Every message row that arrived in (as_of − hours, as_of], whatever its sending time."""
    rows = landed_messages(messages, landing)
    return arrived_between(rows, as_of - dt.timedelta(hours=hours), as_of)


def batch_layer(messages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Landed message rows ingested before the speed layer's window."""
    return messages.where(F.col("ingested_at") < _ts(as_of - dt.timedelta(hours=hours)))


def merge_layers(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Multiset merge on the nine source fields: a value seen m times in the batch layer
    and s times in the speed layer counts max(m, s) times (``copies``)."""
    fields = list(MESSAGE_FIELDS)
    tagged = (batch.select(*fields, F.lit(1).alias("_b"), F.lit(0).alias("_s"))
              .unionByName(speed.select(*fields, F.lit(0).alias("_b"), F.lit(1).alias("_s"))))
    # Nearly all values are different, so counting them before the shuffle would only fill memory.
    counts = deal_out(tagged, *fields).groupBy(*fields).agg(F.sum("_b").alias("_m"), F.sum("_s").alias("_n"))
    return counts.select(*fields, F.greatest("_m", "_n").cast("bigint").alias("copies"))


def late_aware_report(messages: DataFrame, orders: DataFrame, landing: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Report over everything that arrived by ``as_of``, in two layers that leave no gap: the
    batch layer up to ``hours`` before, that instant included, and the speed layer since.
    Merged rows carry a ``copies`` weight instead of being expanded back into repeated rows."""
    rows = landed_messages(messages, landing)
    merged = merge_layers(arrived_between(rows, None, as_of - dt.timedelta(hours=hours)),
                          arrived_between(rows, as_of - dt.timedelta(hours=hours), as_of))
    return conversation_report(merged, arrived_between(landed_orders(orders, landing), None, as_of), weight="copies")


def report_as_of(messages: DataFrame, orders: DataFrame, landing: DataFrame,
                 as_of: dt.datetime) -> DataFrame:
    """The report as it stood at ``as_of``: only rows arrived by then count."""
    m = arrived_between(landed_messages(messages, landing), None, as_of)
    o = arrived_between(landed_orders(orders, landing), None, as_of)
    return conversation_report(m, o)


def report_history(messages: DataFrame, orders: DataFrame, landing: DataFrame) -> DataFrame:
    """Every version of each order's report row, with the span of time in which it held.

    All records of one instant act together. What an order's row was after each arrival is a
    running merge over its states, so an order takes one row per arrival however many messages
    it has. ``valid_to`` is NULL for the current version.
    """
    keyed = message_keys(landed_messages(messages, landing), ("arrived_at",)).where("order_id is not null")
    states = keyed.groupBy("order_id", "arrived_at").agg(*state_aggregates(), F.count("*").alias("messages"))
    cities = (landed_orders(orders, landing).where("orderId is not null").groupBy(F.col("orderId").alias("order_id"), "arrived_at")
              .agg(F.min("cityCode").alias("city_code"), F.count("*").alias("order_rows")))
    both = states.join(cities, ["order_id", "arrived_at"], "full")
    so_far = Window.partitionBy("order_id").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, 0)
    least = ("first_courier", "first_customer", "started_at", "first_key", "city_code")
    totals = ("n_courier", "n_customer", "messages", "order_rows")
    merged = both.select(
        "order_id", "arrived_at", *[F.min(c).over(so_far).alias(c) for c in least],
        *[F.max(c).over(so_far).alias(c) for c in ("last_at", "last_key")],
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals])
    rows = report_columns(merged.where("messages > 0 and order_rows > 0"), "arrived_at")
    values = F.struct(*[c for c in REPORT_COLUMNS if c != "order_id"])
    by_time = Window.partitionBy("order_id").orderBy("arrived_at")
    # A row that exists goes on existing, so a version ends only where the next one begins.
    changed = (rows.select("order_id", "arrived_at", values.alias("row"), F.lag(values).over(by_time).alias("before"))
               .where("before is null or not (row <=> before)"))
    return changed.select("order_id", F.row_number().over(by_time).cast("long").alias("version"), F.col("arrived_at").alias("valid_from"),
                          F.lead("arrived_at").over(by_time).alias("valid_to"), "row.*")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) at the default moment 2024-01-31 00:00 UTC and 24 hours.

_AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
_SPEED = (f"(SELECT * FROM {sql.ALL_MESSAGES} WHERE arrived_at > {_AS_OF} - INTERVAL 24 HOUR "
          f"AND arrived_at <= {_AS_OF})")
_MERGED = f"""(
  SELECT {sql.MESSAGE_COLUMNS}, greatest(count(*) FILTER (WHERE layer = 'b'),
                                         count(*) FILTER (WHERE layer = 's')) AS copies
  FROM (SELECT {sql.MESSAGE_COLUMNS}, 'b' AS layer FROM chat_messages
        WHERE ingested_at < {_AS_OF} - INTERVAL 24 HOUR
        UNION ALL SELECT {sql.MESSAGE_COLUMNS}, 's' FROM {_SPEED})
  GROUP BY ALL)"""

SPEED_LAYER_SQL = f"SELECT {sql.MESSAGE_COLUMNS}, arrived_at, source_file FROM {_SPEED}"
MERGE_LAYERS_SQL = f"SELECT * FROM {_MERGED}"
_LAYERED = f"""(
  SELECT {sql.MESSAGE_COLUMNS}, greatest(count(*) FILTER (WHERE NOT recent), count(*) FILTER (WHERE recent)) AS copies
  FROM (SELECT *, arrived_at > {_AS_OF} - INTERVAL 24 HOUR AS recent FROM {sql.ALL_MESSAGES} WHERE arrived_at <= {_AS_OF})
  GROUP BY ALL)"""
LATE_AWARE_REPORT_SQL = "SELECT * FROM " + sql.report_over(
    f"(SELECT {sql.MESSAGE_COLUMNS} FROM {_LAYERED}, range(copies))",
    f"(SELECT * FROM {sql.ALL_ORDERS} WHERE arrived_at <= {_AS_OF})")
REPORT_AS_OF_SQL = "SELECT * FROM " + sql.report_over(
    f"(SELECT * FROM {sql.ALL_MESSAGES} WHERE arrived_at <= {_AS_OF})",
    f"(SELECT * FROM {sql.ALL_ORDERS} WHERE arrived_at <= {_AS_OF})")
