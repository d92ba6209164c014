"""Per-order sequences in time order: stage changes, reply turns, gaps, and
per-courier overlap of open conversations.

One order can hold a large share of all messages, so no window covers a whole order.
Windows run within an order's hours (a courier's days), each of which becomes a few
summary rows; a second window over these summaries joins each hour to the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import sqltext as sql
from parley.functions.text import sender_role, sender_type
from parley.functions.time import epoch_seconds, parse_sent_time
from parley.session import deal_out

HOUR, DAY = 3600, 86400


def _span(t: Column | str, seconds: int) -> Column:
    """Number of the hour or day that an instant lies in."""
    return F.floor(epoch_seconds(t) / F.lit(seconds)).cast("bigint")


def transitions(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """How often each value follows each other one within a group: (group, before, after, pairs).

    ``order`` starts with a timestamp; ``value`` is never null. A group's first row counts as a
    pair whose ``before`` is null, so the pairs of a group add up to its rows.
    """
    hour = Window.partitionBy(group, "hour").orderBy(*order)
    steps = deal_out(rows.withColumn("hour", _span(order[0], HOUR)), group, "hour").select(
        group, "hour", F.lag(value).over(hour).alias("before"), F.col(value).alias("after"),
        F.when(F.lead(value).over(hour).isNull(), F.col(value)).alias("closing"))
    counted = steps.groupBy(group, "hour", "before", "after").agg(
        F.count(F.lit(1)).alias("pairs"), F.max("closing").alias("closing"))
    earlier = Window.partitionBy(group).orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    joined = deal_out(counted, group).withColumn("before", F.coalesce("before", F.last("closing", ignorenulls=True).over(earlier)))
    return joined.select(group, "before", "after", "pairs")


def _stage_transitions(messages: DataFrame, stages: DataFrame) -> DataFrame:
    """Transitions between (rank, stage) pairs, over messages with a time and a known stage."""
    known = stages.select(F.col("stage").alias("orderStage"), "stage_rank")
    rows = (messages.where(F.col("orderId").isNotNull())
            .select(F.col("orderId").alias("order_id"), parse_sent_time("messageSentTime").alias("t"),
                    sender_type("senderAppType").alias("sender_type"), "orderStage")
            .where(F.col("t").isNotNull())
            .join(F.broadcast(known), "orderStage")
            .withColumn("at", F.struct(F.col("stage_rank").alias("rank"), F.col("orderStage").alias("stage"))))
    return transitions(rows, "order_id", ["t", "stage_rank", "sender_type", "orderStage"], "at")


def stage_regressions(messages: DataFrame, stages: DataFrame) -> DataFrame:
    """Orders whose stage rank drops between consecutive messages, with how often."""
    drops = F.when(F.col("before.rank") > F.col("after.rank"), F.col("pairs")).otherwise(0)
    per = _stage_transitions(messages, stages).groupBy("order_id").agg(
        F.sum(drops).alias("regressions"), F.sum("pairs").alias("messages"))
    return per.where(F.col("regressions") > 0)


def stage_transition_counts(messages: DataFrame, stages: DataFrame) -> DataFrame:
    """Stage-to-stage transitions between consecutive messages, over all orders."""
    return (_stage_transitions(messages, stages).where(F.col("before").isNotNull())
            .groupBy(F.col("before.stage").alias("from_stage"), F.col("after.stage").alias("to_stage"))
            .agg(F.sum("pairs").alias("pairs")))


def reply_turns(messages: DataFrame) -> DataFrame:
    """Per order: timed messages with a role, switches between roles, and runs per role."""
    rows = (messages.where(F.col("orderId").isNotNull())
            .select(F.col("orderId").alias("order_id"),
                    parse_sent_time("messageSentTime").alias("t"),
                    sender_role("senderAppType").alias("role"))
            .where(F.col("t").isNotNull() & F.col("role").isNotNull()))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("pairs")).otherwise(0))

    new_run = ~F.col("before").eqNullSafe(F.col("after"))
    return transitions(rows, "order_id", ["t", "role"], "role").groupBy("order_id").agg(
        F.sum("pairs").alias("messages"),
        total(F.col("before") != F.col("after")).alias("turns"),
        total(new_run & (F.col("after") == "Courier")).alias("courier_runs"),
        total(new_run & (F.col("after") == "Customer")).alias("customer_runs"))


def message_gap_stats(messages: DataFrame) -> DataFrame:
    """Per order: timed messages, mean gap (span over gaps) and the longest gap."""
    t = parse_sent_time("messageSentTime")
    rows = (messages.where(F.col("orderId").isNotNull())
            .select(F.col("orderId").alias("order_id"), epoch_seconds(t).alias("s"), _span(t, HOUR).alias("hour"))
            .where(F.col("s").isNotNull()))
    gap = F.col("s") - F.lag("s").over(Window.partitionBy("order_id", "hour").orderBy("s"))
    hours = rows.withColumn("gap", gap).groupBy("order_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("s").alias("lo"), F.max("s").alias("hi"), F.max("gap").alias("gap"))
    between = F.col("lo") - F.lag("hi").over(Window.partitionBy("order_id").orderBy("hour"))
    per = hours.withColumn("gap", F.greatest("gap", between)).groupBy("order_id").agg(
        F.sum("n").alias("timed_messages"), (F.max("hi") - F.min("lo")).alias("span"), F.max("gap").alias("gap"))
    n = F.col("timed_messages")
    return per.select("order_id", "timed_messages",
                      F.when(n > 1, F.col("span") / (n - 1)).alias("mean_gap_seconds"),
                      F.col("gap").alias("max_gap_seconds"))


def courier_intervals(messages: DataFrame) -> DataFrame:
    """Per order: its courier (least courier id) and [first, last] message time."""
    t = parse_sent_time("messageSentTime")
    return (messages.where(F.col("orderId").isNotNull())
            .groupBy(F.col("orderId").alias("order_id"))
            .agg(F.min("courierId").alias("courier_id"),
                 F.min(t).alias("start"), F.max(t).alias("end"))
            .where(F.col("courier_id").isNotNull() & F.col("start").isNotNull()))


def courier_peak_concurrency(messages: DataFrame) -> DataFrame:
    """Per courier: the most conversations open at one instant and when that first
    happened. Closed intervals: an opening at the instant another closes overlaps it.

    Openings count +1 and closings -1, openings first at equal times. Each day yields its
    peak over the conversations that were open when it began.
    """
    iv = courier_intervals(messages)
    events = iv.select("courier_id", F.explode(F.array(
        F.struct(F.col("start").alias("ts"), F.lit(1).alias("delta")),
        F.struct(F.col("end").alias("ts"), F.lit(-1).alias("delta")))).alias("e")) \
        .select("courier_id", "e.ts", "e.delta", _span("e.ts", DAY).alias("day"))
    within = (Window.partitionBy("courier_id", "day").orderBy("ts", F.desc("delta"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = events.withColumn("open", F.sum("delta").over(within)).groupBy("courier_id", "day").agg(
        F.count_if(F.col("delta") == 1).alias("orders"), F.sum("delta").alias("change"),
        F.min(F.struct((-F.col("open")).alias("fewer"), "ts")).alias("peak"))
    earlier = Window.partitionBy("courier_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = days.select("courier_id", "orders", F.struct((F.col("peak.fewer") - opened).alias("fewer"), "peak.ts").alias("peak"))
    return peaks.groupBy("courier_id").agg(F.sum("orders").alias("orders"), F.min("peak").alias("peak")).select(
        "courier_id", "orders", (-F.col("peak.fewer")).alias("peak_open"), F.col("peak.ts").alias("peak_at"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), with plain windows per order.

_STAGE_SEQ = f"""
  SELECT m.orderId AS order_id, {sql.t('m.messageSentTime')} AS t, s.stage_rank AS rank,
         {sql.sender_type('m.senderAppType')} AS st, m.orderStage AS stage
  FROM chat_messages m JOIN order_stages s ON s.stage = m.orderStage
  WHERE m.orderId IS NOT NULL AND {sql.t('m.messageSentTime')} IS NOT NULL"""

_STAGE_PAIRS = f"""
  SELECT *, lag(rank) OVER w AS prev_rank, lag(stage) OVER w AS prev_stage,
         row_number() OVER w > 1 AS has_prev
  FROM ({_STAGE_SEQ})
  WINDOW w AS (PARTITION BY order_id ORDER BY t, rank, st NULLS FIRST, stage NULLS FIRST)"""

STAGE_REGRESSIONS_SQL = f"""
SELECT order_id, count(*) FILTER (WHERE prev_rank > rank) AS regressions, count(*) AS messages
FROM ({_STAGE_PAIRS}) GROUP BY order_id HAVING count(*) FILTER (WHERE prev_rank > rank) > 0"""

STAGE_TRANSITION_COUNTS_SQL = f"""
SELECT prev_stage AS from_stage, stage AS to_stage, count(*) AS pairs
FROM ({_STAGE_PAIRS}) WHERE has_prev GROUP BY ALL"""

REPLY_TURNS_SQL = f"""
WITH r AS (
  SELECT orderId AS order_id, {sql.t()} AS t, {sql.role()} AS role FROM chat_messages
  WHERE orderId IS NOT NULL
), p AS (
  SELECT *, lag(role) OVER (PARTITION BY order_id ORDER BY t, role) AS prev_role
  FROM r WHERE t IS NOT NULL AND role IS NOT NULL
)
SELECT order_id, count(*) AS messages,
       count(*) FILTER (WHERE prev_role IS NOT NULL AND prev_role <> role) AS turns,
       count(*) FILTER (WHERE role = 'Courier' AND (prev_role IS NULL OR prev_role <> role)) AS courier_runs,
       count(*) FILTER (WHERE role = 'Customer' AND (prev_role IS NULL OR prev_role <> role)) AS customer_runs
FROM p GROUP BY order_id"""

MESSAGE_GAP_STATS_SQL = f"""
WITH r AS (
  SELECT orderId AS order_id, {sql.epoch(sql.t())} AS s FROM chat_messages WHERE orderId IS NOT NULL
), p AS (
  SELECT *, s - lag(s) OVER (PARTITION BY order_id ORDER BY s) AS gap FROM r WHERE s IS NOT NULL
)
SELECT order_id, count(*) AS timed_messages,
       CASE WHEN count(*) > 1 THEN (max(s) - min(s)) / (count(*) - 1) END AS mean_gap_seconds,
       CASE WHEN count(*) > 1 THEN max(gap) END AS max_gap_seconds
FROM p GROUP BY order_id"""

COURIER_PEAK_CONCURRENCY_SQL = f"""
WITH iv AS (
  SELECT orderId, min(courierId) AS courier_id, min({sql.t()}) AS s, max({sql.t()}) AS e
  FROM chat_messages WHERE orderId IS NOT NULL GROUP BY orderId
), ev AS (
  SELECT courier_id, s AS ts, 1 AS delta FROM iv WHERE courier_id IS NOT NULL AND s IS NOT NULL
  UNION ALL
  SELECT courier_id, e, -1 FROM iv WHERE courier_id IS NOT NULL AND s IS NOT NULL
), run AS (
  SELECT *, sum(delta) OVER (PARTITION BY courier_id ORDER BY ts, -delta
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open
  FROM ev
)
SELECT courier_id, count(*) FILTER (WHERE delta = 1) AS orders, max(open) AS peak_open,
       arg_min(ts, struct_pack(o := -open, t := ts)) AS peak_at
FROM run GROUP BY courier_id"""
