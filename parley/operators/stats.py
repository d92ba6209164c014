"""Figures over the report and the messages: per city, day, hour, courier and customer.

Everything here is a grouped aggregation (partial aggregation before the shuffle)
or a bounded top-k; rankings over unbounded sets are cut into buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import sqltext as sql
from parley.functions.text import APP_TYPES, COURIER, CUSTOMER, sender_role
from parley.functions.time import epoch_seconds, parse_sent_time, utc_date, utc_hour
from parley.operators.normalize import normalize_orders
from parley.operators.ranking import ranked

DELAY = "first_response_time_delay_seconds"


def _discrete_percentile(col: str, p: float) -> F.Column:
    """Smallest value with at least ``p`` of the values at or below it."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


def city_daily_stats(report: DataFrame) -> DataFrame:
    """Per city and UTC start date: conversations, messages by side, courier-opened
    conversations and mean first response delay."""
    return report.groupBy("city_code", utc_date("conversation_started_at").alias("conversation_date")) \
        .agg(F.count(F.lit(1)).alias("conversations"),
             F.sum("num_messages_courier").alias("courier_messages"),
             F.sum("num_messages_customer").alias("customer_messages"),
             F.count_if(F.col("first_message_by") == COURIER).alias("courier_opened"),
             F.avg(DELAY).alias("mean_delay_seconds"))


def hourly_message_volume(messages: DataFrame) -> DataFrame:
    """Per UTC hour of sending: messages, by side, and distinct orders chatting."""
    t = parse_sent_time("messageSentTime")
    role = sender_role("senderAppType")
    rows = messages.select(t.alias("t"), role.alias("role"), "orderId").where(F.col("t").isNotNull())
    return rows.groupBy(utc_hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("role") == COURIER).alias("courier_messages"),
        F.count_if(F.col("role") == CUSTOMER).alias("customer_messages"),
        F.count_distinct("orderId").alias("orders"))


def response_delay_by_city(report: DataFrame) -> DataFrame:
    """Exact delay distribution per city: count, mean, median, 90th percentile, max."""
    rows = report.where(F.col(DELAY).isNotNull())
    return rows.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(DELAY).alias("mean_seconds"),
        _discrete_percentile(DELAY, 0.5).cast("bigint").alias("p50_seconds"),
        _discrete_percentile(DELAY, 0.9).cast("bigint").alias("p90_seconds"),
        F.max(DELAY).alias("max_seconds"))


def conversation_duration_stats(report: DataFrame) -> DataFrame:
    """How long conversations last, by the last stage reached."""
    dur = epoch_seconds("last_message_time") - epoch_seconds("conversation_started_at")
    rows = report.select("last_message_order_stage", dur.alias("d")).where(F.col("d").isNotNull())
    return rows.groupBy("last_message_order_stage").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.avg("d").alias("mean_seconds"),
        F.max("d").alias("max_seconds"),
        F.count_if(F.col("d") == 0).alias("single_message"))


def opener_share_by_city(report: DataFrame) -> DataFrame:
    """Who opens conversations per city, and the courier share."""
    by = F.col("first_message_by")
    agg = report.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count_if(by == COURIER).alias("courier_opened"),
        F.count_if(by == CUSTOMER).alias("customer_opened"))
    return agg.select("city_code", "conversations", "courier_opened", "customer_opened",
                      (F.col("conversations") - F.col("courier_opened") - F.col("customer_opened"))
                      .alias("other_opened"),
                      (F.col("courier_opened") / F.col("conversations")).alias("courier_share"))


def unanswered_conversations(report: DataFrame) -> DataFrame:
    """Report rows where one side (or both) never wrote."""
    no_courier = F.col("num_messages_courier") == 0
    no_customer = F.col("num_messages_customer") == 0
    silent = (F.when(no_courier & no_customer, "both").when(no_courier, COURIER)
              .when(no_customer, CUSTOMER))
    return report.where(no_courier | no_customer).select(
        "order_id", "city_code", silent.alias("silent_side"),
        (F.col("num_messages_courier") + F.col("num_messages_customer")).alias("messages"),
        "conversation_started_at", "last_message_time")


def rolling_weekly_conversations(report: DataFrame) -> DataFrame:
    """Per city and start date: conversations that day and in the seven days ending then.

    The window runs over per-day counts, so a city holds one row per calendar day.
    """
    daily = (report.where(F.col("conversation_started_at").isNotNull() & F.col("city_code").isNotNull())
             .groupBy("city_code", utc_date("conversation_started_at").alias("start_date"))
             .agg(F.count(F.lit(1)).alias("conversations")))
    w = (Window.partitionBy("city_code").orderBy(F.unix_date("start_date"))
         .rangeBetween(-6, 0))
    return daily.withColumn("last_7_days", F.sum("conversations").over(w))


def customer_repeat_rate_by_city(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per city: customers chatting there, and those who did so on two or more orders."""
    per_order = (messages.where(F.col("orderId").isNotNull())
                 .groupBy(F.col("orderId").alias("order_id"))
                 .agg(F.min("customerId").alias("customer_id"))
                 .where(F.col("customer_id").isNotNull()))
    cities = normalize_orders(orders).select("order_id", "city_code")
    joined = per_order.join(cities, "order_id", "inner")
    per_customer = joined.groupBy("city_code", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_customer.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"))
    return agg.withColumn("repeat_share", F.col("repeat_customers") / F.col("customers"))


def platform_mix(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Messages per city, side and platform, with the orders involved.

    Messages are first reduced per (order, app type); only that reduced set is joined.
    """
    per = (messages.where(F.col("senderAppType").isin(*APP_TYPES) & F.col("orderId").isNotNull())
           .groupBy(F.col("orderId").alias("order_id"), F.col("senderAppType").alias("app"))
           .agg(F.count(F.lit(1)).alias("n")))
    cities = normalize_orders(orders).select("order_id", "city_code")
    joined = per.join(cities, "order_id", "inner")
    parts = F.split("app", " ")
    return joined.groupBy("city_code", parts[0].alias("role"), parts[1].alias("platform")).agg(
        F.sum("n").alias("messages"), F.count_distinct("order_id").alias("orders"))


def courier_workload(messages: DataFrame) -> DataFrame:
    """Per courier: orders, messages, messages the courier sent, active UTC days."""
    t = parse_sent_time("messageSentTime")
    rows = messages.where(F.col("courierId").isNotNull()).select(
        F.col("courierId").alias("courier_id"), "orderId",
        sender_role("senderAppType").alias("role"), utc_date(t).alias("d"))
    return rows.groupBy("courier_id").agg(
        F.count_distinct("orderId").alias("orders"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("role") == COURIER).alias("courier_messages"),
        F.count_distinct("d").alias("active_days"))


def customer_activity(messages: DataFrame) -> DataFrame:
    """Per customer: orders, messages, messages the customer wrote, first and last time."""
    t = parse_sent_time("messageSentTime")
    rows = messages.where(F.col("customerId").isNotNull()).select(
        F.col("customerId").alias("customer_id"), "orderId",
        sender_role("senderAppType").alias("role"), t.alias("t"))
    return rows.groupBy("customer_id").agg(
        F.count_distinct("orderId").alias("orders"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("role") == CUSTOMER).alias("customer_messages"),
        F.min("t").alias("first_message_at"),
        F.max("t").alias("last_message_at"))


def courier_reply_sla(messages: DataFrame, report: DataFrame, target_seconds: int = 1800) -> DataFrame:
    """Per courier and start date: how many customers who wrote first had an answer within
    ``target_seconds``. A conversation never answered counts as missed."""
    couriers = (messages.where("orderId is not null").groupBy(F.col("orderId").alias("order_id"))
                .agg(F.min("courierId").alias("courier_id")))
    delay = F.col("first_response_time_delay_seconds")
    opened = F.coalesce(F.col("first_message_by") == CUSTOMER, F.lit(False))
    counts = (report.join(couriers, "order_id").groupBy("courier_id", utc_date("conversation_started_at").alias("conversation_date"))
              .agg(F.count("*").alias("conversations"), F.count_if(opened).alias("customer_opened"),
                   F.count_if(opened & delay.isNotNull()).alias("replied"), F.count_if(opened & (delay <= target_seconds)).alias("within_target")))
    return counts.withColumn("share_within_target", F.try_divide("within_target", "customer_opened"))


def top_slowest_responses(report: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` orders with the longest first response delay, ranked.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so only
    ``k`` rows per partition move; the rank is numbered over those ``k`` rows.
    """
    top = (report.where(F.col(DELAY).isNotNull())
           .select("order_id", "city_code", DELAY, "first_message_by")
           .orderBy(F.col(DELAY).desc(), F.col("order_id").asc()).limit(k))
    w = Window.orderBy(F.col(DELAY).desc(), F.col("order_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "order_id", "city_code", DELAY,
                      "first_message_by")


def top_couriers_per_city(messages: DataFrame, orders: DataFrame, k: int = 5,
                          salt_buckets: int = 64) -> DataFrame:
    """In each city, the ``k`` couriers who chatted about the most orders.

    Top-k runs twice: first within (city, courier hash bucket), so a large city is
    spread over many tasks, then over the at most ``k`` × buckets survivors per city.
    """
    pairs = (messages.where(F.col("courierId").isNotNull() & F.col("orderId").isNotNull())
             .select(F.col("orderId").alias("order_id"), F.col("courierId").alias("courier_id"))
             .distinct())
    cities = normalize_orders(orders).select("order_id", "city_code")
    counts = pairs.join(cities, "order_id", "inner").groupBy("city_code", "courier_id") \
        .agg(F.count(F.lit(1)).alias("orders"))
    order = [F.col("orders").desc(), F.col("courier_id").asc()]
    bucket = F.pmod(F.xxhash64("courier_id"), F.lit(salt_buckets))
    w1 = Window.partitionBy("city_code", "_bucket").orderBy(*order)
    local = (counts.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k))
    w2 = Window.partitionBy("city_code").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
            .select("city_code", "rank", "courier_id", "orders"))


def hot_orders(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` orders with the most message rows and their share of all rows."""
    per = messages.groupBy(F.col("orderId").alias("order_id")).agg(F.count(F.lit(1)).alias("messages"))
    total = per.agg(F.sum("messages")).scalar()
    top = (per.where(F.col("order_id").isNotNull())
           .orderBy(F.col("messages").desc(), F.col("order_id").asc()).limit(k))
    w = Window.orderBy(F.col("messages").desc(), F.col("order_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "order_id", "messages",
                      (F.col("messages") / total).alias("share"))


def report_rollup_city_stage(report: DataFrame) -> DataFrame:
    """Totals by city and last stage, with per-city subtotals and a grand total."""
    rolled = report.rollup("city_code", "last_message_order_stage").agg(
        F.count(F.lit(1)).alias("conversations"),
        (F.sum("num_messages_courier") + F.sum("num_messages_customer")).alias("messages"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "city_stage").when(F.col("_gid") == 1, "city").otherwise("total")
    return rolled.select(level.alias("level"), "city_code", "last_message_order_stage",
                         "conversations", "messages")


def report_invariant_check(report: DataFrame) -> DataFrame:
    """Violations of the report's internal laws, one row per law."""
    a, b = F.col("first_courier_message"), F.col("first_customer_message")
    start, end = F.col("conversation_started_at"), F.col("last_message_time")
    least = F.least(a, b)
    start_before_end = F.coalesce(start > end, F.lit(False))
    start_is_first = least.isNotNull() & ~F.coalesce(start == least, F.lit(False))

    def zero_iff_null(n: str, first: F.Column) -> F.Column:
        return (F.col(n) == 0) != first.isNull()

    zero_null = zero_iff_null("num_messages_courier", a) | zero_iff_null("num_messages_customer", b)
    gap = F.abs(epoch_seconds(a) - epoch_seconds(b))
    d = F.col(DELAY)
    delay_bad = F.when(a.isNull() | b.isNull(), d.isNotNull()).otherwise(
        ~F.coalesce(d == gap, F.lit(False)))
    agg = report.agg(F.count_if(start_before_end).alias("start_before_end"),
                     F.count_if(start_is_first).alias("start_is_first"),
                     F.count_if(zero_null).alias("zero_iff_null"),
                     F.count_if(delay_bad).alias("delay_matches"))
    laws = ["start_before_end", "start_is_first", "zero_iff_null", "delay_matches"]
    return agg.select(F.explode(F.array(*[F.struct(F.lit(n).alias("law"), F.col(n).alias("violations"))
                                          for n in laws])).alias("r")).select("r.*")


def courier_delay_ranking(messages: DataFrame, report: DataFrame, min_orders: int = 20) -> DataFrame:
    """Couriers with at least ``min_orders`` delayed conversations, ranked by median
    delay then courier id. Couriers are sorted by minute of median delay, in parallel."""
    couriers = (messages.where(F.col("orderId").isNotNull())
                .groupBy(F.col("orderId").alias("order_id"))
                .agg(F.min("courierId").alias("courier_id"))
                .where(F.col("courier_id").isNotNull()))
    rows = report.where(F.col(DELAY).isNotNull()).select("order_id", DELAY).join(couriers, "order_id")
    per = rows.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _discrete_percentile(DELAY, 0.5).cast("bigint").alias("median_seconds"))
    minute = F.floor(F.col("median_seconds") / 60)
    places = ranked(per.where(F.col("orders") >= min_orders), F.lit(0), minute, ["median_seconds", "courier_id"])
    return places.select(F.col("rank").cast("int").alias("rank"), "courier_id", "orders", "median_seconds")


def late_arrival_lag(all_messages: DataFrame) -> DataFrame:
    """Per UTC sending date: timed messages, those over 1 h and over 24 h late, worst lag.

    ``all_messages`` carries ``arrived_at`` (landed tables and drop records together).
    """
    t = parse_sent_time("messageSentTime")
    rows = all_messages.select(t.alias("t"), "arrived_at").where(F.col("t").isNotNull())
    lag = epoch_seconds("arrived_at") - epoch_seconds("t")
    return rows.groupBy(utc_date("t").alias("sent_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag > 3600).alias("late_1h"),
        F.count_if(lag > 86400).alias("late_24h"),
        F.max(lag).alias("max_lag_seconds"))


def orders_arriving_after_messages(all_messages: DataFrame, all_orders: DataFrame) -> DataFrame:
    """Orders whose order row arrived after their first message had landed."""
    m = all_messages.where(F.col("orderId").isNotNull()).groupBy(F.col("orderId").alias("order_id")) \
        .agg(F.min("arrived_at").alias("first_message_arrival"))
    o = all_orders.where(F.col("orderId").isNotNull()).groupBy(F.col("orderId").alias("order_id")) \
        .agg(F.min("arrived_at").alias("order_arrival"))
    j = m.join(o, "order_id").where(F.col("order_arrival") > F.col("first_message_arrival"))
    return j.select("order_id", "first_message_arrival", "order_arrival",
                    (epoch_seconds("order_arrival") - epoch_seconds("first_message_arrival"))
                    .alias("wait_seconds"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the figures above; ``sql.REPORT`` is the report subquery.

CITY_DAILY_STATS_SQL = f"""
SELECT city_code, {sql.utc_date('conversation_started_at')} AS conversation_date,
       count(*) AS conversations, sum(num_messages_courier) AS courier_messages,
       sum(num_messages_customer) AS customer_messages,
       count(*) FILTER (WHERE first_message_by = 'Courier') AS courier_opened,
       avg(first_response_time_delay_seconds) AS mean_delay_seconds
FROM {sql.REPORT} GROUP BY ALL"""

HOURLY_MESSAGE_VOLUME_SQL = f"""
SELECT {sql.utc_hour('t')} AS hour, count(*) AS messages,
       count(*) FILTER (WHERE role = 'Courier') AS courier_messages,
       count(*) FILTER (WHERE role = 'Customer') AS customer_messages,
       count(DISTINCT orderId) AS orders
FROM (SELECT {sql.t()} AS t, {sql.role()} AS role, orderId FROM chat_messages)
WHERE t IS NOT NULL GROUP BY ALL"""

RESPONSE_DELAY_BY_CITY_SQL = f"""
SELECT city_code, count(*) AS orders, avg(d) AS mean_seconds,
       quantile_disc(d, 0.5) AS p50_seconds, quantile_disc(d, 0.9) AS p90_seconds,
       max(d) AS max_seconds
FROM (SELECT city_code, first_response_time_delay_seconds AS d FROM {sql.REPORT})
WHERE d IS NOT NULL GROUP BY city_code"""

CONVERSATION_DURATION_STATS_SQL = f"""
SELECT last_message_order_stage, count(*) AS conversations, avg(d) AS mean_seconds,
       max(d) AS max_seconds, count(*) FILTER (WHERE d = 0) AS single_message
FROM (SELECT last_message_order_stage,
             {sql.epoch('last_message_time')} - {sql.epoch('conversation_started_at')} AS d
      FROM {sql.REPORT})
WHERE d IS NOT NULL GROUP BY last_message_order_stage"""

OPENER_SHARE_BY_CITY_SQL = f"""
SELECT city_code, count(*) AS conversations,
       count(*) FILTER (WHERE first_message_by = 'Courier') AS courier_opened,
       count(*) FILTER (WHERE first_message_by = 'Customer') AS customer_opened,
       count(*) FILTER (WHERE first_message_by IS NULL
                        OR first_message_by NOT IN ('Courier', 'Customer')) AS other_opened,
       (count(*) FILTER (WHERE first_message_by = 'Courier')) / count(*) AS courier_share
FROM {sql.REPORT} GROUP BY city_code"""

UNANSWERED_CONVERSATIONS_SQL = f"""
SELECT order_id, city_code,
       CASE WHEN num_messages_courier = 0 AND num_messages_customer = 0 THEN 'both'
            WHEN num_messages_courier = 0 THEN 'Courier' ELSE 'Customer' END AS silent_side,
       num_messages_courier + num_messages_customer AS messages,
       conversation_started_at, last_message_time
FROM {sql.REPORT} WHERE num_messages_courier = 0 OR num_messages_customer = 0"""

ROLLING_WEEKLY_CONVERSATIONS_SQL = f"""
WITH d AS (
  SELECT city_code, {sql.utc_date('conversation_started_at')} AS start_date, count(*) AS conversations
  FROM {sql.REPORT} WHERE conversation_started_at IS NOT NULL AND city_code IS NOT NULL
  GROUP BY ALL
)
SELECT a.city_code, a.start_date, a.conversations,
       (SELECT sum(b.conversations) FROM d b WHERE b.city_code = a.city_code
          AND b.start_date BETWEEN a.start_date - INTERVAL 6 DAY AND a.start_date) AS last_7_days
FROM d a"""

CUSTOMER_REPEAT_RATE_BY_CITY_SQL = """
WITH c AS (
  SELECT orderId AS order_id, min(customerId) AS customer_id
  FROM chat_messages WHERE orderId IS NOT NULL GROUP BY orderId
), o AS (
  SELECT orderId AS order_id, min(cityCode) AS city_code FROM delivery_orders
  WHERE orderId IS NOT NULL GROUP BY orderId
), per AS (
  SELECT o.city_code, c.customer_id, count(*) AS n
  FROM c JOIN o USING (order_id) WHERE c.customer_id IS NOT NULL GROUP BY ALL
)
SELECT city_code, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_share
FROM per GROUP BY city_code"""

PLATFORM_MIX_SQL = """
WITH o AS (
  SELECT orderId AS order_id, min(cityCode) AS city_code FROM delivery_orders
  WHERE orderId IS NOT NULL GROUP BY orderId
)
SELECT o.city_code, split_part(m.senderAppType, ' ', 1) AS role,
       split_part(m.senderAppType, ' ', 2) AS platform, count(*) AS messages,
       count(DISTINCT m.orderId) AS orders
FROM chat_messages m JOIN o ON o.order_id = m.orderId
WHERE m.senderAppType IN ('Customer iOS', 'Customer Android', 'Courier iOS', 'Courier Android')
GROUP BY ALL"""

COURIER_WORKLOAD_SQL = f"""
SELECT courierId AS courier_id, count(DISTINCT orderId) AS orders, count(*) AS messages,
       count(*) FILTER (WHERE {sql.role()} = 'Courier') AS courier_messages,
       count(DISTINCT {sql.utc_date(sql.t())}) AS active_days
FROM chat_messages WHERE courierId IS NOT NULL GROUP BY courierId"""

CUSTOMER_ACTIVITY_SQL = f"""
SELECT customerId AS customer_id, count(DISTINCT orderId) AS orders, count(*) AS messages,
       count(*) FILTER (WHERE {sql.role()} = 'Customer') AS customer_messages,
       min({sql.t()}) AS first_message_at, max({sql.t()}) AS last_message_at
FROM chat_messages WHERE customerId IS NOT NULL GROUP BY customerId"""

TOP_SLOWEST_RESPONSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first_response_time_delay_seconds DESC, order_id) AS INTEGER) AS rank,
       order_id, city_code, first_response_time_delay_seconds, first_message_by
FROM {sql.REPORT} WHERE first_response_time_delay_seconds IS NOT NULL
ORDER BY first_response_time_delay_seconds DESC, order_id LIMIT 100"""

TOP_COURIERS_PER_CITY_SQL = """
WITH o AS (
  SELECT orderId AS order_id, min(cityCode) AS city_code FROM delivery_orders
  WHERE orderId IS NOT NULL GROUP BY orderId
), c AS (
  SELECT o.city_code, m.courierId AS courier_id, count(DISTINCT m.orderId) AS orders
  FROM chat_messages m JOIN o ON o.order_id = m.orderId
  WHERE m.courierId IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY city_code ORDER BY orders DESC, courier_id) AS rank FROM c
)
SELECT city_code, CAST(rank AS INTEGER) AS rank, courier_id, orders FROM r WHERE rank <= 5"""

HOT_ORDERS_SQL = """
WITH per AS (SELECT orderId AS order_id, count(*) AS messages FROM chat_messages
             WHERE orderId IS NOT NULL GROUP BY orderId)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, order_id) AS INTEGER) AS rank, order_id, messages,
       messages / (SELECT count(*) FROM chat_messages) AS share
FROM per ORDER BY messages DESC, order_id LIMIT 20"""

REPORT_ROLLUP_CITY_STAGE_SQL = f"""
SELECT CASE grouping(city_code, last_message_order_stage) WHEN 0 THEN 'city_stage'
            WHEN 1 THEN 'city' ELSE 'total' END AS level,
       city_code, last_message_order_stage, count(*) AS conversations,
       sum(num_messages_courier) + sum(num_messages_customer) AS messages
FROM {sql.REPORT} GROUP BY ROLLUP (city_code, last_message_order_stage)"""

REPORT_INVARIANT_CHECK_SQL = f"""
WITH r AS (SELECT * FROM {sql.REPORT}),
laws AS (
  SELECT
    count(*) FILTER (WHERE conversation_started_at > last_message_time) AS start_before_end,
    count(*) FILTER (WHERE least(first_courier_message, first_customer_message) IS NOT NULL
        AND NOT coalesce(conversation_started_at = least(first_courier_message, first_customer_message), false))
      AS start_is_first,
    count(*) FILTER (WHERE (num_messages_courier = 0) <> (first_courier_message IS NULL)
        OR (num_messages_customer = 0) <> (first_customer_message IS NULL)) AS zero_iff_null,
    count(*) FILTER (WHERE CASE WHEN first_courier_message IS NULL OR first_customer_message IS NULL
        THEN first_response_time_delay_seconds IS NOT NULL
        ELSE NOT coalesce(first_response_time_delay_seconds =
            abs({sql.epoch('first_courier_message')} - {sql.epoch('first_customer_message')}), false) END)
      AS delay_matches
  FROM r
)
SELECT law, violations FROM (UNPIVOT laws ON COLUMNS(*) INTO NAME law VALUE violations)"""

COURIER_DELAY_RANKING_SQL = f"""
WITH c AS (
  SELECT orderId AS order_id, min(courierId) AS courier_id FROM chat_messages
  WHERE orderId IS NOT NULL GROUP BY orderId
), per AS (
  SELECT c.courier_id, count(*) AS orders, quantile_disc(r.first_response_time_delay_seconds, 0.5) AS median_seconds
  FROM {sql.REPORT} r JOIN c USING (order_id)
  WHERE r.first_response_time_delay_seconds IS NOT NULL AND c.courier_id IS NOT NULL
  GROUP BY c.courier_id HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY median_seconds, courier_id) AS INTEGER) AS rank,
       courier_id, orders, median_seconds FROM per"""

LATE_ARRIVAL_LAG_SQL = f"""
SELECT {sql.utc_date('t')} AS sent_date, count(*) AS messages,
       count(*) FILTER (WHERE lag > 3600) AS late_1h, count(*) FILTER (WHERE lag > 86400) AS late_24h,
       max(lag) AS max_lag_seconds
FROM (SELECT {sql.t()} AS t, {sql.epoch('arrived_at')} - {sql.epoch(sql.t())} AS lag
      FROM {sql.ALL_MESSAGES})
WHERE t IS NOT NULL GROUP BY ALL"""

ORDERS_ARRIVING_AFTER_MESSAGES_SQL = f"""
WITH m AS (SELECT orderId AS order_id, min(arrived_at) AS first_message_arrival
           FROM {sql.ALL_MESSAGES} WHERE orderId IS NOT NULL GROUP BY orderId),
o AS (SELECT orderId AS order_id, min(arrived_at) AS order_arrival
      FROM {sql.ALL_ORDERS} WHERE orderId IS NOT NULL GROUP BY orderId)
SELECT order_id, first_message_arrival, order_arrival,
       {sql.epoch('order_arrival')} - {sql.epoch('first_message_arrival')} AS wait_seconds
FROM m JOIN o USING (order_id) WHERE order_arrival > first_message_arrival"""


def response_delay_by_city_group(report: DataFrame, cities: DataFrame) -> DataFrame:
    """First response delay by city group (mainland / islands; NULL for a city code not
    in the list) and by who opened: conversations, mean, median and maximum delay.

    The city list is a fixed reference table joined with a broadcast hint.
    """
    groups = cities.select(F.col("city_code").alias("_code"), "city_group").distinct()
    rows = (report.where(F.col(DELAY).isNotNull())
            .join(F.broadcast(groups), F.col("city_code") == F.col("_code"), "left"))
    return rows.groupBy("city_group", "first_message_by").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.avg(DELAY).alias("mean_seconds"),
        _discrete_percentile(DELAY, 0.5).cast("bigint").alias("p50_seconds"),
        F.max(DELAY).alias("max_seconds"))


RESPONSE_DELAY_BY_CITY_GROUP_SQL = f"""
SELECT c.city_group, r.first_message_by, count(*) AS conversations,
       avg(r.first_response_time_delay_seconds) AS mean_seconds,
       quantile_disc(r.first_response_time_delay_seconds, 0.5) AS p50_seconds,
       max(r.first_response_time_delay_seconds) AS max_seconds
FROM {sql.REPORT} r LEFT JOIN city_codes c ON c.city_code = r.city_code
WHERE r.first_response_time_delay_seconds IS NOT NULL
GROUP BY ALL"""

COURIER_REPLY_SLA_SQL = f"""
WITH c AS (SELECT orderId AS order_id, min(courierId) AS courier_id FROM chat_messages WHERE orderId IS NOT NULL GROUP BY orderId),
g AS (
  SELECT courier_id, {sql.utc_date('conversation_started_at')} AS conversation_date, count(*) AS conversations,
         count(*) FILTER (WHERE first_message_by = 'Customer') AS customer_opened,
         count(*) FILTER (WHERE first_message_by = 'Customer' AND first_response_time_delay_seconds IS NOT NULL) AS replied,
         count(*) FILTER (WHERE first_message_by = 'Customer' AND first_response_time_delay_seconds <= 1800) AS within_target
  FROM {sql.REPORT} JOIN c USING (order_id) GROUP BY ALL)
SELECT *, within_target / nullif(customer_opened, 0) AS share_within_target FROM g"""
