"""Approximate answers in bounded memory for very large histories, and sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.time import parse_sent_time, utc_date
from parley.operators.normalize import normalize_orders
from parley.operators.ranking import ranked

DELAY = "first_response_time_delay_seconds"


def approx_delay_percentiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: exact count of delayed conversations and approximate p50 / p90 / p99.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank error
    is at most n / ``accuracy``, and every answer is a value present in the data.
    """
    rows = report.where(F.col(DELAY).isNotNull())
    agg = rows.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(DELAY, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("city_code", "orders", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in
                                               enumerate(["p50_seconds", "p90_seconds", "p99_seconds"])])


def approx_distinct_customers_by_city(messages: DataFrame, orders: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """Per city and UTC sending date: HyperLogLog++ estimate of distinct customers
    (relative standard deviation ``rsd``) and the exact message count.

    Messages are counted per order, customer and date before they meet the order's city, so an
    order with very many messages joins as a few rows."""
    t = parse_sent_time("messageSentTime")
    rows = (messages.where(F.col("customerId").isNotNull() & F.col("orderId").isNotNull())
            .select(F.col("orderId").alias("order_id"), "customerId", utc_date(t).alias("sent_date"))
            .where(F.col("sent_date").isNotNull())
            .groupBy("order_id", "customerId", "sent_date").agg(F.count(F.lit(1)).alias("messages")))
    cities = normalize_orders(orders).select("order_id", "city_code")
    return rows.join(cities, "order_id").groupBy("city_code", "sent_date").agg(
        F.approx_count_distinct("customerId", rsd).alias("customers"),
        F.sum("messages").alias("messages"))


def approx_distinct_couriers_by_day(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC sending date: estimated distinct couriers and exact message count."""
    t = parse_sent_time("messageSentTime")
    rows = (messages.where(F.col("courierId").isNotNull())
            .select("courierId", utc_date(t).alias("sent_date"))
            .where(F.col("sent_date").isNotNull()))
    return rows.groupBy("sent_date").agg(F.approx_count_distinct("courierId", rsd).alias("couriers"),
                                         F.count(F.lit(1)).alias("messages"))


def approx_heavy_orders(messages: DataFrame, share: float = 0.01, counters: int = 10000) -> DataFrame:
    """Orders holding at least ``share`` of all message rows, found in one bounded-memory
    pass, with estimated counts.

    ``approx_top_k`` tracks at most ``counters`` orders per task and errs by less than
    4 / ``counters`` of all rows. The cut-off sits at three quarters of ``share``: every order
    at ``share`` or above is reported and none below half of it.
    """
    most = math.ceil(2 / share)
    found = messages.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(orderId, {most}, {counters})").alias("top"))
    each = found.select("rows", F.explode("top").alias("top")).select("rows", F.col("top.item").alias("order_id"), F.col("top.count").alias("messages"))
    return each.where(F.col("order_id").isNotNull() & (F.col("messages") >= F.lit(0.75 * share) * F.col("rows"))).select("order_id", "messages")


def sample_conversations_by_city(report: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A stratified sample: in each city, the round(``fraction`` × rows) report rows with
    the smallest seeded hash of their order id, each row at most once.

    The hash makes the choice repeatable for the same seed and input however the data
    is partitioned. Each city is ranked in 4,096 parts by the hash's first bits, so a city
    holding most of the rows is still spread over many tasks.
    """
    keyed = report.withColumn("_u", F.xxhash64(F.lit(seed), F.col("order_id")))
    places = ranked(keyed, F.col("city_code"), F.shiftright("_u", 52), ["_u", "order_id"], "_rank")
    sizes = report.groupBy(F.col("city_code").alias("_city")).agg(F.count(F.lit(1)).alias("_n"))
    joined = places.join(sizes, places["city_code"].eqNullSafe(sizes["_city"]))
    kept = joined.where(F.col("_rank") <= F.round(F.col("_n") * F.lit(fraction)))
    return kept.select(*report.columns)
