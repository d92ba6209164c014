"""Sequences, ranks and joins are exact where one group holds a large share of the rows
and spans many hours."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parley.operators import sequences
from parley.operators.joins import hot_keys, join_hot
from parley.operators.ranking import ranked
from parley.plans import incremental, layers

MESSAGES = "orderId long, messageSentTime string, senderAppType string, orderStage string, courierId long"


@pytest.fixture(scope="module")
def messages(spark):
    rng, start, rows = random.Random(3), dt.datetime(2024, 1, 1), []
    for _ in range(1500):
        order = 1 if rng.random() < 0.4 else rng.randint(2, 40)
        t = start + dt.timedelta(seconds=rng.randint(0, 400_000))
        rows.append((order, t.strftime("%Y-%m-%dT%H:%M:%SZ"), rng.choice(["Customer iOS", "Courier iOS"]), "DELIVERING", order % 7))
    rows += [(2, "9999-12-31T23:59:59Z", "Courier iOS", "DELIVERED", 2), (3, "1950-01-01T00:00:00Z", "Customer iOS", "DELIVERED", 3),
             (4, None, "Customer iOS", "DELIVERED", 4), (None, "2024-01-01T00:00:00Z", "Customer iOS", "DELIVERED", 4)]
    return spark.createDataFrame(rows, MESSAGES)


def _by_order(messages):
    groups = {}
    for r in messages.where("orderId is not null and messageSentTime is not null").collect():
        groups.setdefault(r.orderId, []).append((r.messageSentTime, r.senderAppType.split(" ")[0]))
    return {k: sorted(v) for k, v in groups.items()}


def test_reply_turns_count_every_switch(messages):
    got = {r.order_id: (r.messages, r.turns, r.courier_runs + r.customer_runs) for r in sequences.reply_turns(messages).collect()}
    expected = {}
    for order, rows in _by_order(messages).items():
        turns = sum(a[1] != b[1] for a, b in zip(rows, rows[1:]))
        expected[order] = (len(rows), turns, turns + 1)
    assert got == expected


def test_gaps_reach_over_hours_without_messages(messages):
    got = {r.order_id: r.max_gap_seconds for r in sequences.message_gap_stats(messages).collect()}
    parse = lambda s: dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%SZ")
    for order, rows in _by_order(messages).items():
        gaps = [int((parse(b[0]) - parse(a[0])).total_seconds()) for a, b in zip(rows, rows[1:])]
        assert got[order] == max(gaps, default=None)


def test_peak_concurrency_carries_open_conversations_over_days(messages):
    spans = {}
    for order, rows in _by_order(messages).items():
        spans.setdefault(order % 7, []).append((rows[0][0], rows[-1][0]))
    for r in sequences.courier_peak_concurrency(messages).collect():
        opened = [(sum(a <= at <= b for a, b in spans[r.courier_id]), at) for at, _ in spans[r.courier_id]]
        peak = max(n for n, _ in opened)
        first = min(at for n, at in opened if n == peak)
        assert (r.peak_open, r.peak_at.strftime("%Y-%m-%dT%H:%M:%SZ")) == (peak, first)


def test_ranks_count_on_from_bucket_to_bucket(spark):
    rows = spark.range(500).select("id", F.when(F.col("id") % 5 > 0, F.lit("large")).alias("g"), (F.col("id") * 37 % 101).alias("v"))
    got = ranked(rows, F.col("g"), F.floor(F.col("v") / 10), ["v", "id"]).collect()
    for group in ("large", None):
        mine = sorted((r for r in got if r.g == group), key=lambda r: (r.v, r.id))
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))


def test_join_splits_a_hot_key_and_equals_a_plain_join(spark):
    large = spark.range(4000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 == 1, None).otherwise(F.col("id")).alias("k"), (F.col("id") % 50).alias("v"))
    small = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c"), (None, "d")], "k long, city string")
    assert hot_keys(large, "k", 0.1) == [7]
    joined = join_hot(large, small, "k", share=0.1)
    assert Counter(joined.collect()) == Counter(large.join(small, "k").collect())
    assert joined.select("k", "v", "city").where("k = 7").count() == 2 * large.where("k = 7").count()


def test_join_of_an_empty_table_is_empty(spark):
    empty = spark.createDataFrame([], "k long, v long")
    assert join_hot(empty, empty.select("k"), "k").count() == 0


@pytest.fixture
def stored(spark, messages):
    """The messages as rows of a landed table, and how many tasks should share them."""
    rows = messages.select("*", *[F.lit(1).cast("long").alias(c) for c in ("customerId", "fromId", "toId")], F.lit(False).alias("chatStartedByMessage"), F.lit("a.json").alias("source_file"))
    return rows, int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sequences_use_all_tasks(stored):
    rows, tasks = stored
    assert sequences.transitions(rows.withColumn("t", F.to_timestamp("messageSentTime")), "orderId", ["t"], "orderStage").rdd.getNumPartitions() == tasks


def test_merged_layers_use_all_tasks(stored):
    rows, tasks = stored
    assert layers.merge_layers(rows, rows).rdd.getNumPartitions() == tasks


def test_report_states_use_all_tasks(stored):
    rows, tasks = stored
    orders = rows.select("orderId", F.lit("BCN").alias("cityCode"), "source_file")
    assert incremental.order_states(incremental.file_states(rows, orders)).rdd.getNumPartitions() == tasks
