"""Alerts on overdue replies follow late records, restarts and replayed micro-batches."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from parley.session import scratch_dir
from parley.streaming.waits import WaitAlerts, instants, stream_overdue_replies, waits

DROP = "file_name string, record_no long, record string, arrived_at timestamp"
MESSAGES = "orderId long, messageSentTime string, senderAppType string"
COUNTS = "order_id long, t timestamp, courier long, customer long"


def _land(spark, folder, name, rows):
    """One drop file of (order, minute of the day, side) messages, made up for the test."""
    records = [json.dumps({"orderId": o, "messageSentTime": _at(m), "senderAppType": f"{side} iOS"}) for o, m, side in rows]
    records.append("{ broken")
    landed = [(f"customer_courier_chat_messages_{name}.json", i, r, dt.datetime(2024, 2, 1)) for i, r in enumerate(records)]
    spark.createDataFrame(landed, DROP).coalesce(1).write.mode("append").parquet(folder)


def _at(minute):
    return f"2024-01-{1 + minute // 1440:02d}T{minute // 60 % 24:02d}:{minute % 60:02d}:00Z"


def _rows(alerts):
    return sorted((r.order_id, r.customer_messages, r.wait_seconds) for r in alerts.alerts().collect())


@pytest.fixture()
def alerts(spark):
    made = WaitAlerts(spark, scratch_dir(spark, "alerts"))
    rows = [(1, _at(0), "Customer iOS"), (1, _at(10), "Customer iOS"), (2, _at(0), "Customer iOS"), (2, _at(5), "Courier iOS"),
            (3, _at(0), "Support Web"), (None, _at(0), "Customer iOS"), (4, "never", "Customer iOS")]
    made.start_from(spark.createDataFrame(rows, MESSAGES))
    return made


def test_alerts_follow_each_micro_batch(spark, alerts):
    assert _rows(alerts) == [(1, 2, None)]
    source, checkpoint = scratch_dir(spark, "landing"), scratch_dir(spark, "ckpt")
    # The answer comes three days later, and another customer starts to wait.
    _land(spark, source, "a", [(1, 3 * 1440, "Courier"), (5, 0, "Customer")])
    stream_overdue_replies(alerts, source, checkpoint).awaitTermination()
    assert _rows(alerts) == [(1, 2, 3 * 86400), (5, 1, None)]
    # A late record shows that the courier had answered the first message in time.
    _land(spark, source, "b", [(1, 5, "Courier"), (1, 10, "Customer")])
    stream_overdue_replies(alerts, source, checkpoint).awaitTermination()
    assert _rows(alerts) == [(1, 2, 3 * 86400 - 600), (5, 1, None)]
    actions = [(r.batch, r.order_id, r.action) for r in alerts.changes().collect()]
    assert sorted(actions) == [(-1, 1, "new"), (0, 1, "changed"), (0, 5, "new"), (1, 1, "new"), (1, 1, "withdrawn")]


def test_a_replayed_micro_batch_changes_nothing(spark, alerts):
    counted = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 12), 1, 0)], COUNTS)
    alerts.publish(counted, 0)
    once = alerts.changes().collect()
    alerts.publish(counted, 0)
    assert _rows(alerts) == [] and alerts.changes().collect() == once


def test_an_empty_micro_batch_changes_nothing(spark, alerts):
    alerts.publish(spark.createDataFrame([], COUNTS), 0)
    assert _rows(alerts) == [(1, 2, None)] and alerts.changes().where("batch = 0").count() == 0


def test_a_small_micro_batch_does_not_shuffle_what_is_stored(spark, capsys):
    made, threshold = WaitAlerts(spark, scratch_dir(spark, "alerts")), "spark.sql.autoBroadcastJoinThreshold"
    made.start_from(spark.range(20_000).selectExpr("id AS orderId", f"'{_at(0)}' AS messageSentTime", "'Customer iOS' AS senderAppType"))
    made.publish(spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 12), 1, 0)], COUNTS), 0)
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "20k")  # less than the stored counts, more than those of the micro-batch
    try:
        capsys.readouterr()
        made.corrections(0).explain()
    finally:
        spark.conf.set(threshold, before)
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert len(joins) == 2 and all("BroadcastHashJoin" in join for join in joins)


def test_counts_are_kept_in_no_more_parts_than_asked_for(spark, alerts):
    source, checkpoint = scratch_dir(spark, "landing"), scratch_dir(spark, "ckpt")
    _land(spark, source, "a", [(5, 0, "Customer")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream_overdue_replies(alerts, source, checkpoint, state_partitions=2).awaitTermination()
    parts = os.listdir(f"{checkpoint.removeprefix('file:')}/state/0")
    assert sorted(p for p in parts if p.isdigit()) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_waits_of_a_long_conversation_take_one_step_a_message(spark, capsys):
    """A window that ends at the last row is searched anew from every row."""
    waits(instants(spark.createDataFrame([(1, _at(0), "Customer iOS")], MESSAGES))).explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
