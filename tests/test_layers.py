"""Layers by arrival time and the report's versions, on rows made up for the test and whole tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from parley.plans import jobs, layers
from parley.schemas import LANDING_SCHEMA
from parley.sources import tables
from tests.conftest import folder_of

AS_OF = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
MESSAGE = {"senderAppType": "Courier iOS", "customerId": 1, "fromId": 2, "toId": 1, "chatStartedByMessage": True, "orderStage": "DELIVERED", "courierId": 2, "messageSentTime": "2024-01-20T10:00:00Z"}


def landed(spark, rows):
    """Landing records from (order id, hours before the moment of the report, is an order record)."""
    made = []
    for n, (order, hours, is_order) in enumerate(rows):
        record = {"orderId": order, "cityCode": "MAD"} if is_order else MESSAGE | {"orderId": order}
        made.append((f"{'orders' if is_order else 'customer_courier_chat_messages'}_{n}.json", 0, json.dumps(record), AS_OF - dt.timedelta(hours=hours)))
    return spark.createDataFrame(made, LANDING_SCHEMA)


def test_late_aware_report_leaves_no_gap_between_the_layers(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    empty = tables.chat_messages(spark, folder).limit(0), tables.delivery_orders(spark, folder).limit(0)
    # Order 7: two equal messages long ago, one on the border, one recent. Orders 8 and 9 are not there yet.
    rows = [(7, 30, False), (7, 40, False), (7, 24, False), (7, 1, False), (7, 50, True), (8, 1, False), (8, -1, True), (9, -1, False), (9, 1, True)]
    got = layers.late_aware_report(*empty, landed(spark, rows), AS_OF).collect()
    assert [(r.order_id, r.num_messages_courier) for r in got] == [(7, 3)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_valid_at_a_moment_are_the_report_of_that_moment(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    history = jobs.report_history(spark, folder).cache()
    for day, hour in ((3, 5), (17, 0), (30, 7), (60, 0)):
        at = dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1)
        valid = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        report = jobs.report_as_of(spark, folder, at)
        valid = valid.select(*report.columns)
        assert valid.exceptAll(report).count() == 0 and report.exceptAll(valid).count() == 0
    assert history.where("valid_from >= valid_to").count() == 0
    spans = history.groupBy("order_id").agg(F.count("*").alias("n"), F.max("version").alias("last"), F.count_if(F.col("valid_to").isNull()).alias("current"))
    assert spans.where("n <> last or current <> 1").count() == 0
