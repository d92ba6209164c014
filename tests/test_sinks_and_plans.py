"""Writers and the physical plans the main queries get."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from parley.operators.report import conversation_report
from parley.plans import jobs
from parley.session import scratch_dir
from parley.sources import tables
from tests.conftest import folder_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reads_only_its_partitions(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    dest = scratch_dir(spark, "by-date")
    df = jobs.report_for_date_range(spark, folder, "2024-01-08", "2024-01-09", dest=dest)
    assert "PartitionFilters: [isnotnull(conversation_date" in _plan(df)
    assert df.where(~F.col("conversation_date").between("2024-01-08", "2024-01-09")).count() == 0


def test_checked_report_writes_nothing_when_a_rule_fails(spark, data_root):
    folder = folder_of(data_root, "odd")
    dest = scratch_dir(spark, "checked")
    results = jobs.checked_conversation_report(spark, folder, dest=dest)
    assert results.count() == 59
    assert results.where(~F.col("passed")).count() > 0
    assert not os.path.exists(dest.replace("file:", ""))


def test_report_plan_prunes_columns_and_stays_in_the_jvm(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    plan = _plan(conversation_report(tables.chat_messages(spark, folder), tables.delivery_orders(spark, folder)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<senderAppType:string,orderId:bigint,orderStage:string,messageSentTime:string>" in plan
    assert "ReadSchema: struct<orderId:bigint,cityCode:string>" in plan
    assert "PushedFilters: [IsNotNull(orderId)]" in plan
