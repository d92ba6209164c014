"""Incremental and streaming paths equal a full recompute over what has arrived,
whatever the split, and never count a run or a replayed micro-batch twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley.operators.report import conversation_report
from parley.plans import incremental
from parley.session import scratch_dir
from parley.sources import drops, tables
from tests.conftest import folder_of


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    return (tables.chat_messages(spark, folder), tables.delivery_orders(spark, folder),
            tables.landing_records(spark, folder))


def full_report(messages, orders, landing):
    return conversation_report(drops.landed_messages(messages, landing), drops.landed_orders(orders, landing))


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hour_by_hour_equals_catch_up_and_recompute(spark, inputs):
    m, o, landing = inputs
    hours = incremental.arrival_hours(landing)[:3]
    first = landing.where(F.col("arrived_at") < F.lit(hours[-1] + dt.timedelta(hours=1)))
    root = scratch_dir(spark, "store")
    store = incremental.ReportStore(spark, root)
    incremental.bootstrap(store, m, o)
    for hour in hours:
        assert incremental.refresh_hour(store, landing, hour)
    assert same(store.report(), full_report(m, o, first))
    # Rerunning a committed hour changes nothing.
    assert not incremental.refresh_hour(store, landing, hours[0])
    # The remaining hours at once reach the full report.
    incremental.ReportStore(spark, root).fold(landing)
    assert same(incremental.ReportStore(spark, root).report(), full_report(m, o, landing))


def test_two_jobs_on_one_store_lose_no_file(spark, inputs):
    m, o, landing = inputs
    names = [r.file_name for r in landing.select("file_name").distinct().orderBy("file_name").collect()]
    root = scratch_dir(spark, "store")
    stream, hourly = incremental.ReportStore(spark, root), incremental.ReportStore(spark, root)
    incremental.bootstrap(stream, m, o)
    half = F.col("file_name").isin(names[::2])
    assert stream.fold(landing.where(half)) and hourly.fold(landing.where(~half))
    assert same(stream.report(), full_report(m, o, landing)) and same(hourly.report(), full_report(m, o, landing))


def test_a_drop_file_may_arrive_in_parts(spark, inputs):
    m, o, landing = inputs
    store = incremental.ReportStore(spark, scratch_dir(spark, "store"))
    incremental.bootstrap(store, m, o)
    parts = [landing.where(F.col("record_no") % 3 == k) for k in range(3)]
    assert store.fold(parts[0]) and store.fold(parts[1])
    store.compact()
    # The rest comes after a compaction, together with records that were counted before.
    assert store.fold(parts[2].unionByName(parts[1])) and not store.fold(landing)
    assert same(store.report(), full_report(m, o, landing))


def test_compaction_keeps_the_report_and_what_was_counted(spark, inputs):
    m, o, landing = inputs
    store = incremental.ReportStore(spark, scratch_dir(spark, "store"))
    incremental.bootstrap(store, m, o)
    hours = incremental.arrival_hours(landing)
    early = landing.where(F.col("arrived_at") < F.lit(hours[len(hours) // 2]))
    store.fold(early)
    state = store.compact()
    assert same(state.where("has_messages and has_order").drop("has_messages", "has_order"), full_report(m, o, early))
    assert same(store.compact(), state) and state.where("not has_messages").count() and state.where("not has_order").count()
    # A copy that was never finished is not read.
    store.states().limit(3).write.parquet(f"{store.root}/snapshot/unfinished/states")
    read = store.states().inputFiles()
    assert len(read) <= incremental.SNAPSHOT_FILES and not any("unfinished" in path for path in read)
    assert not store.fold(early) and store.fold(landing)
    assert same(store.report(), full_report(m, o, landing))


def test_a_compacted_store_is_shuffled_once_for_its_report(spark, inputs, capsys):
    m, o, _ = inputs
    store = incremental.ReportStore(spark, scratch_dir(spark, "store"))
    incremental.bootstrap(store, m, o)
    capsys.readouterr()
    store.report().explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_stored_files_are_listed_once(spark, inputs, capsys):
    store = incremental.ReportStore(spark, scratch_dir(spark, "store"))
    assert store.states().count() == 0 and store.fold(inputs[2])
    capsys.readouterr()
    store.states().explain()
    assert len(store.states().inputFiles()) > 1 and "InMemoryFileIndex(1 paths)" in capsys.readouterr().out


def test_withdrawn_files_leave_the_report(spark, inputs):
    m, o, landing = inputs
    store = incremental.ReportStore(spark, scratch_dir(spark, "store"))
    incremental.bootstrap(store, m, o)
    store.fold(landing)
    old = spark.createDataFrame(store.report().collect(), store.report().schema)
    names = [r[0] for r in m.select("source_file").distinct().orderBy("source_file").limit(30).collect()]
    names += [r[0] for r in o.select("source_file").distinct().orderBy("source_file").limit(30).collect()]
    names += [r[0] for r in landing.select("file_name").distinct().orderBy("file_name").limit(5).collect()]
    changes = store.withdraw([*names, "unknown.json"])
    gone, arrived = F.col("source_file").isin(names), ~F.col("file_name").isin(names)
    expected = full_report(m.where(~gone), o.where(~gone), landing.where(arrived))
    assert same(store.report(), expected) and same(incremental.apply_changes(old, changes), expected)
    assert {r.action for r in changes.select("action").distinct().collect()} == {"update", "delete"}
    assert store.withdraw(names).count() == 0 and not store.fold(landing)


def test_the_first_tables_are_stored_without_a_search_for_earlier_states(spark, monkeypatch):
    messages = spark.createDataFrame([(1, "2024-01-01T00:00:00Z", "Courier iOS", "DELIVERED", "m")],
                                     "orderId long, messageSentTime string, senderAppType string, orderStage string, source_file string")
    orders = spark.createDataFrame([(1, "BCN", "o"), (None, "MAD", "p")], "orderId long, cityCode string, source_file string")
    store = incremental.ReportStore(spark, scratch_dir(spark, "store"))
    with monkeypatch.context() as patched:
        patched.setattr(store, "states", lambda: pytest.fail("searched an empty store"))
        store.add_tables(messages, orders)
    # Files that come again replace their own states only.
    store.add_tables(messages.limit(0), orders.withColumn("cityCode", F.lit("VLC")))
    assert [(r.order_id, r.city_code, r.num_messages_courier) for r in store.report().collect()] == [(1, "VLC", 1)]


def test_snapshot_works_out_states_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(order_id):
        seen.add(1)
        return order_id

    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in incremental.STATE_SCHEMA.fields[1:-1]]
    states = spark.range(100).select(F.udf(count, "long")("id").alias("order_id"), *empty, F.lit("a.json").alias("source_file"))
    store = incremental.ReportStore(spark, str(tmp_path))
    store._copy(states, [])
    assert store.states().count() == 100 and seen.value == 100
