"""Approximate answers stay within their stated bounds; the sample is stratified and
repeatable; the delay model is scored on held-out orders."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from parley.operators import approx
from parley.plans import jobs
from tests.conftest import folder_of


@pytest.fixture(scope="module")
def folder(data_root):
    return folder_of(data_root, "sf0.01")


def test_heavy_orders_bounds(spark, folder):
    messages = jobs._m(spark, folder)
    n = messages.count()
    exact = {r.orderId: r.c for r in messages.where("orderId IS NOT NULL").groupBy("orderId")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.order_id: r.messages for r in approx.approx_heavy_orders(messages.repartition(5)).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_distinct_estimates_within_five_percent(spark, folder):
    est = {r.sent_date: r.couriers for r in jobs.approx_distinct_couriers_by_day(spark, folder).collect()}
    m = jobs._m(spark, folder)
    from parley.functions.time import parse_sent_time, utc_date
    exact = {r.d: r.c for r in m.where("courierId IS NOT NULL").select(
        utc_date(parse_sent_time("messageSentTime")).alias("d"), "courierId").where("d IS NOT NULL")
        .groupBy("d").agg(F.count_distinct("courierId").alias("c")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_percentiles_are_within_rank_error(spark, folder):
    report = jobs.conversation_report(spark, folder)
    approx_rows = {r.city_code: r for r in approx.approx_delay_percentiles(report).collect()}
    delays = {}
    for r in report.where("first_response_time_delay_seconds IS NOT NULL").collect():
        delays.setdefault(r.city_code, []).append(r.first_response_time_delay_seconds)
    for city, values in delays.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            got = getattr(approx_rows[city], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_sample_is_stratified_and_repeatable(spark, folder):
    report = jobs.conversation_report(spark, folder)
    a = approx.sample_conversations_by_city(report, 0.01, seed=5)
    b = approx.sample_conversations_by_city(report.repartition(3), 0.01, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r.city_code: r.n for r in report.groupBy("city_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    picked = {r.city_code: r.k for r in a.groupBy("city_code").agg(F.count(F.lit(1)).alias("k")).collect()}
    for city, n in sizes.items():
        k = picked.get(city, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    assert a.select("order_id").distinct().count() == a.count()


def test_delay_model_is_scored_on_held_out_orders(spark, folder):
    rows = {r.model: r for r in jobs.response_delay_model(spark, folder).collect()}
    model, mean = rows["gbt_log_delay"], rows["mean_baseline"]
    assert model.test_rows > 0 and model.train_rows > model.test_rows
    assert model.mae < mean.mae
