"""The conversation report on hand-built conversations covering its edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from parley.operators.report import attach_city, conversation_report
from parley.operators.normalize import normalize_messages
from parley.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA

P, G, D = "PICKING_UP", "DELIVERING", "DELIVERED"


def msg(order, app, time, stage):
    return (app, 1, 2, 3, False, order, stage, 4, None if time is None else f"2024-03-01T{time}Z")


MESSAGES = [
    msg(1, "Customer iOS", "10:00:00", P), msg(1, "Customer iOS", "10:02:00", P),
    msg(1, "Courier iOS", "10:05:00", G),
    msg(2, "Courier Android", "11:00:00", P),
    msg(3, "Customer iOS", "12:30:00", D), msg(3, "Courier iOS", "12:00:00", P),
    msg(4, "Courier iOS", "13:00:00", G), msg(4, "Customer iOS", "13:00:00", P),
    msg(5, "Support Web", "14:00:00", P), msg(5, "Customer iOS", "14:10:00", G),
    ("Courier iOS", 1, 2, 3, False, 6, D, 4, "junk"), msg(6, "Customer iOS", "15:00:00", P),
    msg(7, "Courier iOS", "16:00:00", G),
    msg(8, "Courier iOS", "17:00:00", G),
    msg(10, "Customer iOS", "18:00:00", D), msg(10, "Customer iOS", "18:00:00", D),
    msg(None, "Customer iOS", "19:00:00", D),
]
ORDERS = [(1, "MAD"), (2, "MAD"), (3, "MAD"), (4, "MAD"), (5, "MAD"), (6, "MAD"),
          (7, "MAD"), (7, "BCN"), (9, "MAD"), (10, "MAD"), (None, "MAD")]

EXPECTED = {  # order: (courier count, customer count, first by, last stage, delay)
    1: (1, 2, "Customer", G, 300),
    2: (1, 0, "Courier", P, None),
    3: (1, 1, "Courier", D, 1800),
    4: (1, 1, "Customer", G, 0),
    5: (0, 1, "Support", G, None),
    6: (1, 1, "Customer", P, None),
    7: (1, 0, "Courier", G, None),
    10: (0, 2, "Customer", D, None),
}


@pytest.fixture(scope="module")
def report(spark):
    m = spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA)
    o = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    return {r.order_id: r for r in conversation_report(m, o).collect()}


def test_one_row_per_order_with_both_sides(report):
    assert set(report) == set(EXPECTED)


@pytest.mark.parametrize("order", sorted(EXPECTED))
def test_row_values(report, order):
    row = report[order]
    courier, customer, first_by, last_stage, delay = EXPECTED[order]
    assert (row.num_messages_courier, row.num_messages_customer) == (courier, customer)
    assert row.first_message_by == first_by
    assert row.last_message_order_stage == last_stage
    assert row.first_response_time_delay_seconds == delay


def test_repeated_order_rows_take_least_city_and_do_not_multiply(report):
    assert report[7].city_code == "BCN"
    assert report[7].num_messages_courier == 1


def test_unparsable_time_is_counted_but_untimed(report):
    row = report[6]
    assert row.first_courier_message is None
    assert row.conversation_started_at == dt.datetime(2024, 3, 1, 15, 0)


def test_plain_join_multiplies_repeated_order_rows(spark):
    m = normalize_messages(spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA))
    o = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    joined = attach_city(m, o)
    assert joined.where("order_id = 7").count() == 2
    assert joined.where("order_id IS NULL").count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    m = spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA)
    o = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    a = sorted(conversation_report(m, o).collect())
    b = sorted(conversation_report(m.repartition(7), o.repartition(3)).collect())
    assert a == b


def test_summary_of_normalized_messages_matches_the_report_state(spark):
    from parley.operators.report import message_state, summarize_by_order
    m = spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA)
    a = summarize_by_order(normalize_messages(m))
    b = message_state(m)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
