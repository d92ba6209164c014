"""Drop files: typed parsing of raw records, set-aside of bad records, and the
write → read round trip."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from parley.functions.json_values import array_records, is_plain
from parley.schemas import LANDING_SCHEMA, MESSAGE_FIELDS, ORDER_FIELDS, ORDER_SCHEMA
from parley.session import scratch_dir
from parley.sources import drops, tables
from tests.conftest import folder_of

AT = dt.datetime(2024, 1, 30, 1, 0, 0)

# Made-up records for the test, including deliberately broken ones.
RECORDS = [
    ("customer_courier_chat_messages_2024_01_30_01_00_00.json", 0,
     '{"senderAppType": "Courier iOS", "customerId": 11, "fromId": 22, "toId": 11, '
     '"chatStartedByMessage": true, "orderId": 7, "orderStage": "PICKING_UP", "courierId": 22, '
     '"messageSentTime": "2024-01-30T00:10:00Z", "extra": 1}'),
    ("customer_courier_chat_messages_2024_01_30_01_00_00.json", 1,
     '{"senderAppType": 5, "customerId": "11", "fromId": null, "chatStartedByMessage": "yes", '
     '"orderId": 7.5, "orderStage": true, "courierId": 22, "messageSentTime": "2024-01-30T00:11:00Z"}'),
    ("customer_courier_chat_messages_2024_01_30_01_00_00.json", 2, '{"senderAppType": "Courier iOS", "cust'),
    ("customer_courier_chat_messages_2024_01_30_01_00_00.json", 3, '[1, 2]'),
    ("orders_2024_01_30_01_00_00.json", 0, '{\n  "orderId": 7,\n  "cityCode": "MAD"\n}'),
    ("orders_2024_01_30_01_00_00.json", 1, '{\n  "orderId": "8",\n  "cityCode": 12\n}'),
]


def landing(spark):
    return spark.createDataFrame([(f, n, r, AT) for f, n, r in RECORDS], LANDING_SCHEMA)


def test_typed_fields_follow_json_types(spark):
    rows = {r.record_no: r for r in drops.read_message_drops(landing(spark)).collect()}
    assert set(rows) == {0, 1}
    assert rows[0].orderId == 7 and rows[0].chatStartedByMessage is True
    bad = rows[1]
    assert bad.senderAppType == "5" and bad.orderStage == "true"
    assert bad.customerId is None and bad.fromId is None and bad.toId is None
    assert bad.chatStartedByMessage is None and bad.orderId is None


def test_order_records_span_lines_and_reject_quoted_numbers(spark):
    rows = {r.record_no: r for r in drops.read_order_drops(landing(spark)).collect()}
    assert rows[0].orderId == 7 and rows[0].cityCode == "MAD"
    assert rows[1].orderId is None and rows[1].cityCode == "12"


def test_corrupt_records_reasons(spark):
    got = {(r.file_name[:6], r.record_no): r.reason for r in drops.corrupt_records(landing(spark)).collect()}
    assert got == {("custom", 1): "missing_field", ("custom", 2): "not_json",
                   ("custom", 3): "not_json", ("orders", 1): "wrong_type"}


def test_drop_files_round_trip(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    messages, orders = tables.chat_messages(spark, folder), tables.delivery_orders(spark, folder)
    dest = scratch_dir(spark, "drops-test")
    written = drops.write_json_drops(messages, list(MESSAGE_FIELDS), dest)
    drops.write_json_drops(orders, list(ORDER_FIELDS), dest)
    names = sorted(os.listdir(dest.replace("file:", "")))
    assert set(r.file_name for r in written.collect()) <= set(names)
    back_m = drops.read_messages(spark, dest).select(*MESSAGE_FIELDS)
    back_o = drops.read_orders(spark, dest).select(*ORDER_FIELDS)
    assert back_m.exceptAll(messages.select(*MESSAGE_FIELDS)).count() == 0
    assert messages.select(*MESSAGE_FIELDS).exceptAll(back_m).count() == 0
    assert back_o.exceptAll(orders.select(*ORDER_FIELDS)).count() == 0
    assert orders.select(*ORDER_FIELDS).exceptAll(back_o).count() == 0


def test_truncated_record_in_a_file_loses_only_itself(spark):
    dest = scratch_dir(spark, "drops-broken")
    drops.write_drop_files(landing(spark), F.col("record"), dest, "file_name", ["record_no"])
    got = drops.read_drop_files(spark, dest, "customer_courier_chat_messages")
    assert got.count() == 4
    parsed = drops.parse_records(got, drops.MESSAGE_SCHEMA)
    assert sorted(r.record_no for r in parsed.collect()) == [0, 1]
    assert drops.read_orders(spark, dest).count() == 2


@pytest.mark.parametrize("text", [
    '[{"orderId": 1, "cityCode": "MAD"},{"orderId": 2, "cityCode": "BCN"}]',
    '[{"orderId": 1, "cityCode": "MAD"},\r\n{"orderId": 2, "cityCode": "BCN"}]\r\n',
    '[\n  {\n    "orderId": 1,\n    "tags": [\n      1,\n      2\n    ],\n    "cityCode": "MAD"\n  },\n  {\n    "orderId": 2,\n    "cityCode": "BCN"\n  }\n]',
])
def test_any_layout_of_a_json_array_gives_all_records(spark, tmp_path, text):
    (tmp_path / "orders_2024_01_31_00_00_00.json").write_bytes(text.encode())
    got = drops.read_orders(spark, str(tmp_path)).select("orderId", "cityCode").collect()
    assert sorted(map(tuple, got)) == [(1, "MAD"), (2, "BCN")]


def records_of(spark, texts):
    """The elements found in each text, in order."""
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, value string").orderBy("n")
    return [r.found for r in rows.select(array_records(F.col("value")).alias("found")).collect()]


def made_up_record(draw, n, nested):
    """A record made up for the test, with quotes, brackets and commas inside its texts."""
    found = {"app": draw.choice(["Courier iOS", 'a"b', "x},{", "[1,{", "é\\", "\n", 5, 1.5]), "ok": draw.choice([1, None, True]), "orderId": n}
    return found | ({"extra": draw.choice([{"a": [1, {"b": "]}"}]}, [], {}, [{"orderId": 1}, {"orderId": 2}]])} if nested else {})


def test_arrays_are_taken_apart_in_every_layout(spark):
    draw = random.Random(1)
    arrays = [[made_up_record(draw, n, n % 2) for n in range(draw.randint(0, 6))] for _ in range(120)]
    layouts = [{}, {"indent": 2}, {"indent": "\t"}, {"separators": (",", ":")}]
    texts = [json.dumps(a, **layouts[n % 4]) for n, a in enumerate(arrays)]
    texts += ["[\r\n" + ",\r\n".join(map(json.dumps, a)) + "\r\n]\r\n" for a in arrays]
    assert [[json.loads(r) for r in found] for found in records_of(spark, texts)] == arrays + arrays


def test_a_record_cut_off_anywhere_costs_only_itself_in_every_layout(spark):
    draw = random.Random(2)
    texts, expected = [], []
    for n in range(400):
        records = [json.dumps(made_up_record(draw, k, False)) for k in range(4)]
        cut = draw.randrange(4)
        records[cut] = records[cut][:draw.randrange(1, len(records[cut]))]
        texts.append("[" + (",", ", ", ",\n", ",\r\n")[n % 4].join(records) + "]")
        expected.append([r.rstrip(", ") for r in records])
    assert [[r.rstrip(", ") for r in found] for found in records_of(spark, texts)] == expected


def test_numbers_in_text_fields_keep_their_text_and_objects_stand_alone(spark):
    texts = ['{"orderId": 7.0, "cityCode": 12.50}', '{"x": {"cityCode": 1}, "cityCode": 1e3, "orderId": 8}', '{"orderId": 9, "cityCode": "MAD"} trailing', '{"orderId": 9}{"orderId": 9}', '{"orderId": 12345678901234567890, "cityCode": true}']
    rows = spark.createDataFrame([("orders_x.json", n, text, AT) for n, text in enumerate(texts)], LANDING_SCHEMA)
    got = {r.record_no: (r.orderId, r.cityCode) for r in drops.read_order_drops(rows).collect()}
    assert got == {0: (None, "12.50"), 1: (8, "1e3"), 4: (None, "true")}
    assert {r.record_no: r.reason for r in drops.corrupt_records(rows).collect()} == {0: "wrong_type", 1: "wrong_type", 2: "not_json", 3: "not_json", 4: "wrong_type"}


def test_a_drop_file_is_never_replaced(spark):
    dest = scratch_dir(spark, "drops-again")
    drops.write_drop_files(landing(spark), F.col("record"), dest, "file_name", ["record_no"])
    with pytest.raises(FileExistsError):
        drops.write_drop_files(landing(spark).limit(1), F.col("record"), dest, "file_name", ["record_no"])
    assert drops.read_drop_files(spark, dest, "").count() == len(RECORDS)


def test_line_ends_and_order_of_written_files(spark):
    """Rows come from several partitions; each file has them in order, framed for its line end."""
    rows = spark.range(3000).repartition(7).select(F.concat(F.lit("f"), F.col("id") % 3).alias("name"), "id")
    for line_end in (" ", "\n", "\r\n"):
        dest = scratch_dir(spark, "line-ends")
        drops.write_drop_files(rows, F.concat(F.lit('{"id":'), F.col("id"), F.lit("}")), dest, "name", ["id"], line_end)
        for k in range(3):
            with open(os.path.join(dest.replace("file:", ""), f"f{k}"), newline="") as file:
                text = file.read()
            elements = f",{line_end}".join(f'{{"id":{i}}}' for i in range(k, 3000, 3))
            assert text == f"[{line_end}{elements}{line_end}]{line_end}"


def test_writing_drop_files_shuffles_rows_once(spark, monkeypatch):
    """The text of a record is made after its fields have travelled to the file's task."""
    plans = []
    monkeypatch.setattr(drops, "_promote_partition_files", lambda session, staging, dest: None)
    monkeypatch.setattr(type(spark.range(1).write), "text", lambda writer, path, **_: plans.append(writer._df._jdf.queryExecution().executedPlan().toString()))
    drops.write_drop_files(spark.range(9).withColumn("name", F.concat(F.lit("f"), F.col("id") % 3)), F.col("id").cast("string"), "unused", "name", ["id"])
    assert len(plans) == 1 and plans[0].count("Exchange") == 1


def test_plain_records_are_told_apart_from_those_that_need_a_closer_look(spark):
    plain = ['{"orderId": 7, "cityCode": "BCN"}', ' {"orderId":-12,"cityCode":null}\n', '{"orderId": null, "cityCode": "Málaga"}']
    # Made up for the test: each of these breaks the schema, or can be read in more than one way.
    others = ['{"cityCode": "BCN", "orderId": 7}', '{"orderId": "7", "cityCode": "BCN"}', '{"orderId": 7.0, "cityCode": "BCN"}', '{"orderId": 07, "cityCode": "BCN"}',
              '{"orderId": 7, "cityCode": "B\\u0043N"}', '{"orderId": 7, "cityCode": "BCN"} x', '{"orderId": 7, "orderId": 8, "cityCode": "BCN"}',
              '{"orderId": 7,\x0b"cityCode": "BCN"}', '{"orderId": 99999999999999999999, "cityCode": "BCN"}', '{"orderId": 7, "cityCode": 5}', "7"]
    rows = [("orders_a.json", i, r, None) for i, r in enumerate(plain + others)]
    landing = spark.createDataFrame(rows, "file_name string, record_no long, record string, arrived_at timestamp")
    found = landing.select(is_plain(F.col("record"), ORDER_SCHEMA).alias("p"), "record_no").orderBy("record_no").collect()
    assert [r.p for r in found] == [True] * len(plain) + [False] * len(others)
    read = {r.record_no: (r.orderId, r.cityCode) for r in drops.read_order_drops(landing).collect()}
    assert read == {0: (7, "BCN"), 1: (-12, None), 2: (None, "Málaga"), 3: (7, "BCN"), 4: (None, "BCN"), 5: (None, "BCN"),
                    7: (7, "BCN"), 11: (None, "BCN"), 12: (7, "5")}
