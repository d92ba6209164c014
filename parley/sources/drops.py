"""JSON drop files: reading records under declared schemas, and writing drops.

A drop file holds one JSON array of records, in any layout. Every record is parsed on
its own, so one truncated record is set aside without losing the rest of its file.
Each field is taken only when its JSON type matches the declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parley.functions import sqltext as sql
from parley.functions.json_values import (
    array_records, declared_kind, field_types, is_plain, kind_of_type, parse_object, typed_field,
)
from parley.schemas import (
    MESSAGE_PREFIX, MESSAGE_SCHEMA, ORDER_PREFIX, ORDER_SCHEMA,
)

# File name of records that have none, as Spark names the folder of a null.
NO_NAME = "__HIVE_DEFAULT_PARTITION__"


def present(value: Column) -> Column:
    """Generator keeping a row only where ``value`` is not NULL, with that value.

    Used instead of ``where(value IS NOT NULL)`` for expensive values: a filter on a
    derived column is pushed below the projection that computes it and re-evaluates
    the whole expression there, while a generator is evaluated once per row.
    """
    return F.explode(F.array_compact(F.array(value)))


def _records_of_kind(landing: DataFrame, prefix: str) -> DataFrame:
    return landing.where(F.col("file_name").startswith(prefix))


def parse_records(landing: DataFrame, schema: StructType, with_broken: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows from landed record text, one per record that is a JSON object.

    Keeps ``file_name``, ``record_no``, ``arrived_at`` and the columns named in ``keep``; a
    field of the wrong JSON type or a JSON null is NULL, extra fields are ignored, text is
    kept exactly. ``with_broken`` returns all records, with their text as ``record`` and whether it is
    a JSON object as ``is_object``.
    """
    record, variant = F.col("record"), F.lit(None).cast("variant")
    # Most records are plain and need no look at the JSON type of each field.
    parsed = (F.when(is_plain(record, schema), F.struct(F.from_json(record, schema).alias("plain"), variant.alias("other")))
              .otherwise(F.struct(F.lit(None).cast(schema).alias("plain"), parse_object(record).alias("other"))))
    # The generator has every record parsed once, see ``present``.
    obj = landing.select("file_name", "record_no", "arrived_at", *keep, "record", F.explode(F.array(parsed)).alias("_parsed"))
    plain, o = F.col("_parsed.plain"), F.col("_parsed.other")
    is_object = plain.isNotNull() | o.isNotNull()
    if not with_broken:
        obj = obj.where(is_object)
    # Each declared field's type is looked up once per record, then used to pick or null its value.
    typed = obj.select("*", *[F.schema_of_variant(F.try_variant_get(o, f"$.{f.name}", "variant")).alias(f"_t_{f.name}") for f in schema.fields])
    fields = [F.when(plain.isNotNull(), plain[f.name]).otherwise(typed_field(o, record, f.name, f.dataType, F.col(f"_t_{f.name}"))).alias(f.name)
              for f in schema.fields]
    broken = ["record", is_object.alias("is_object")] if with_broken else []
    return typed.select(*fields, "file_name", "record_no", "arrived_at", *keep, *broken)


def read_message_drops(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Message records of landed drop files under the nine-field schema."""
    return parse_records(_records_of_kind(landing, MESSAGE_PREFIX), MESSAGE_SCHEMA, keep=keep)


def read_order_drops(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order records of landed drop files under (orderId, cityCode)."""
    return parse_records(_records_of_kind(landing, ORDER_PREFIX), ORDER_SCHEMA, keep=keep)


def landed_messages(messages: DataFrame, landing: DataFrame) -> DataFrame:
    """All message rows: landed table rows plus parsed drop records, with their arrival
    time as ``arrived_at`` and the file they came in as ``source_file``."""
    cols = [f.name for f in MESSAGE_SCHEMA.fields]
    old = messages.select(*cols, F.col("ingested_at").alias("arrived_at"), "source_file")
    new = read_message_drops(landing).select(*cols, "arrived_at",
                                             F.col("file_name").alias("source_file"))
    return old.unionByName(new)


def landed_orders(orders: DataFrame, landing: DataFrame) -> DataFrame:
    """All order rows from the landed table and the drop records, with ``arrived_at``."""
    cols = [f.name for f in ORDER_SCHEMA.fields]
    old = orders.select(*cols, F.col("ingested_at").alias("arrived_at"), "source_file")
    new = read_order_drops(landing).select(*cols, "arrived_at",
                                           F.col("file_name").alias("source_file"))
    return old.unionByName(new)


# ---------------------------------------------------------------------------
# Drop files on storage


def read_drop_files(spark: SparkSession, source: str, prefix: str) -> DataFrame:
    """Records of every ``<prefix>*.json`` file under ``source`` as landed text.

    One row per record with ``file_name``, ``record_no`` (0-based position),
    ``record`` and ``arrived_at`` (the file's modification time). A file is read
    whole, so drop files must stay bounded in size; many files read in parallel.
    """
    files = (spark.read.text(f"{source.rstrip('/')}/{prefix}*.json", wholetext=True)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("arrived_at"),
                     F.col("value")))
    return (files.select("file_name", F.posexplode(array_records(F.col("value"))).alias("record_no", "record"), "arrived_at")
            .select("file_name", F.col("record_no").cast("bigint"), "record", "arrived_at"))


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """All message drops (``customer_courier_chat_messages*.json``)."""
    return parse_records(read_drop_files(spark, source, "customer_courier_chat_messages"), MESSAGE_SCHEMA)


def read_orders(spark: SparkSession, source: str) -> DataFrame:
    """All order drops (``orders*.json``)."""
    return parse_records(read_drop_files(spark, source, "orders"), ORDER_SCHEMA)


def _json_elements(df: DataFrame, fields: list[str]) -> Column:
    """One record as single-line JSON text with explicit nulls."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def write_drop_files(df: DataFrame, text: Column, dest: str, file_column: str,
                     order: list[str] | None = None, line_end: str = "\n") -> None:
    """Write each ``file_column`` value's records (``text``, one JSON value each) as one
    JSON array file of that name under ``dest``, in ``order`` order.

    Rows are shuffled by file once, before their text is made, and flow through to the one
    task that writes their file; none of them is held whole. Every element carries the array
    framing and ends in ``line_end`` (a blank puts the array on one line). The partition
    folders Spark writes are renamed to the file names afterwards (metadata-only moves).
    """
    if not order:
        df = df.withColumn("_pos", F.monotonically_increasing_id())
        order = ["_pos"]
    # A name that can't be null keeps the rows' order up to the writer, which would sort by name alone otherwise.
    named = df.withColumn("_file", F.coalesce(F.col(file_column).cast("string"), F.lit(NO_NAME)))
    # A stated number of tasks is kept: many small files take long to write one after another, however few their bytes.
    named = named.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_file")
    w = Window.partitionBy("_file").orderBy(*order)
    framed = F.concat(F.when(F.row_number().over(w) == 1, F.lit(f"[{line_end}")).otherwise(F.lit("")),
                      text,
                      F.when(F.lead(F.lit(1)).over(w).isNull(), F.lit(f"{line_end}]")).otherwise(F.lit(",")))
    staging = f"{dest.rstrip('/')}/_staging"
    (named.select("_file", framed.alias("value"))
     .write.mode("errorifexists").option("lineSep", line_end).partitionBy("_file").text(staging))
    _promote_partition_files(df.sparkSession, staging, dest)


def write_json_drops(table: DataFrame, fields: list[str], dest: str,
                     file_column: str = "source_file") -> DataFrame:
    """Write a landed table back out as drop files named by ``file_column``, each one
    JSON array of the rows' ``fields`` (nulls written as JSON null). Returns one row
    per file with its record count."""
    write_drop_files(table, _json_elements(table, fields), dest, file_column)
    return (table.groupBy(F.col(file_column).alias("file_name"))
            .agg(F.count(F.lit(1)).alias("records")))


def _promote_partition_files(spark: SparkSession, staging: str, dest: str) -> None:
    """Rename ``staging/_file=<name>/part-*`` to ``dest/<name>`` (metadata-only moves),
    then remove the staging folder this writer created."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(staging)
    fs = root.getFileSystem(conf)
    target = jvm.org.apache.hadoop.fs.Path(dest)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("_file="):
            continue
        parts = [p for p in fs.listStatus(status.getPath())
                 if p.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file under {name}, found {len(parts)}")
        file_name = unescape(name[len("_file="):])
        path = jvm.org.apache.hadoop.fs.Path(target, file_name)
        # Some file systems answer a failed move with false instead of an error, others replace the file.
        if fs.exists(path) or not fs.rename(parts[0].getPath(), path):
            raise FileExistsError(f"could not move {file_name} to {dest}; its records stay under {staging}")
    fs.delete(root, True)


# ---------------------------------------------------------------------------
# Raw JSON audits of landed records


def kind_of(file_name: Column) -> Column:
    return (F.when(file_name.startswith(MESSAGE_PREFIX), "messages")
            .when(file_name.startswith(ORDER_PREFIX), "orders"))


def schema_for(kind: str) -> StructType:
    return MESSAGE_SCHEMA if kind == "messages" else ORDER_SCHEMA


def field_kinds(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per landed record: its kind, the parsed object (NULL when not a JSON object) and
    the JSON type of every declared field of that kind."""
    recs = landing.select("file_name", "record_no", "record", "arrived_at", *keep,
                          kind_of(F.col("file_name")).alias("kind"),
                          parse_object(F.col("record")).alias("_obj"))
    recs = recs.where(F.col("kind").isNotNull())
    names = sorted(set(MESSAGE_SCHEMA.fieldNames()) | set(ORDER_SCHEMA.fieldNames()))
    raw = recs.select("*", field_types(F.col("_obj")).alias("_types"))
    return raw.select(*recs.columns, *[kind_of_type(F.element_at("_types", F.lit(n))).alias(f"_t_{n}")
                                       for n in names])


def _faults(kind: str) -> tuple[Column, Column]:
    """(missing any expected field, any present non-null value of the wrong type)."""
    missing, wrong = F.lit(False), F.lit(False)
    for f in schema_for(kind).fields:
        t = F.col(f"_t_{f.name}")
        missing = missing | (t == "absent")
        wrong = wrong | (~t.isin("absent", "null", declared_kind(f.dataType)))
    return missing, wrong


def record_faults(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per landed record: ``not_json``, ``missing_field`` and ``wrong_type`` flags."""
    typed = field_kinds(landing, keep)
    m_missing, m_wrong = _faults("messages")
    o_missing, o_wrong = _faults("orders")
    is_msg = F.col("kind") == "messages"
    not_json = F.col("_obj").isNull()
    return typed.select(
        "file_name", "record_no", "record", "arrived_at", *keep, "kind",
        not_json.alias("not_json"),
        (~not_json & F.when(is_msg, m_missing).otherwise(o_missing)).alias("missing_field"),
        (~not_json & F.when(is_msg, m_wrong).otherwise(o_wrong)).alias("wrong_type"))


def corrupt_records(landing: DataFrame) -> DataFrame:
    """Records a strict reader must reject, with the first reason that applies."""
    faults = record_faults(landing)
    reason = (F.when(F.col("not_json"), "not_json")
              .when(F.col("missing_field"), "missing_field")
              .when(F.col("wrong_type"), "wrong_type"))
    return faults.select("file_name", "record_no", "record", present(reason).alias("reason"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the record readers and audits

READ_MESSAGE_DROPS_SQL = f"SELECT * FROM {sql.MESSAGE_RECORDS}"
READ_ORDER_DROPS_SQL = f"SELECT * FROM {sql.ORDER_RECORDS}"

_MESSAGE_KINDS = {"senderAppType": "s", "customerId": "i", "fromId": "i", "toId": "i",
                  "chatStartedByMessage": "b", "orderId": "i", "orderStage": "s",
                  "courierId": "i", "messageSentTime": "s"}
_ORDER_KINDS = {"orderId": "i", "cityCode": "s"}
_DUCK_TYPES = {"i": "('BIGINT', 'UBIGINT')", "b": "('BOOLEAN')", "s": "('VARCHAR')"}


def _missing_sql(kinds: dict[str, str]) -> str:
    return " OR ".join(f"json_type(record, '$.{f}') IS NULL" for f in kinds)


def _wrong_sql(kinds: dict[str, str]) -> str:
    return " OR ".join(f"json_type(record, '$.{f}') NOT IN {_DUCK_TYPES[k]} "
                       f"AND json_type(record, '$.{f}') <> 'NULL'" for f, k in kinds.items())


_FAULTS_SQL = f"""
  SELECT file_name, record_no, record, arrived_at, is_obj,
    starts_with(file_name, 'customer_courier_chat_messages_') AS is_msg,
    CASE WHEN NOT is_obj THEN false
         WHEN starts_with(file_name, 'customer_courier_chat_messages_') THEN {_missing_sql(_MESSAGE_KINDS)}
         ELSE {_missing_sql(_ORDER_KINDS)} END AS missing_field,
    CASE WHEN NOT is_obj THEN false
         WHEN starts_with(file_name, 'customer_courier_chat_messages_') THEN coalesce({_wrong_sql(_MESSAGE_KINDS)}, false)
         ELSE coalesce({_wrong_sql(_ORDER_KINDS)}, false) END AS wrong_type
  FROM {sql.LANDED}
  WHERE starts_with(file_name, 'customer_courier_chat_messages_') OR starts_with(file_name, 'orders_')"""

CORRUPT_RECORDS_SQL = f"""
SELECT file_name, record_no, record,
       CASE WHEN NOT is_obj THEN 'not_json' WHEN missing_field THEN 'missing_field'
            ELSE 'wrong_type' END AS reason
FROM ({_FAULTS_SQL}) WHERE NOT is_obj OR missing_field OR wrong_type"""


def _type_rules_sql(kind: str, prefix: str, rules: list[tuple[str, str]]) -> str:
    parts = []
    for field, rule in rules:
        jt = f"json_type(record, '$.{field}')"
        if rule == "not_null":
            bad = f"{jt} IS NULL OR {jt} = 'NULL'"
        elif rule == "is_string":
            bad = f"{jt} NOT IN ('VARCHAR', 'NULL')"
        else:
            bad = f"{jt} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
        parts.append(f"SELECT '{kind}' AS kind, '{field}' AS field, '{rule}' AS rule, count(*) AS rows_checked, "
                     f"count(*) FILTER (WHERE {bad}) AS rows_failed "
                     f"FROM {sql.LANDED} WHERE is_obj AND starts_with(file_name, '{prefix}')")
    return "\nUNION ALL ".join(parts)


LANDING_TYPE_AUDIT_SQL = _type_rules_sql("messages", "customer_courier_chat_messages_", [
    ("senderAppType", "not_null"), ("senderAppType", "is_string"),
    ("customerId", "not_null"), ("customerId", "numeric"), ("fromId", "not_null"), ("fromId", "numeric"),
    ("toId", "not_null"), ("toId", "numeric"), ("orderId", "not_null"), ("orderId", "numeric"),
    ("orderStage", "not_null"), ("orderStage", "is_string"),
    ("courierId", "not_null"), ("courierId", "numeric"), ("messageSentTime", "not_null"),
]) + "\nUNION ALL " + _type_rules_sql("orders", "orders_", [
    ("cityCode", "not_null"), ("cityCode", "is_string"), ("orderId", "not_null"), ("orderId", "numeric"),
])

INFER_DROP_SCHEMA_SQL = f"""
WITH r AS (
  SELECT CASE WHEN starts_with(file_name, 'customer_courier_chat_messages_') THEN 'messages'
              ELSE 'orders' END AS kind, record
  FROM {sql.LANDED}
  WHERE is_obj AND (starts_with(file_name, 'customer_courier_chat_messages_') OR starts_with(file_name, 'orders_'))
), e AS (
  SELECT kind, k AS field, json_type(record, '$."' || k || '"') AS jt
  FROM (SELECT kind, record, unnest(json_keys(record)) AS k FROM r)
), a AS (
  SELECT kind, field, count(*) AS records_with_field,
         count(*) FILTER (WHERE jt <> 'NULL') AS vals,
         count(*) FILTER (WHERE jt IN ('BIGINT', 'UBIGINT')) AS ints,
         count(*) FILTER (WHERE jt IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS nums,
         count(*) FILTER (WHERE jt = 'BOOLEAN') AS bools
  FROM e GROUP BY ALL
)
SELECT kind, field, records_with_field,
       CASE WHEN vals = 0 THEN 'string' WHEN ints = vals THEN 'bigint' WHEN nums = vals THEN 'double'
            WHEN bools = vals THEN 'boolean' ELSE 'string' END AS inferred_type
FROM a"""

CONVERSATION_REPORT_FILE_ORDER_SQL = f"""
WITH m AS (SELECT * FROM {sql.MESSAGE_RECORDS} WHERE orderId IS NOT NULL),
o AS (SELECT * FROM {sql.ORDER_RECORDS} WHERE orderId IS NOT NULL),
j AS (
  SELECT m.orderId AS order_id, {sql.t('m.messageSentTime')} AS t, {sql.sender_type('m.senderAppType')} AS st,
         m.orderStage AS stage, m.file_name AS mf, m.record_no AS mr,
         o.cityCode AS city, o.file_name AS of_, o.record_no AS orn
  FROM m JOIN o ON o.orderId = m.orderId
)
SELECT order_id, arg_min_null(city, (of_, orn)) AS city_code,
       min(t) FILTER (WHERE st = 'Courier') AS first_courier_message,
       min(t) FILTER (WHERE st = 'Customer') AS first_customer_message,
       count(*) FILTER (WHERE st = 'Courier') AS num_messages_courier,
       count(*) FILTER (WHERE st = 'Customer') AS num_messages_customer,
       arg_min_null(st, (mf, mr)) AS first_message_by,
       min(t) AS conversation_started_at, max(t) AS last_message_time,
       arg_max_null(stage, (mf, mr)) AS last_message_order_stage,
       abs({sql.epoch("min(t) FILTER (WHERE st = 'Customer')")} - {sql.epoch("min(t) FILTER (WHERE st = 'Courier')")})
         AS first_response_time_delay_seconds
FROM j GROUP BY order_id"""

WRITE_JSON_DROPS_SQL = """
SELECT source_file AS file_name, 'messages' AS kind, count(*) AS records FROM chat_messages GROUP BY source_file
UNION ALL
SELECT source_file, 'orders', count(*) FROM delivery_orders GROUP BY source_file"""
