"""Incremental report: fold newly arrived drop files into a store instead of recomputing all history.

The store keeps, for every drop file, the mergeable per-order state of its records (role minima,
counts, extreme times and tie-break keys; least city). States of different files merge in any
order, so the report over all of them needs no log of runs. Every file has a folder of its own
that is always replaced as a whole: writing a file twice changes nothing, and jobs that
share a store never overwrite each other's files. A state also lists the records it counts, so a
file may arrive in several parts, late, repeatedly, or from a stream and an hourly job alike.

Compaction copies all states into a few files sorted by drop file. Later reads take those and
only the folders written since. Withdrawing files recomputes the orders they name from the
states of all other files, as minima and maxima can't be subtracted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.utils import AnalysisException

from parley.functions import sqltext as sql
from parley.functions.time import utc_hour
from parley.operators.report import KEY_TYPE, merge_aggregates, message_keys, report_columns, state_aggregates
from parley.schemas import REPORT_COLUMNS
from parley.session import deal_out, scratch_dir
from parley.sources.drops import read_message_drops, read_order_drops

# One row per drop file and order. ``messages`` and ``order_rows`` count its records; ``records``
# lists their positions in the file, or is NULL where the file was counted as a whole.
STATE_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("first_courier", TimestampType()), StructField("first_customer", TimestampType()),
    StructField("n_courier", LongType()), StructField("n_customer", LongType()),
    StructField("started_at", TimestampType()), StructField("last_at", TimestampType()),
    StructField("first_key", KEY_TYPE), StructField("last_key", KEY_TYPE), StructField("messages", LongType()),
    StructField("city_code", StringType()), StructField("order_rows", LongType()),
    StructField("records", ArrayType(LongType())), StructField("source_file", StringType()),
])
SNAPSHOT_FILES = 64


def _merged() -> list[F.Column]:
    """Aggregates that merge several state rows into one, apart from ``records``."""
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("messages", "order_rows")]
    return [*merge_aggregates(), *counts, F.min("city_code").alias("city_code")]


def file_states(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """The state of each drop file and order from rows with ``source_file`` and, where the
    rows are records of a file, ``record_no``."""
    def positions(df: DataFrame) -> F.Column:
        return F.collect_list("record_no") if "record_no" in df.columns else F.lit(None).cast("array<long>")

    keep = ("source_file", "record_no") if "record_no" in messages.columns else ("source_file",)
    keyed = message_keys(messages, keep).where("order_id is not null")
    if "record_no" not in messages.columns:
        # A whole table: its rows are sorted to be grouped, which takes little memory only where a task has few of them.
        keyed = deal_out(keyed, "source_file", "order_id")
    of_messages = keyed.groupBy("source_file", "order_id").agg(*state_aggregates(), F.count("*").alias("messages"), positions(messages).alias("records"))
    of_orders = (orders.where("orderId is not null").groupBy("source_file", F.col("orderId").alias("order_id"))
                 .agg(F.min("cityCode").alias("city_code"), F.count("*").alias("order_rows"), positions(orders).alias("records")))
    both = of_messages.unionByName(of_orders, allowMissingColumns=True)
    return both.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA.fields])


def order_states(states: DataFrame) -> DataFrame:
    """One row per order with the report's columns, each from the records that exist, and
    whether any message and any order record names it."""
    merged = deal_out(states.where("order_id is not null"), "order_id").groupBy("order_id").agg(*_merged())
    flags = merged.withColumns({"has_messages": F.col("messages") > 0, "has_order": F.col("order_rows") > 0})
    return report_columns(flags, "has_messages", "has_order").select(*REPORT_COLUMNS, "has_messages", "has_order")


def report_of(states: DataFrame) -> DataFrame:
    """The report over the drop files of these states."""
    return order_states(states).where("has_messages and has_order").select(*REPORT_COLUMNS)


class ReportStore:
    """The states of all drop files counted so far, below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _snapshot(self) -> str | None:
        """The folder of the latest finished compaction."""
        made = self._table("snapshots")
        return None if made is None else f"{self.root}/snapshot/{made.orderBy(F.desc('made_at'), 'name').first()['name']}"

    def _files(self) -> DataFrame:
        """The states in the folders of drop files."""
        files = self._table("files", STATE_SCHEMA)
        return self.spark.createDataFrame([], STATE_SCHEMA) if files is None else files

    def _written(self) -> list[str]:
        """Names of all state files in the folders of drop files."""
        return self._files().inputFiles()

    def states(self) -> DataFrame:
        """One row per drop file and order."""
        snapshot, newer = self._snapshot(), self._files()
        if snapshot is None:
            return newer
        older = self.spark.read.schema(STATE_SCHEMA).parquet(f"{snapshot}/states")
        # Spark never reuses the name of a file, so what was written since the snapshot is known by name.
        copied = {row[0] for row in self.spark.read.parquet(f"{snapshot}/copied").collect()}
        written = newer.inputFiles()
        since = [path for path in written if path not in copied]
        if not since:
            return older
        if len(since) < len(written):
            newer = self.spark.read.schema(STATE_SCHEMA).option("basePath", f"{self.root}/files").parquet(*since)
        return older.join(newer.select("source_file").distinct(), "source_file", "left_anti").unionByName(newer)

    def report(self) -> DataFrame:
        """The current report."""
        return report_of(self.states())

    def _replace(self, states: DataFrame) -> None:
        (states.repartition("source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(f"{self.root}/files"))

    def add_tables(self, messages: DataFrame, orders: DataFrame) -> None:
        """Count the rows of landed tables, whose drop files are complete, in one large write."""
        copied, added = self._written(), file_states(messages, orders)
        if copied or self._snapshot():
            # The names come from the tables, so that their states are worked out once.
            names = [rows.where("orderId is not null").select("source_file") for rows in (messages, orders)]
            added = self.states().join(names[0].unionByName(names[1]).distinct(), "source_file", "left_anti").unionByName(added)
        self._copy(added, copied)

    def fold(self, landing: DataFrame) -> bool:
        """Count all landed records that are not counted yet. Returns whether there were any."""
        # One name for each drop file at hand; their folders are then all that is read.
        names = [row[0] for row in landing.select("file_name").distinct().collect()]
        known = self.states().where(F.col("source_file").isin(names))
        counted = known.select("source_file", F.explode_outer("records").alias("record_no"))

        def fresh(rows: DataFrame) -> DataFrame:
            rows = rows.withColumnRenamed("file_name", "source_file")
            whole = counted.where("record_no is null").select("source_file").distinct()
            return rows.join(whole, "source_file", "left_anti").join(counted, ["source_file", "record_no"], "left_anti")

        path = scratch_dir(self.spark, "fresh-states")
        file_states(fresh(read_message_drops(landing)), fresh(read_order_drops(landing))).write.parquet(path)
        added = self.spark.read.schema(STATE_SCHEMA).parquet(path)
        changed = [row[0] for row in added.select("source_file").distinct().collect()]
        if changed:
            both = known.where(F.col("source_file").isin(changed)).unionByName(added)
            records = F.flatten(F.collect_list("records")).alias("records")
            self._replace(both.groupBy("source_file", "order_id").agg(*_merged(), records).select(*STATE_SCHEMA.names))
        return bool(changed)

    def compact(self) -> DataFrame:
        """Copy the states of all files into a few large files that later reads take instead.

        Returns the states by order. A compaction that stops half way is never read, and files
        counted meanwhile stay in their own folders until the next one.
        """
        # Listed first: what is written from here on counts as newer than the copy.
        copied = self._written()
        self._copy(self.states(), copied)
        return order_states(self.states())

    def _copy(self, states: DataFrame, copied: list[str]) -> None:
        """Make ``states`` the snapshot that later reads take instead of the ``copied`` files."""
        name = uuid.uuid4().hex
        # Parting by ranges of files would work out all states twice, first to find the ranges.
        # A large file goes to several parts.
        by_file = states.repartition(SNAPSHOT_FILES, "source_file", F.expr("pmod(order_id, 16)")).sortWithinPartitions("source_file", "order_id")
        by_file.select(*STATE_SCHEMA.names).write.parquet(f"{self.root}/snapshot/{name}/states")
        paths = self.spark.createDataFrame([(path,) for path in copied], "path string")
        paths.coalesce(1).write.parquet(f"{self.root}/snapshot/{name}/copied")
        made = self.spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("made_at"))
        made.coalesce(1).write.mode("append").parquet(f"{self.root}/snapshots")

    def withdraw(self, names: list[str]) -> DataFrame:
        """Take the records of these drop files out again.

        Returns the change of every order whose report row differs afterwards: 'update' with
        its new row, or 'delete'. Withdrawn files stay known and are not counted when they
        arrive again; a corrected file comes under a new name. Unknown names change nothing.
        """
        states, gone = self.states(), F.col("source_file").isin(names)
        touched = states.join(states.where(gone).select("order_id").distinct(), "order_id", "left_semi")
        path = scratch_dir(self.spark, "withdrawn")
        report_changes(report_of(touched), report_of(touched.where(~gone))).write.parquet(path)
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA.fields[:-1]]
        self._replace(states.where(gone).select("source_file").distinct().select(*empty, "source_file"))
        return self.spark.read.parquet(path)


def bootstrap(store: ReportStore, messages: DataFrame, orders: DataFrame) -> None:
    """Seed the store with the already landed tables."""
    store.add_tables(messages, orders)


def refresh_hour(store: ReportStore, landing: DataFrame, hour: dt.datetime) -> bool:
    """Count the drop files that arrived in one clock hour and were not counted yet."""
    start = hour.replace(minute=0, second=0, microsecond=0)
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    in_hour = landing.where((F.col("arrived_at") >= F.lit(start))
                            & (F.col("arrived_at") < F.lit(start + dt.timedelta(hours=1))))
    return store.fold(in_hour)


def arrival_hours(landing: DataFrame) -> list[dt.datetime]:
    """Distinct UTC arrival hours, oldest first (one row per hour, bounded by time span)."""
    hours = landing.select(utc_hour("arrived_at").alias("h")).distinct().orderBy("h").collect()
    return [r.h.replace(tzinfo=dt.timezone.utc) if r.h.tzinfo is None else r.h for r in hours]


def hourly_report_refresh(spark: SparkSession, root: str, messages: DataFrame,
                          orders: DataFrame, landing: DataFrame, one_by_one: bool = False) -> DataFrame:
    """Start from the landed tables, then count every arrival hour in time order: one Spark job
    per hour (``one_by_one``, the hourly cadence) or all pending hours at once."""
    store = ReportStore(spark, root)
    bootstrap(store, messages, orders)
    if one_by_one:
        for hour in arrival_hours(landing):
            refresh_hour(store, landing, hour)
    else:
        store.fold(landing)
    return store.report()


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows turning ``old`` into ``new``: 'insert' for new orders, 'update' for orders whose row
    differs in any column (NULL equal to NULL), 'delete' for orders that are gone."""
    cols = [c for c in REPORT_COLUMNS if c != "order_id"]
    before = old.select("order_id", F.struct(*cols).alias("_old"))
    after = new.select("order_id", F.struct(*cols).alias("_new"))
    action = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "update"))
    return (before.join(after, "order_id", "full").withColumn("action", action).where("action is not null")
            .select("action", "order_id", "_new.*"))


def apply_changes(report: DataFrame, changes: DataFrame) -> DataFrame:
    """The report with a change set applied by order id."""
    kept = report.join(changes.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(changes.where("action <> 'delete'").select(*REPORT_COLUMNS))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the report over everything that arrived, and the change
# set from the landed-data report to it.

FULL_REPORT_SQL = f"SELECT * FROM {sql.FULL_REPORT}"

_CHANGES = f"""(
  SELECT CASE WHEN o.order_id IS NULL THEN 'insert' ELSE 'update' END AS action, n.*
  FROM {sql.FULL_REPORT} n LEFT JOIN {sql.REPORT} o ON o.order_id = n.order_id
  WHERE o.order_id IS NULL
     OR (n.city_code, n.first_courier_message, n.first_customer_message, n.num_messages_courier,
         n.num_messages_customer, n.first_message_by, n.conversation_started_at, n.last_message_time,
         n.last_message_order_stage, n.first_response_time_delay_seconds)
        IS DISTINCT FROM
        (o.city_code, o.first_courier_message, o.first_customer_message, o.num_messages_courier,
         o.num_messages_customer, o.first_message_by, o.conversation_started_at, o.last_message_time,
         o.last_message_order_stage, o.first_response_time_delay_seconds))"""

REPORT_UPSERT_MERGE_SQL = f"SELECT * FROM {_CHANGES}"

LATE_DATA_IMPACT_SQL = f"""
WITH n AS (SELECT order_id, {sql.utc_date('conversation_started_at')} AS d FROM {sql.FULL_REPORT}),
c AS (SELECT order_id, action FROM {_CHANGES}),
per AS (
  SELECT n.d AS conversation_date, count(*) AS orders,
         count(*) FILTER (WHERE c.action = 'insert') AS inserted,
         count(*) FILTER (WHERE c.action = 'update') AS updated
  FROM n LEFT JOIN c USING (order_id) GROUP BY n.d
),
late AS (SELECT {sql.utc_date(sql.t())} AS d, count(*) AS late_messages
         FROM {sql.MESSAGE_RECORDS} GROUP BY ALL)
SELECT per.*, coalesce(late.late_messages, 0) AS late_messages
FROM per LEFT JOIN late ON late.d IS NOT DISTINCT FROM per.conversation_date"""

_FAULTY = "timezone('UTC', arrived_at)::DATE = DATE '2024-01-15' AND source_file IN (SELECT source_file FROM chat_messages UNION SELECT source_file FROM delivery_orders)"
_WITHOUT_FAULTY = sql.report_over(f"(SELECT * FROM {sql.ALL_MESSAGES} WHERE NOT ({_FAULTY}))", f"(SELECT * FROM {sql.ALL_ORDERS} WHERE NOT ({_FAULTY}))")

# The default withdrawal: the files of the landed tables that were read on 2024-01-15.
RETRACT_DROP_FILES_SQL = f"""
SELECT CASE WHEN n.order_id IS NULL THEN 'delete' ELSE 'update' END AS action, o.order_id,
       {", ".join(f"n.{c}" for c in REPORT_COLUMNS if c != "order_id")}
FROM {sql.FULL_REPORT} o LEFT JOIN {_WITHOUT_FAULTY} n ON n.order_id = o.order_id
WHERE n.order_id IS NULL OR ({", ".join(f"n.{c}" for c in REPORT_COLUMNS)}) IS DISTINCT FROM ({", ".join(f"o.{c}" for c in REPORT_COLUMNS)})"""

# Orders that lack one side appear in a report that gives them an empty record of that side.
STORE_COMPACTION_SQL = f"""
WITH m AS (SELECT DISTINCT orderId AS order_id FROM {sql.ALL_MESSAGES} WHERE orderId IS NOT NULL),
o AS (SELECT DISTINCT orderId AS order_id FROM {sql.ALL_ORDERS} WHERE orderId IS NOT NULL),
every AS (SELECT order_id FROM m UNION SELECT order_id FROM o)
SELECT r.*, r.order_id IN (SELECT order_id FROM m) AS has_messages, r.order_id IN (SELECT order_id FROM o) AS has_order
FROM {sql.report_over(
    f"(SELECT {sql.MESSAGE_COLUMNS} FROM {sql.ALL_MESSAGES} UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, order_id, NULL, NULL, NULL FROM every)",
    f"(SELECT orderId, cityCode FROM {sql.ALL_ORDERS} UNION ALL SELECT order_id, NULL FROM every)")} r"""
