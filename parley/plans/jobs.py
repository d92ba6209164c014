"""Jobs over a folder of landed tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``chat_messages``, ``delivery_orders``, ``landing_records``,
``city_codes`` and ``order_stages`` as Parquet. Every job reads whole tables and
leaves the plan to Catalyst; nothing is collected to the driver unless stated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import approx, audits, model, normalize, quality, report, sequences, stats
from parley.functions.time import parse_sent_time, utc_date
from parley.plans import batch, incremental, layers
from parley.schemas import MESSAGE_FIELDS, ORDER_FIELDS
from parley.session import scratch_dir
from parley.sources import drops, inference, sinks, tables



def conversation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per order having both messages and an order row."""
    return report.conversation_report(tables.chat_messages(spark, folder),
                                      tables.delivery_orders(spark, folder))


def normalize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages projected to order, parsed sending time, stage and sender type."""
    return normalize.normalize_messages(tables.chat_messages(spark, folder))


def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id: least city and number of order rows."""
    return normalize.normalize_orders(tables.delivery_orders(spark, folder))


def messages_with_city(spark: SparkSession, folder: str) -> DataFrame:
    """Messages joined to every order row of their order, as a plain join does."""
    return report.attach_city(normalize.normalize_messages(tables.chat_messages(spark, folder)),
                              tables.delivery_orders(spark, folder))


# ---------------------------------------------------------------------------
# Quality suites


def messages_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and failed per declared rule of the message source."""
    return quality.messages_quality_report(tables.chat_messages(spark, folder),
                                           tables.order_stages(spark, folder))


def orders_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and failed per declared rule of the order source."""
    return quality.orders_quality_report(tables.delivery_orders(spark, folder),
                                         tables.city_codes(spark, folder))


def report_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and failed per declared rule of the conversation report."""
    return quality.report_quality_report(conversation_report(spark, folder),
                                         tables.city_codes(spark, folder),
                                         tables.order_stages(spark, folder))


# ---------------------------------------------------------------------------
# Audits of the landed tables


def _m(spark: SparkSession, folder: str) -> DataFrame:
    return tables.chat_messages(spark, folder)


def _o(spark: SparkSession, folder: str) -> DataFrame:
    return tables.delivery_orders(spark, folder)


def parse_sent_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How sending times are written: utc, offset, null, blank or invalid."""
    return audits.parse_sent_time_audit(_m(spark, folder))


def sender_role_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every sender app value with its sender type, role and message count."""
    return audits.sender_role_catalog(_m(spark, folder))


def orphan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message order ids that are NULL or have no order row, with counts."""
    return audits.orphan_messages(_m(spark, folder), _o(spark, folder))


def orders_without_chat(spark: SparkSession, folder: str) -> DataFrame:
    """Orders no message mentions, with city and row count."""
    return audits.orders_without_chat(_m(spark, folder), _o(spark, folder))


def duplicate_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with several rows and the cities they claim."""
    return audits.duplicate_order_keys(_o(spark, folder))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message values seen more than once, with copies and files."""
    return audits.duplicate_messages(_m(spark, folder))


def chat_start_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose chat-start flag is missing, repeated or misplaced."""
    return audits.chat_start_flag_audit(_m(spark, folder))


def participant_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with several customers or couriers or ids contradicting the role."""
    return audits.participant_consistency_audit(_m(spark, folder))


def conversation_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders have each number of message rows."""
    return audits.conversation_length_histogram(_m(spark, folder))


def customer_courier_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each customer and courier meet."""
    return audits.customer_courier_pairs(_m(spark, folder))


def city_code_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Raw city codes, their cleaned form and whether it is valid."""
    return audits.city_code_cleanup(_o(spark, folder), tables.city_codes(spark, folder))


def drop_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed drop file: rows, repeats, ingestion time and sending span."""
    return audits.drop_file_stats(_m(spark, folder), _o(spark, folder))


# ---------------------------------------------------------------------------
# Sequences in time order


def stage_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stage goes backwards between consecutive messages."""
    return sequences.stage_regressions(_m(spark, folder), tables.order_stages(spark, folder))


def stage_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage-to-stage transitions between consecutive messages."""
    return sequences.stage_transition_counts(_m(spark, folder), tables.order_stages(spark, folder))


def reply_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: switches between customer and courier, and runs per side."""
    return sequences.reply_turns(_m(spark, folder))


def message_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: timed messages, mean and longest gap."""
    return sequences.message_gap_stats(_m(spark, folder))


def courier_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier: most conversations open at once, and when first."""
    return sequences.courier_peak_concurrency(_m(spark, folder))


# ---------------------------------------------------------------------------
# Figures over the report and the messages


def city_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and start date: conversations, messages, openers, mean delay."""
    return stats.city_daily_stats(conversation_report(spark, folder))


def hourly_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC sending hour: messages by side and orders chatting."""
    return stats.hourly_message_volume(_m(spark, folder))


def response_delay_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Exact delay distribution per city."""
    return stats.response_delay_by_city(conversation_report(spark, folder))


def conversation_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation length in time by last stage reached."""
    return stats.conversation_duration_stats(conversation_report(spark, folder))


def opener_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Who opens conversations per city."""
    return stats.opener_share_by_city(conversation_report(spark, folder))


def unanswered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations where one side never wrote."""
    return stats.unanswered_conversations(conversation_report(spark, folder))


def rolling_weekly_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and day: conversations that day and in the last seven days."""
    return stats.rolling_weekly_conversations(conversation_report(spark, folder))


def customer_repeat_rate_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: customers chatting on two or more orders."""
    return stats.customer_repeat_rate_by_city(_m(spark, folder), _o(spark, folder))


def platform_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per city, side and app platform."""
    return stats.platform_mix(_m(spark, folder), _o(spark, folder))


def courier_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier: orders, messages, own messages, active days."""
    return stats.courier_workload(_m(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, messages, own messages, first and last time."""
    return stats.customer_activity(_m(spark, folder))


def courier_reply_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and day: share of first replies within the target delay."""
    return stats.courier_reply_sla(_m(spark, folder), conversation_report(spark, folder))


def top_slowest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 orders with the longest first response delay."""
    return stats.top_slowest_responses(conversation_report(spark, folder))


def top_couriers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, the five couriers with the most orders."""
    return stats.top_couriers_per_city(_m(spark, folder), _o(spark, folder))


def hot_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 orders with the most message rows and their share."""
    return stats.hot_orders(_m(spark, folder))


def report_rollup_city_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Report totals by city and last stage with subtotals."""
    return stats.report_rollup_city_stage(conversation_report(spark, folder))


def report_invariant_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the report's internal laws."""
    return stats.report_invariant_check(conversation_report(spark, folder))


def courier_delay_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers with 20+ delayed conversations ranked by median delay."""
    return stats.courier_delay_ranking(_m(spark, folder), conversation_report(spark, folder))


def late_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending day: messages more than 1 h and 24 h late, worst lag."""
    return stats.late_arrival_lag(drops.landed_messages(_m(spark, folder),
                                                        tables.landing_records(spark, folder)))


def orders_arriving_after_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose order row landed after their first message."""
    landing = tables.landing_records(spark, folder)
    return stats.orders_arriving_after_messages(drops.landed_messages(_m(spark, folder), landing),
                                                drops.landed_orders(_o(spark, folder), landing))


# ---------------------------------------------------------------------------
# Landed drop records


def read_message_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Message drop records under the declared schema."""
    return drops.read_message_drops(tables.landing_records(spark, folder))


def read_order_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Order drop records under the declared schema."""
    return drops.read_order_drops(tables.landing_records(spark, folder))


def infer_drop_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The schema a reader would infer per kind and field."""
    types = inference.field_types(tables.landing_records(spark, folder))
    return types.select("kind", "field", "records_with_field", F.coalesce("type", F.lit("string")).alias("inferred_type"))


def inferred_drop_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store drop records with a typed column for every field found; return all their values."""
    return inference.store_inferred(tables.landing_records(spark, folder), scratch_dir(spark, "inferred"))


def corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Drop records a strict reader must reject, with the reason."""
    return drops.corrupt_records(tables.landing_records(spark, folder))


def landing_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON type rules of drop records: rows checked and failed."""
    return quality.landing_type_audit(drops.field_kinds(tables.landing_records(spark, folder)))


def conversation_report_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """Report over drop records by file position, counts multiplied by order rows."""
    landing = tables.landing_records(spark, folder)
    return report.conversation_report_file_order(drops.read_message_drops(landing),
                                                 drops.read_order_drops(landing))


# ---------------------------------------------------------------------------
# Late data and incremental refresh


def _all_messages(spark: SparkSession, folder: str) -> DataFrame:
    return drops.landed_messages(_m(spark, folder), tables.landing_records(spark, folder))


def _all_orders(spark: SparkSession, folder: str) -> DataFrame:
    return drops.landed_orders(_o(spark, folder), tables.landing_records(spark, folder))


def speed_layer(spark: SparkSession, folder: str, as_of: dt.datetime = layers.DEFAULT_AS_OF,
                hours: int = 24) -> DataFrame:
    """Message rows that arrived in the ``hours`` before ``as_of``."""
    return layers.speed_layer(_m(spark, folder), tables.landing_records(spark, folder), as_of, hours)


def merge_layers(spark: SparkSession, folder: str, as_of: dt.datetime = layers.DEFAULT_AS_OF,
                 hours: int = 24) -> DataFrame:
    """Batch and speed layers merged as multisets, with copies per distinct message."""
    m = _m(spark, folder)
    return layers.merge_layers(layers.batch_layer(m, as_of, hours),
                               layers.speed_layer(m, tables.landing_records(spark, folder), as_of, hours))


def late_aware_report(spark: SparkSession, folder: str, as_of: dt.datetime = layers.DEFAULT_AS_OF,
                      hours: int = 24) -> DataFrame:
    """The report over the merged batch and speed layers."""
    return layers.late_aware_report(_m(spark, folder), _o(spark, folder),
                                    tables.landing_records(spark, folder), as_of, hours)


def report_as_of(spark: SparkSession, folder: str,
                 as_of: dt.datetime = layers.DEFAULT_AS_OF) -> DataFrame:
    """The report from the rows that had arrived by ``as_of``."""
    return layers.report_as_of(_m(spark, folder), _o(spark, folder),
                               tables.landing_records(spark, folder), as_of)


def _old_and_new_reports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    old = conversation_report(spark, folder)
    new = report.conversation_report(_all_messages(spark, folder), _all_orders(spark, folder))
    return old, new


def report_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and updates that turn the landed-data report into the full report."""
    old, new = _old_and_new_reports(spark, folder)
    return incremental.report_changes(old, new)


def late_data_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per start date: orders, inserted and updated report rows, and late messages."""
    old, new = _old_and_new_reports(spark, folder)
    changes = incremental.report_changes(old, new).select("order_id", "action")
    dated = (new.select("order_id", utc_date("conversation_started_at").alias("conversation_date"))
             .join(changes, "order_id", "left"))
    per_date = dated.groupBy("conversation_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"))
    late = (drops.read_message_drops(tables.landing_records(spark, folder))
            .groupBy(utc_date(parse_sent_time("messageSentTime")).alias("_d"))
            .agg(F.count(F.lit(1)).alias("late_messages")))
    joined = per_date.join(late, per_date["conversation_date"].eqNullSafe(late["_d"]), "left")
    return joined.select("conversation_date", "orders", "inserted", "updated",
                         F.coalesce(F.col("late_messages"), F.lit(0)).alias("late_messages"))


def hourly_report_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bootstrap state from the landed tables, fold in each arrival hour, return the
    upserted report."""
    root = root or scratch_dir(spark, "hourly-report")
    return incremental.hourly_report_refresh(spark, root, _m(spark, folder), _o(spark, folder),
                                             tables.landing_records(spark, folder))


def _whole_store(spark: SparkSession, folder: str) -> incremental.ReportStore:
    """A new report store that has counted every landed file."""
    store = incremental.ReportStore(spark, scratch_dir(spark, "report-store"))
    incremental.bootstrap(store, _m(spark, folder), _o(spark, folder))
    store.fold(tables.landing_records(spark, folder))
    return store


def retract_drop_files(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Withdraw faulty drop files, by default those of one day, and return the changed orders."""
    store = _whole_store(spark, folder)
    if names is None:
        files = _m(spark, folder).select("source_file", "ingested_at").unionByName(_o(spark, folder).select("source_file", "ingested_at"))
        faulty = files.where(utc_date("ingested_at") == F.lit("2024-01-15").cast("date")).select("source_file").distinct()
        names = [row[0] for row in faulty.collect()]
    return store.withdraw(names)


def store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a report store that has counted every landed file; return its state by order."""
    return _whole_store(spark, folder).compact()


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each order's report row with the time it held."""
    return layers.report_history(_m(spark, folder), _o(spark, folder), tables.landing_records(spark, folder))


# ---------------------------------------------------------------------------
# Writers


def partitioned_report_store(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Write the report partitioned by UTC start date (whole replace) and read it back."""
    dest = dest or scratch_dir(spark, "report-by-date")
    sinks.write_partitioned(conversation_report(spark, folder), dest)
    return spark.read.parquet(dest)


def report_for_date_range(spark: SparkSession, folder: str, from_date: str = "2024-01-08",
                          to_date: str = "2024-01-14", dest: str | None = None) -> DataFrame:
    """Store the report by date, then read only the partitions in [from_date, to_date]."""
    dest = dest or scratch_dir(spark, "report-by-date")
    sinks.write_partitioned(conversation_report(spark, folder), dest)
    return sinks.read_date_range(spark, dest, from_date, to_date)


def write_json_drops(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Write both landed tables back out as JSON array drop files, one per source file."""
    dest = dest or scratch_dir(spark, "drops")
    m = drops.write_json_drops(_m(spark, folder), list(MESSAGE_FIELDS), dest)
    o = drops.write_json_drops(_o(spark, folder), list(ORDER_FIELDS), dest)
    return (m.select("file_name", F.lit("messages").alias("kind"), "records")
            .unionByName(o.select("file_name", F.lit("orders").alias("kind"), "records")))


def write_report_csv_local_zone(spark: SparkSession, folder: str, zone: str = "+01:00",
                                dest: str | None = None) -> DataFrame:
    """Write the report as CSV with zoned millisecond timestamps; return the text rows."""
    dest = dest or scratch_dir(spark, "report-csv")
    path = sinks.write_csv(conversation_report(spark, folder), dest, zone)
    return sinks.read_csv_text(spark, path)


def checked_conversation_report(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """All 59 rule results; the report is written only when every rule passes."""
    dest = dest or scratch_dir(spark, "checked-report")
    try:
        return batch.run_checked(_m(spark, folder), _o(spark, folder), tables.city_codes(spark, folder),
                                 tables.order_stages(spark, folder), dest)
    except batch.QualityGateFailed as failed:
        return failed.results


def quarantine_bad_messages(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Quarantined messages with the rules they fail; accepted rows are stored beside them."""
    dest = dest or scratch_dir(spark, "quarantine")
    return batch.quarantine_messages(_m(spark, folder), tables.order_stages(spark, folder), dest)


# ---------------------------------------------------------------------------
# Approximate answers, sampling and a delay model


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delay percentiles per city."""
    return approx.approx_delay_percentiles(conversation_report(spark, folder))


def approx_distinct_customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per city and day."""
    return approx.approx_distinct_customers_by_city(_m(spark, folder), _o(spark, folder))


def approx_distinct_couriers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct couriers per day."""
    return approx.approx_distinct_couriers_by_day(_m(spark, folder))


def approx_heavy_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders holding at least 1% of messages, in bounded memory."""
    return approx.approx_heavy_orders(_m(spark, folder))


def sample_conversations_by_city(spark: SparkSession, folder: str, fraction: float = 0.01,
                                 seed: int = 42) -> DataFrame:
    """About one report row in a hundred per city, the same for the same seed."""
    return approx.sample_conversations_by_city(conversation_report(spark, folder), fraction, seed)


def response_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of a delay model next to a mean baseline."""
    return model.response_delay_model(_m(spark, folder), conversation_report(spark, folder))


def response_delay_by_city_group(spark: SparkSession, folder: str) -> DataFrame:
    """First response delay by mainland / islands and by opener."""
    return stats.response_delay_by_city_group(conversation_report(spark, folder),
                                              tables.city_codes(spark, folder))
