"""Landed tables stored as Parquet, one folder of tables per environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The fields each landed table carries beyond the record fields.
MESSAGE_TABLE = "chat_messages"
ORDER_TABLE = "delivery_orders"
LANDING_TABLE = "landing_records"
CITY_TABLE = "city_codes"
STAGE_TABLE = "order_stages"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder laid out as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def chat_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGE_TABLE)


def delivery_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_TABLE)


def landing_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_TABLE)


def city_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CITY_TABLE)


def order_stages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGE_TABLE)
