"""Shared steps of the corpus operators: text passes in Arrow batches and saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.words import slices
from parley.session import scratch_dir


def documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A corpus table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The id and text of each document, with any further columns asked for and no others."""
    kept = [F.col(f"`{c}`") for c in columns]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *kept)


def over_texts(rows: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, column: str = "text") -> DataFrame:
    """Apply ``work`` to runs of rows of a few megabytes of text and return the columns it makes."""
    names = [part.strip().split(" ")[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                made = work(part)
                yield pa.RecordBatch.from_arrays([pa.array(made[n]) if not isinstance(made[n], pa.Array) else made[n] for n in names], names)

    return rows.mapInArrow(run, schema)


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
