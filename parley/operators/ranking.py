"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, group: Column, bucket: Column, order: list[str], output: str = "rank") -> DataFrame:
    """Adds each row's number, from 1, within its group in ``order`` order.

    ``bucket`` never falls along that order and cuts a group into pieces that one task can sort.
    A piece's rows count on from the rows of the pieces before it. The table of pieces has one row
    for each bucket of a group, so choose buckets whose number doesn't grow with the data.
    """
    keyed = rows.withColumn("_group", group).withColumn("_bucket", bucket)
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_group", "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    numbered = keyed.withColumn("_place", F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy(*order)))
    same = numbered["_group"].eqNullSafe(starts["_group"]) & numbered["_bucket"].eqNullSafe(starts["_bucket"])
    return numbered.join(starts, same).select(*[numbered[c] for c in rows.columns], (F.col("_start") + F.col("_place")).alias(output))
