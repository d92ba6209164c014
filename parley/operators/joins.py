"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, key: str, share: float = 0.001) -> list:
    """The keys that hold at least ``share`` of all rows, at most 2 / ``share`` of them.

    One pass in bounded memory. A few keys just below the share may be among them.
    """
    most = math.ceil(2 / share)
    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(`{key}`, {most}, {20 * most})").alias("top")).first()
    return [x["item"] for x in found["top"] or [] if x["item"] is not None and x["count"] >= share * found["rows"]]


def join_hot(large: DataFrame, small: DataFrame, key: str, parts: int = 64, share: float = 0.001) -> DataFrame:
    """Inner join on ``key`` where single keys may hold a large share of ``large``.

    The rows of such a key are dealt over ``parts`` groups by their content, each of which gets a copy of the
    key's rows in ``small``. All other rows join as usual. The result is that of a plain join.
    """
    hot = hot_keys(large, key, share)
    if not hot:
        return large.join(small, key)
    is_hot = F.col(key).isin(hot)
    dealt = large.withColumn("_part", F.when(is_hot, F.pmod(F.xxhash64(*large.columns), F.lit(parts))).otherwise(0).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(small.withColumn("_part", F.explode(copies)), [key, "_part"]).drop("_part")
