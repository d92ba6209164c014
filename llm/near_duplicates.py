"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes yields two signature values, its minimum and its
maximum, so a signature costs half the hash evaluations of plain MinHash. Signatures are
cut into bands; texts that share a band are candidates, and a candidate pair becomes a
link only when the Jaccard similarity of the two full shingle sets reaches the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import components
from llm.tables import documents, over_texts, save, text_rows
from llm.words import mix, shingles, words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 40
BAND_ROWS = 5
# A bucket whose open pairs number at most this many times its members is compared in full.
PAIRS_PER_MEMBER = 2
PIVOT_ROUNDS = 2
PIVOTS = 3

_MASKS = np.random.default_rng(7).integers(0, 2**63, (2, BANDS * BAND_ROWS // 2), dtype=np.uint64)


def min_max_signature(shingle_set: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the set under each permutation."""
    low = np.full(_MASKS.shape[1], 2**64 - 1, np.uint64)
    high = np.zeros(_MASKS.shape[1], np.uint64)
    for at in range(0, len(shingle_set), 512):
        part = (shingle_set[at : at + 512] ^ _MASKS[0][:, None]) * (_MASKS[1][:, None] | np.uint64(1))
        part ^= part >> np.uint64(32)
        part *= np.uint64(0x9FB21C651E98DF25)
        low, high = np.minimum(low, part.min(axis=1)), np.maximum(high, part.max(axis=1))
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    # Neighbouring positions come from different permutations within a band.
    rows = signature.reshape(BAND_ROWS, BANDS).T
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def _signature_columns(part: pa.RecordBatch) -> dict:
    sizes, codes, bands, done = [], [], [], {}
    for found in shingles(words(part["text"]), SHINGLE_WORDS):
        code = int(found.sum(dtype=np.uint64))
        if code not in done:
            done[code] = band_keys(min_max_signature(found)) if len(found) else np.zeros(0, np.int64)
        sizes.append(len(found))
        codes.append(code)
        bands.append(done[code])
    return {"doc_id": part["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "set_code": pa.array(np.array(codes, np.uint64).view(np.int64)),
            "bands": pa.array(bands, pa.list_(pa.int64()))}


def _set_columns(part: pa.RecordBatch) -> dict:
    found = list(shingles(words(part["text"]), SHINGLE_WORDS))
    codes = np.array([x.sum(dtype=np.uint64) for x in found], np.uint64)
    return {"node": pa.array(codes.view(np.int64)), "shingles": pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))}


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(left, "a").join(right, "b").filter(100 * common >= SIMILAR_PERCENT * union).select("a", "b")


def _able_to_link(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The members that some other set can resemble at all, with the number of their shingles
    that others hold too (``shared``).

    A link needs SIMILAR_PERCENT of a set's shingles in the other set, and those that occur in
    no other set can't be among them. An edit leaves several such shingles, so far copies drop out.
    """
    each = sets.join(members.select("node").distinct(), "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    alone = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).filter("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    shared = members.drop("shared").join(alone, "node", "left").withColumn("shared", F.col("n_shingles") - F.coalesce("alone", F.lit(0))).drop("alone")
    return shared.filter(100 * F.col("shared") >= SIMILAR_PERCENT * F.col("n_shingles"))


def _open_pairs(members: DataFrame, last: bool, turn: int) -> tuple[DataFrame | None, DataFrame | None]:
    """Pairs to compare within each bucket, and the members left for another turn; None where there are none.

    Only members of different components form pairs. A bucket with few such pairs is
    compared in full. In a large one every member first meets a few pivots, which join most
    of a group of near copies at a cost in proportion to its size. The first pivot of all is the
    member that meets most others over all buckets: the text that the copies were made from.
    """
    names = [f"pivot_{k}" for k in range(PIVOTS)]
    chance = lambda k: F.xxhash64("node", F.lit(PIVOTS * turn + k))
    pivots = [F.min(F.struct(F.lit(0).cast("long") if k or turn else -F.col("weight"), chance(k), "node", "component", "n_shingles")).alias(name) for k, name in enumerate(names)]
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), *pivots)
    buckets = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.max(F.struct("n", "component")).alias("top"), *[F.min(name).alias(name) for name in names])
    buckets = buckets.withColumn("pairs", (F.col("n") * F.col("n") - F.col("squares")) / 2).filter("pairs > 0")
    full = F.lit(True) if last else F.col("pairs") <= PAIRS_PER_MEMBER * F.col("n")
    buckets = save(buckets.select("bucket", full.alias("full"), F.col("top.component").alias("top"), F.when(~full, F.array(*names)).alias("pivots")), "buckets")
    kinds = {row["full"] for row in buckets.select("full").distinct().collect()}
    if not kinds:
        return None, None
    inside = save(members.join(buckets, "bucket"), "members")
    near = lambda x, y: 100 * F.least(x, y) >= SIMILAR_PERCENT * F.greatest(x, y)
    # Near copies share most of their buckets, so the least pivots over all of them are the same few for a whole group.
    able = lambda pivot: (F.col("component") != pivot["component"]) & near(F.col("n_shingles"), pivot["n_shingles"])
    met = inside.filter("not full").groupBy("node").agg(*[F.min(F.when(able(F.col("pivots")[k]), F.col("pivots")[k])).alias(name) for k, name in enumerate(names)])
    star = met.select("node", F.explode(F.array_compact(F.array(*names))).alias("pivot")).select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b"))
    # The largest component of a bucket meets the others and never itself, so the join looks at few more pairs than are open.
    enough = (100 + SIMILAR_PERCENT) * F.least("x.shared", "y.shared") >= SIMILAR_PERCENT * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    one, two = inside.filter("full and component <> top").alias("x"), inside.filter("full").alias("y")
    every = one.join(two, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.top")) | (F.col("x.node") < F.col("y.node")))
                     & near(F.col("x.n_shingles"), F.col("y.n_shingles")) & enough).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    return star.union(every).distinct(), inside.filter("not full").select("bucket", "node", "n_shingles", "weight", "shared") if False in kinds else None


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the component of near copies that it belongs to.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether the document is that one). Equal shingle sets are merged before any
    comparison, so exact copies cost one row each. Texts without words are linked with
    nothing. Rows without a doc_id are linked with nothing and kept. Repeated rows come
    back as often as they occur; an empty table gives an empty result.
    """
    rows = text_rows(docs)
    signed = save(over_texts(rows, _signature_columns, "doc_id long, n_shingles long, set_code long, bands array<long>"), "signatures")
    known = signed.filter("doc_id is not null and n_shingles > 0")
    # One row per distinct set stands for all its copies.
    texts = save(known.groupBy(F.col("set_code").alias("node")).agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "texts")
    members = texts.select(F.explode("bands").alias("bucket"), "node", "n_shingles")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = save(members.join(shared, "bucket").withColumn("shared", F.col("n_shingles")), "members")
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    members = members.drop("n").join(weights, "node")
    wanted = texts.join(members.select("node").distinct(), "node").select(F.col("first_id").alias("doc_id"))
    sets = save(over_texts(rows.join(wanted, "doc_id", "left_semi"), _set_columns, "node long, shingles array<long>").dropDuplicates(["node"]), "sets")
    links, labels = None, texts.select("node", F.col("node").alias("component"))
    for turn in range(PIVOT_ROUNDS + 1):
        if turn == PIVOT_ROUNDS:
            members = _able_to_link(members, sets)
        inside = members.withColumn("component", F.col("node")) if links is None else members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        pairs, members = _open_pairs(inside, turn == PIVOT_ROUNDS, turn)
        if pairs is None:
            break
        found = save(_verified(pairs, sets), "links")
        if found.limit(1).count():
            links = found if links is None else links.union(found)
            labels = components(links)
        if members is None:
            break
    merged = texts.join(labels, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    least = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = merged.join(least, "component").select(F.col("node").alias("set_code"), "component_id")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    result = signed.drop("bands").join(named, "set_code", "left").withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicates(documents(spark, folder))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each component of near copies, repeated rows included."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
