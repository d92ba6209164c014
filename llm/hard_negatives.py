"""Mining hard negatives by exact inner products, with candidate lists shared by clusters of anchors.

No anchor scores higher with a candidate than the product of their lengths times the cosine of
the least angle that the two can form: the candidate's angle to the centre of the anchor's
cluster less the cluster's width. Candidates are sorted by this bound once for each cluster.
Every anchor of the cluster walks the list until the bound falls below the scores it still
needs, which certifies that nothing further on can matter.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.tables import save
from llm.vectors import integer_vectors, matrix

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Negatives score between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
# A task compares at most about this many candidates with this many anchors.
BLOCK_ROWS = 16_384
GROUP_ANCHORS = 4_096
# Cluster centres are learned from so many anchors; they steer the walk and never its result.
SAMPLE_ANCHORS = 4_096
CLUSTERS = 32
STEP = 1_024

_NONE = -(1 << 62)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster_centres(anchors: np.ndarray, clusters: int = CLUSTERS, rounds: int = 5) -> np.ndarray:
    """Directions around which the anchors gather."""
    points = _unit(anchors.astype(float))
    centres = points[: max(1, min(clusters, len(points) // 8))]
    for _ in range(rounds):
        near = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = _unit(np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 1e-9, sums, centres))
    return centres


def best_matches(anchors: np.ndarray, candidates: np.ndarray, centres: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: Callable, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each search, the highest-scoring allowed candidates with a score from ``low`` to ``high``.

    A search belongs to the anchor ``owner``. ``allowed`` takes some searches and candidates and
    says which of them may match. Candidates stand in the order of their ids. Returns the
    searches, candidates and scores of all matches, at most ``keep`` of each search.
    """
    size = len(candidates)
    best = np.full((len(owner), keep), _NONE)
    lengths, norms = np.linalg.norm(candidates, axis=1), np.linalg.norm(anchors, axis=1)
    exact, toward = candidates.astype(float), _unit(anchors.astype(float)) @ centres.T
    cluster = toward.argmax(axis=1)
    for centre in np.unique(cluster[owner]):
        width = np.arccos(np.clip(toward[cluster == centre, centre].min(), -1, 1)) + 1e-6
        angle = np.arccos(np.clip(exact @ centres[centre] / np.maximum(lengths, 1e-9), -1, 1))
        bound = lengths * (np.cos(np.maximum(angle - width, 0)) + 1e-6)
        order = np.argsort(-bound, kind="stable")
        members = np.flatnonzero(cluster[owner] == centre)
        for search in np.array_split(members, -(-len(members) // STEP)):
            for at in range(0, size, STEP):
                last = best[search].min(axis=1)
                needed = np.maximum(low[search], np.where(last == _NONE, low[search], last // size))
                search = search[norms[owner[search]] * bound[order[at]] >= needed]
                if not len(search):
                    break
                part = order[at : at + STEP]
                walkers, which = np.unique(owner[search], return_inverse=True)
                # Sums of products of such integers are exact in double precision.
                scores = (anchors[walkers].astype(float) @ exact[part].T).astype(np.int64)[which]
                fits = allowed(search, part) & (scores >= low[search, None]) & (scores <= high[search, None])
                # Among equal scores the first candidate wins.
                keys = np.concatenate([best[search], np.where(fits, scores * size + (size - 1 - part), _NONE)], axis=1)
                best[search] = np.partition(keys, -keep, axis=1)[:, -keep:]
    found, place = np.nonzero(best != _NONE)
    scores, rest = np.divmod(best[found, place], size)
    return found, size - 1 - rest, scores


def _searched(centres: np.ndarray, keep: int, same_label: bool):
    """The work on one block of candidates and one group of anchors with their positives."""
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    width = centres.shape[1]

    def work(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        anchors, candidates = anchors.combine_chunks(), candidates.sort_by("vec_id").combine_chunks()
        if not anchors.num_rows or not candidates.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        vectors = [matrix(rows["v"].chunk(0), width, SCALE) for rows in (anchors, candidates)]
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].to_pylist()
        pairs = [(row, p["vec_id"], p["score"]) for row, found in enumerate(positives) for p in found]
        owner, positive, score = (np.array(x, np.int64) for x in zip(*pairs))
        allowed = lambda search, part: ((anchor_labels[owner[search]][:, None] == labels[part]) == same_label) & (anchor_ids[owner[search]][:, None] != ids[part])
        if same_label:
            low, high = np.full(len(owner), _NONE), np.full(len(owner), -_NONE)
        else:
            low, high = -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100
        search, place, scores = best_matches(*vectors, centres, owner, low, high, allowed, keep)
        return pa.table(dict(zip(names, [anchor_ids[owner[search]], positive[search], score[search], ids[place], scores])))

    return work


def _first(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best of each search over all blocks, ranked from 1."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, column: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score next below it.

    Scores are inner products of the vectors as integers; among equal scores the smaller vec_id
    comes first. An anchor's positives are its POSITIVES best rows of the same label. Negatives
    score from LEAST_PERCENT to MOST_PERCENT of the positive's score. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id or a label, and those whose vector is null or holds null or non-finite
    components, take no part. Of rows that share a vec_id the least by label and vector counts.
    Shorter vectors count as ending in zeros. An empty table gives an empty result.
    """
    usable = integer_vectors(rows, SCALE, column).filter("vec_id is not null and label is not null")
    vectors = save(usable.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*"), "vectors")
    anchors = vectors.filter(is_anchor)
    total, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    groups = max(1, -(-anchors.count() // GROUP_ANCHORS))
    blocks = max(-(-total // BLOCK_ROWS), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-total // STEP)), 1)
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ANCHORS).select("v").toArrow()["v"].combine_chunks()
    sample = matrix(sample, max(width, 1), SCALE) if len(sample) else np.ones((1, max(width, 1)), np.int64)
    centres = cluster_centres(sample)
    # Every block of candidates meets every group of anchors in a task of its own.
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    # Columns of their own, as the two sides of a cogroup must not share any.
    apart = vectors.select(*[F.col(name).alias(name) for name in vectors.columns])
    candidates = apart.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", every(groups))

    def searched(asking: DataFrame, keep: int, same_label: bool) -> DataFrame:
        asking = asking.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
        cells = asking.groupBy("block", "part").cogroup(candidates.groupBy("block", "part"))
        found = cells.applyInArrow(_searched(centres, keep, same_label), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
        return _first(found, keep)

    nothing = F.array(F.struct(F.lit(0).cast("long").alias("vec_id"), F.lit(0).cast("long").alias("score")))
    positives = searched(anchors.withColumn("positives", nothing), POSITIVES, True)
    gathered = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("vec_id", "score"))).alias("positives"))
    asking = save(anchors.join(gathered, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    found = searched(asking, NEGATIVES, False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
