"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are word beginnings and whole words that the labelled examples tie to toxic texts.
The examples stand in an inverted index whose posting lists are cut into blocks, each with
its largest weight; a search reads blocks in the order of what they could still score and
stops when no block can reach the nearest examples found, so its result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, over_texts, save, text_rows
from llm.words import Words, shingles, slices, words

NEIGHBOURS = 16
BLOCK = 64
# The classifier learns from at most this many labelled documents of either label, chosen by hash.
EXAMPLES_PER_LABEL = 3000
MOST_TERMS = 4000
LEAST_TERM_DOCUMENTS = 5
LEAST_ASSOCIATION = 36.0
TOXIC_FROM = 0.3
BEGINNINGS = (4, 5, 6, 7)
# Votes of the whole sample that stand beside the neighbours' votes.
PRIOR_WEIGHT = 0.5
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def term_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Terms of every text as (row, code): the first 4 to 7 bytes of a word, and the word."""
    plain = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    found: Words = words(plain, lower=False, blanks=_MARKS)
    rows = np.repeat(np.arange(len(texts)), np.diff(found.first))
    length = found.ends - found.starts
    padded = np.append(found.data, np.zeros(8, np.uint8)).astype(np.uint64)
    code, kept_rows, kept = np.zeros(len(rows), np.uint64), [rows], [found.hashes() | np.uint64(1 << 63)]
    for k in range(max(BEGINNINGS)):
        code = code * np.uint64(256) + padded[found.starts + k]
        if k + 1 in BEGINNINGS:
            fits = length >= k + 1
            kept_rows.append(rows[fits])
            kept.append(code[fits] + np.uint64((k + 1) << 56))
    return np.concatenate(kept_rows), np.concatenate(kept)


def _with_sketch(part: pa.RecordBatch) -> dict:
    least = [x[0] if len(x) else 0 for x in shingles(words(part["text"]))]
    return {n: part[n] for n in ("doc_id", "text", "toxic")} | {"sketch": np.array(least, np.uint64).view(np.int64)}


def _distinct_terms(part: pa.RecordBatch) -> dict:
    rows, codes = term_codes(part["text"])
    order = np.lexsort((codes, rows))
    rows, codes = rows[order], codes[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (codes[1:] != codes[:-1])) if len(rows) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    return {"doc_id": part["doc_id"].take(pa.array(rows[at])), "toxic": part["toxic"].take(pa.array(rows[at])), "term": pa.array(codes[at].view(np.int64)),
            "times": pa.array(np.diff(np.append(at, len(rows))))}


@dataclass
class ToxicityIndex:
    """Labelled examples in an inverted index with block maxima."""

    terms: np.ndarray
    idf: np.ndarray
    offsets: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    blocks: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    ids: np.ndarray
    prior: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of highest cosine to a unit vector, with ties broken by position."""
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        bound = weights @ self.blocks[terms]
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(scores) >= NEIGHBOURS and bound[block] < scores[-1]:
                break
            cosine = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                inside = self.examples[self.offsets[term] : self.offsets[term + 1]]
                a, b = np.searchsorted(inside, (block * BLOCK, (block + 1) * BLOCK)) + self.offsets[term]
                cosine[self.examples[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hits = np.flatnonzero(cosine > 0)
            best, scores = np.append(best, hits + block * BLOCK), np.append(scores, cosine[hits])
            order = np.lexsort((best, -scores.round(12)))[:NEIGHBOURS]
            best, scores = best[order], scores[order]
        return best, scores

    def columns(self, part: pa.RecordBatch) -> dict:
        """Score and evidence of every text."""
        score, evidence = np.full(part.num_rows, self.prior), [[] for _ in range(part.num_rows)]
        rows, codes = term_codes(part["text"])
        if len(self.terms) and len(rows):
            place = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
            known = self.terms[place] == codes
            pairs, times = np.unique(rows[known] * len(self.terms) + place[known], return_counts=True)
            rows, place = np.divmod(pairs, len(self.terms))
            weight = (1 + np.log(times)) * self.idf[place]
            firsts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else []
            for a, b in zip(firsts, np.append(firsts[1:], len(rows)) if len(rows) else []):
                near, cosine = self.nearest(place[a:b], weight[a:b] / np.sqrt((weight[a:b] ** 2).sum()))
                votes = cosine * self.votes[near]
                score[rows[a]] = ((votes * self.toxic[near]).sum() + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
                evidence[rows[a]] = self.ids[near].tolist()
        return {"doc_id": part["doc_id"], "score": score, "neighbours": pa.array(evidence, pa.list_(pa.int64()))}


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityIndex:
    """An index of labelled examples: bounded samples of both labels, weighted back to their shares."""
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_LABEL) for side in (0, 1)]
    rows = text_rows(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").dropDuplicates(["doc_id"])
    # Near copies of one text would tie all its words to its label. Most of them share their least shingle hash.
    rows = save(over_texts(rows, _with_sketch, "doc_id long, text string, toxic int, sketch long").dropDuplicates(["sketch"]).drop("sketch"), "examples")
    terms = save(over_texts(rows, _distinct_terms, "doc_id long, toxic int, term long, times long"), "terms")
    taken = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    share = taken.get(1, 0) / max(1, sum(taken.values()))
    n, expected = F.col("n"), F.col("n") * share
    tied = terms.groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).filter(n >= LEAST_TERM_DOCUMENTS).filter(F.col("t") > expected)
    # Of the documents with a telling term, most are toxic once both samples are scaled to their true sizes.
    scale = {side: counts[side] / taken[side] for side in taken}
    toxic, clean = F.col("t") * float(scale.get(1, 0)), (n - F.col("t")) * float(scale.get(0, 0))
    tied = tied.filter(toxic > clean).withColumn("association", (F.col("t") - expected) ** 2 / (expected * (1 - share) + 1e-9)).filter(F.col("association") >= LEAST_ASSOCIATION)
    tied = tied.orderBy(F.desc("association"), "term").limit(MOST_TERMS)
    vocabulary = tied.select("term", "n").toPandas()
    held = terms.join(F.broadcast(tied.select("term")), "term").toPandas()
    every = rows.select("doc_id", "toxic").toPandas().sort_values("doc_id")

    codes = vocabulary["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    codes, idf = codes[order], np.log(1 + len(every) / vocabulary["n"].to_numpy(float)[order])
    with_terms = every[every["doc_id"].isin(held["doc_id"])]
    rest = every[~every["doc_id"].isin(held["doc_id"])]["toxic"].map(scale)
    rest_toxic = rest[every.loc[rest.index, "toxic"] == 1]
    ids = with_terms["doc_id"].to_numpy(np.int64)
    place = np.searchsorted(codes, held["term"].to_numpy(np.int64).view(np.uint64))
    example = np.searchsorted(ids, held["doc_id"].to_numpy(np.int64))
    weights = (1 + np.log(held["times"].to_numpy(float))) * idf[place]
    weights /= np.sqrt(np.bincount(example, weights**2, len(ids)))[example]
    order = np.lexsort((example, place))
    place, example, weights = place[order], example[order], weights[order]
    blocks = np.zeros((len(codes), len(ids) // BLOCK + 1))
    np.maximum.at(blocks, (place, example // BLOCK), weights)
    return ToxicityIndex(codes, idf, np.searchsorted(place, np.arange(len(codes) + 1)), example, weights, blocks, with_terms["toxic"].to_numpy(float),
                         with_terms["toxic"].map(scale).to_numpy(float) / max(scale.values(), default=1.0), ids, float(rest_toxic.sum() / max(rest.sum(), 1.0)))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score in 0 to 1 of every document, with the labelled examples that decided on it.

    ``labels`` has doc_id and toxic (0 or 1); other values are ignored. Only texts enter a
    score. A text without telling terms, empty and null ones included, gets the toxic share
    of such examples. Without labels every score is 0. Repeated rows come back as often as
    they occur.
    """
    index = learn(docs, labels)
    return over_texts(text_rows(docs), index.columns, "doc_id long, score double, neighbours array<long>").withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    index = learn(docs, labels)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                clean = index.columns(pa.RecordBatch.from_arrays([pa.nulls(part.num_rows), part["text"]], ["doc_id", "text"]))["score"] < TOXIC_FROM
                yield pa.RecordBatch.from_arrays([part[n].filter(pa.array(clean)) for n in names], names)

    return docs.mapInArrow(run, docs.schema)


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a document, from the CRC of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents table, learnt from three of four folds of its labels."""
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    scored = toxicity(documents(spark, folder), documents(spark, folder, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "neighbours")
