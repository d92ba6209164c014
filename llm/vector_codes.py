"""Compressing vectors to short codes, one codebook entry for each part, in exact integers.

Every part and every entry goes through an integer Walsh-Hadamard transform, which multiplies
all squared distances by the same number. Squared differences of the coefficients are added in
sequency order, and an entry drops out as soon as its sum exceeds the distance of one already
measured. No floating point is involved, so codes are the same on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, save
from llm.vectors import integer_vectors, matrix

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def walsh(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row in sequency order; rows are padded with zeros to a power of two."""
    width = 1 << (parts.shape[-1] - 1).bit_length()
    out = np.zeros((*parts.shape[:-1], width), np.int64)
    out[..., : parts.shape[-1]] = parts
    step = 1
    while step < width:
        pairs = out.reshape(*parts.shape[:-1], width // (2 * step), 2, step)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(out.shape)
        step *= 2
    # Sequency is the number of sign changes of a basis function.
    signs = np.array([[bin(row & column).count("1") & 1 for column in range(width)] for row in range(width)])
    return out[..., np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the first of equally near ones, and its squared distance."""
    if not len(parts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x, c = walsh(parts), walsh(entries)
    guess = np.abs(x[:, :1] - c[:, 0]).argmin(axis=1)
    bound = ((x - c[guess]) ** 2).sum(axis=1)
    total = (x[:, :1] - c[:, 0]) ** 2
    row, entry = np.nonzero(total <= bound[:, None])
    total = total[row, entry]
    for k in range(1, x.shape[1]):
        total += (x[row, k] - c[entry, k]) ** 2
        left = total <= bound[row]
        row, entry, total = row[left], entry[left], total[left]
    # Entries stand in rising order within a part, so the first least one wins.
    best = np.lexsort((entry, total, row))[np.searchsorted(row, np.arange(len(parts)))]
    return entry[best], total[best] // x.shape[1]


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    return vectors.reshape(len(vectors), parts, vectors.shape[1] // parts)


def learned_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of all ``parts``, each with at most ``entries`` entries, by rounds of means over all vectors.

    They start as the parts of the vectors with the smallest vec_ids. In every round each entry
    becomes the floored mean of the parts nearest to it; an entry without parts stays.
    """
    longest = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    width = parts * max(1, -(-longest // parts))
    ids = [row[0] for row in vectors.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    first = vectors.filter(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").toArrow()["v"].combine_chunks()
    books = _cut(matrix(first if len(first) else pa.array([], pa.list_(pa.int64())), width, SCALE), parts).transpose(1, 0, 2)
    for _ in range(rounds if len(ids) else 0):
        # One row for each component of the codebooks comes back, however many vectors there are.
        sums = vectors.select("v").mapInArrow(_summed(books), "slot long, n long, total long").groupBy("slot").agg(F.sum("n"), F.sum("total"))
        changed = books.reshape(-1).copy()
        for slot, n, total in sums.collect():
            changed[slot] = total // n
        books = changed.reshape(books.shape)
    return books


def _summed(books: np.ndarray):
    """Per component of the codebooks: how many parts are nearest to its entry, and their sum."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            cut = _cut(matrix(batch["v"], books.shape[0] * books.shape[2], SCALE), len(books))
            for part, book in enumerate(books):
                found, _ = nearest(cut[:, part], book)
                counts[part] += np.bincount(found, minlength=len(book))
                np.add.at(sums[part], found, cut[:, part])
        each = np.repeat(counts.reshape(-1), books.shape[2])
        slots = np.flatnonzero(each)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(each[slots]), pa.array(sums.reshape(-1)[slots])], ["slot", "n", "total"])

    return work


def vector_codes(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (the nearest entry of each part, two hex digits each) and error (the squared distances together)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _cut(matrix(batch["v"], books.shape[0] * books.shape[2], SCALE), len(books))
            found = [nearest(cut[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(work, "vec_id long, label long, code string, error long")


def compress_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Codes of all vectors, with their errors and a digest of the codebooks.

    Returns vec_id, label, code, error, label_error (errors of all vectors of the label, null
    being a label too) and codebooks_sha256. Vectors that are null or hold null or non-finite
    components have no row; shorter vectors count as ending in zeros. Repeated rows are coded
    each. An empty table gives an empty result. Other columns are ignored.
    """
    vectors = save(integer_vectors(rows, SCALE, column), "vectors")
    books = learned_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    codes = save(vector_codes(vectors, books), "codes")
    labels = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(labels, codes["label"].eqNullSafe(labels["same_label"]))
    return joined.select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the embeddings table."""
    return compress_vectors(documents(spark, folder, "embeddings")).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
