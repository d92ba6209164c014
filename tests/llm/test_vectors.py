"""Hard negatives and vector codes equal plain searches over small vectors made up here."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.hard_negatives import hard_negatives
from llm.vector_codes import compress_vectors, walsh

SCHEMA = "vec_id long, embedding array<float>, label int, v string, block string, score double"


def table(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, "x", "y", 1.0) for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Random vectors, many equal ones, and odd rows: null or non-finite parts, null labels."""
    draw = random.Random(3)
    vector = lambda: [draw.gauss(0, 0.3) for _ in range(16)]
    common = vector()
    found = [(i, common if i % 5 == 0 else vector(), draw.randrange(4)) for i in range(400)]
    return found + [(400, None, 1), (401, [None] + vector()[1:], 1), (402, [math.nan] + vector()[1:], 2), (403, [math.inf] + vector()[1:], 2), (410, vector(), None), (420, [0.0] * 16, 3)]


def whole(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def scaled(vector, scale):
    return [math.floor(scale * float(np.float32(x))) for x in vector]


def test_hard_negatives_equal_brute_force(spark, rows):
    usable = [(i, scaled(v, 256), label) for i, v, label in rows if whole(v) and label is not None]
    expected = []
    for anchor, v, label in usable:
        if anchor % 20 == 0:
            ranked = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in usable if i != anchor)
            for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fits = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
                expected += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fits)]
    got = hard_negatives(table(spark, rows), F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected


def test_vector_codes_equal_brute_force(spark, rows):
    usable = sorted((i, scaled(v, 4096), label) for i, v, label in rows if whole(v))
    parts = lambda v: [v[2 * p : 2 * p + 2] for p in range(8)]
    books = [[parts(v)[p] for _, v, _ in usable[:16]] for p in range(8)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in usable:
                groups.setdefault(near(parts(v)[p], book)[1], []).append(parts(v)[p])
            for k, members in groups.items():
                book[k] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: [near(part, book) for part, book in zip(parts(v), books)] for i, v, _ in usable}
    labels = {}
    for i, _, label in usable:
        labels[label] = labels.get(label, 0) + sum(d for d, _ in found[i])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = [(i, label, "".join(f"{k:02x}" for _, k in found[i]), sum(d for d, _ in found[i]), labels[label], digest) for i, _, label in usable]
    assert [tuple(r) for r in compress_vectors(table(spark, rows)).orderBy("vec_id").collect()] == expected


def test_walsh_coefficients_keep_distances():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-4096, 4096, (2, 50, 6))
    assert (((walsh(a) - walsh(b)) ** 2).sum(axis=1) == 8 * ((a - b) ** 2).sum(axis=1)).all()
    assert (walsh(np.ones((1, 8), np.int64)) == [[8, 0, 0, 0, 0, 0, 0, 0]]).all()


def test_empty_and_odd_tables(spark, rows):
    for few in ([], rows[400:404]):
        assert hard_negatives(table(spark, few), F.col("vec_id") % 20 == 0).count() == 0
        assert compress_vectors(table(spark, few)).count() == 0
    twice = rows[:40] + rows[:40]
    assert compress_vectors(table(spark, twice)).count() == 80
    once, again = (sorted(map(tuple, hard_negatives(table(spark, r), F.col("vec_id") % 20 == 0).collect())) for r in (rows[:40], twice))
    assert once == again
