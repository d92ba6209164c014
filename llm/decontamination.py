"""Benchmark items inside documents, found through a random-walk embedding of word windows.

The embedding of Chakraborty, Goldenberg and Koucky walks over a window and repeats or
leaves each word by a random bit of its hash, so that windows few edits apart agree in
most coordinates. Keys made of a few sampled coordinates are looked up among those of all
item windows; every hit is confirmed by the exact edit distance between the item and the
document around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, over_texts, text_rows
from llm.words import mix, words

# Share of an item's words that may differ.
MOST_EDITS = 0.25
# Windows are as long as the shortest item within these bounds; a longer item has one at every word.
WINDOW_WORDS = (5, 8)
STRIDE = 4
WALKS = 4
STEPS = 12
KEYS_PER_WALK = 8
SAMPLED = 6
# Keys that must agree: a true passage shares dozens, chance seldom more than one.
LEAST_HITS = 3
# Items are looked up in groups of this many, each group in a pass of its own.
ITEMS_PER_PASS = 50_000

# One coordinate from each stretch of the walk: neighbouring coordinates often hold the same word.
_STRETCH = STEPS // SAMPLED
_SAMPLES = np.random.default_rng(5).integers(0, _STRETCH, (WALKS, KEYS_PER_WALK, SAMPLED)) + np.arange(SAMPLED) * _STRETCH


def window_keys(codes: np.ndarray, starts: np.ndarray):
    """Yield, for each sampled set of coordinates, one key per window start."""
    codes = np.append(codes, np.zeros(STEPS + 1, np.uint64))
    for walk in range(WALKS):
        at, coordinates = starts.copy(), []
        for step in range(STEPS):
            word = codes[at]
            coordinates.append(word)
            at += ((word >> np.uint64(walk * STEPS + step)) & np.uint64(1)).astype(np.int64)
        for number, sample in enumerate(_SAMPLES[walk]):
            key = np.full(len(starts), walk * KEYS_PER_WALK + number + 1, np.uint64)
            for step in sample:
                key = key * np.uint64(0x9E3779B97F4A7C15) + coordinates[step]
            yield mix(key)


def least_edits(item: np.ndarray, text: np.ndarray) -> int:
    """Edit distance, in words, between an item and the part of a text that is most like it."""
    row, steps = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for n, word in enumerate(item, 1):
        new = np.append(n, np.minimum(row[:-1] + (text != word), row[1:] + 1))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


@dataclass
class ItemIndex:
    """Keys of all windows of the items, with the item and the place that each came from."""

    ids: list[int]
    codes: list[np.ndarray]
    stride: int
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> ItemIndex:
        found = words(pa.array(texts, pa.large_string()))
        all_codes = found.hashes()
        pairs = [(i, all_codes[a:b]) for i, a, b in zip(ids, found.first[:-1], found.first[1:]) if b - a >= WINDOW_WORDS[0]]
        shortest = min((len(c) for _, c in pairs), default=WINDOW_WORDS[1])
        window = min(WINDOW_WORDS[1], shortest)
        keys, items, places = [], [], []
        for number, (_, codes) in enumerate(pairs):
            starts = np.arange(len(codes) - window + 1)
            for key in window_keys(codes, starts):
                keys.append(key)
                items.append(np.full(len(starts), number))
                places.append(starts)
        keys, items, places = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((keys, np.uint64), (items, np.int64), (places, np.int64)))
        order = np.argsort(keys, kind="stable")
        present = np.zeros(1 << 24, bool)
        present[keys >> np.uint64(40)] = True
        return cls([i for i, _ in pairs], [c for _, c in pairs], max(1, min(STRIDE, shortest - window + 1)), keys[order], items[order], places[order], present)

    def columns(self, part: pa.RecordBatch) -> dict:
        """Confirmed pairs of document and item."""
        found = words(part["text"])
        codes = found.hashes()
        starts = np.arange(0, len(codes), self.stride)
        hits = []
        for key in window_keys(codes, starts) if len(self.keys) else ():
            likely = np.flatnonzero(self.present[key >> np.uint64(40)])
            low, high = (np.searchsorted(self.keys, key[likely], side) for side in ("left", "right"))
            count = high - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            begin = np.repeat(starts[likely], count)
            row = np.searchsorted(found.first, begin, "right") - 1
            hits.append(np.stack([row, self.items[entry], begin - self.places[entry]]))
        rows, items, edits = [], [], []
        hits = np.concatenate(hits, axis=1) if hits else np.zeros((3, 0), np.int64)
        hits = hits[:, np.lexsort(hits[::-1])]
        firsts = np.flatnonzero(np.append(True, (np.diff(hits[:2]) != 0).any(axis=0))[: hits.shape[1]])
        # One comparison covers all places where a document may hold an item.
        for a, b in zip(firsts, np.append(firsts[1:], hits.shape[1])):
            if b - a < LEAST_HITS:
                continue
            row, item = hits[0, a], hits[1, a]
            code = self.codes[item]
            most = int(MOST_EDITS * len(code))
            first, end = found.first[row], found.first[row + 1]
            region = codes[max(first, hits[2, a] - most) : min(end, hits[2, b - 1] + len(code) + most)]
            near = np.sort(region)
            # An item with too few of its words nearby needs no alignment.
            if not len(near) or (near[np.minimum(near.searchsorted(code), len(near) - 1)] == code).sum() < len(code) - most:
                continue
            distance = least_edits(code, region)
            if distance <= most:
                rows.append(row)
                items.append(self.ids[item])
                edits.append(distance)
        return {"doc_id": part["doc_id"].take(pa.array(rows, pa.int64())), "item_id": pa.array(items, pa.int64()), "edits": pa.array(edits, pa.int64())}


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with the number of edited words.

    An item is contained when at most MOST_EDITS of its words differ. Items of fewer than
    five words and null texts name no passage and match nothing. A document without an item
    has no row. Copies of a row of ``docs`` give copies of its pairs.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna().distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for number in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        index = ItemIndex.of([r["item_id"] for r in rows], [r["text"] for r in rows])
        pairs = over_texts(text_rows(docs), index.columns, "doc_id long, item_id long, edits long")
        found = pairs if found is None else found.union(pairs)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    # Ids can be null or repeat, so rows are known by their text.
    marked = docs.withColumn("text_mark", F.xxhash64("text"))
    slim = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = contaminated(slim, benchmark).select(F.col("doc_id").alias("text_mark")).distinct()
    return marked.join(leaks, "text_mark", "left_anti").select(*[marked[f"`{c}`"] for c in docs.columns])


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in the documents table."""
    return contaminated(documents(spark, folder), documents(spark, folder, "benchmark"))
