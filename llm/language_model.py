"""Scoring documents with a hierarchical Pitman-Yor language model.

Every word has a restaurant for the words that follow it. Its tables are the customers of one
restaurant without context, whose new tables draw their word from a second hierarchy that
spells words byte by byte: one restaurant per context of three bytes, whose parent drops the
farthest byte, down to a restaurant without context. So words never seen have a probability
too: together as the event of an unknown word, which compares with other models of the same
vocabulary, and one by one by their spelling. Who sits at which table is sampled by Gibbs
sweeps: all customers of a dish leave and are seated again, given everybody else. Predictive
probabilities are averaged over the samples.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, over_texts, save, text_rows
from llm.words import Words, mix, words

STRENGTH = 1.0
BURN_IN = 3
SAMPLES = 5
DEPTH = 3
WORD_SWEEPS = 2
# Share of the base measure that goes to the end of a text.
END_SHARE = 1e-3
# A word is frequent if it makes up at least one in so many tokens; so at most this many words are frequent.
FREQUENT = 1 << 18
# Code of the end of a text, which also stands before its first word.
BOUNDARY = 0
_START, _END = 32, 10


def seat(customers: np.ndarray, base: np.ndarray, others: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers sat down one after another.

    ``base`` is the dish's probability at a new table, ``others`` the number of tables of
    other dishes. Beyond 16 customers they sit down in groups of a sixteenth of those
    already there, so that frequent dishes take few steps.
    """
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    open_rows = np.flatnonzero(seated < customers)
    while len(open_rows):
        n, t = seated[open_rows], tables[open_rows]
        new = (STRENGTH + discount * (others[open_rows] + t)) * base[open_rows]
        group = np.minimum(np.maximum(1, n // 16), customers[open_rows] - n)
        tables[open_rows] += draw.binomial(group, new / (new + n - discount * t))
        seated[open_rows] += group
        open_rows = open_rows[seated[open_rows] < customers[open_rows]]
    return tables


def discount_of(counts: np.ndarray) -> float:
    """Discount that fits how many dishes have one and two customers."""
    one, two = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(one / max(1, one + 2 * two), 0.1, 0.9))


def spelling_restaurants(pairs: pd.DataFrame, root: np.ndarray) -> pd.DataFrame:
    """Sample the restaurants of all contexts that end in one byte.

    ``pairs`` has key (three context bytes and the next byte) and n. The result has a share
    per seen pair and, with next byte -1, the weight that a context gives to its parent.
    """
    draw = np.random.default_rng(int(pairs["key"].iloc[0]) >> 8 & 255)
    keys, customers = pairs["key"].to_numpy(np.int64), [pairs["n"].to_numpy(np.int64)]
    levels, up = [keys], []
    for depth in range(DEPTH - 1, 0, -1):
        shorter, parent = np.unique(levels[-1] & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        levels.append(shorter)
        up.append(parent)
        customers.append(np.bincount(parent, minlength=len(shorter)))
    rooms = [np.unique(level >> 8, return_inverse=True) for level in levels]
    discounts = [discount_of(c) for c in customers]
    tables = [np.minimum(c, 1) for c in customers]
    share, pass_on = [np.zeros(len(x)) for x in levels], [np.zeros(len(r[0])) for r in rooms]
    for sweep in range(BURN_IN + SAMPLES):
        base, chances = root[levels[-1] & 255], [None] * len(levels)
        for k in range(len(levels) - 1, -1, -1):
            room, size = rooms[k][1], len(rooms[k][0])
            total, open_tables = np.bincount(room, customers[k], size), np.bincount(room, tables[k], size)
            chances[k] = base
            own, rest = (customers[k] - discounts[k] * tables[k]) / (STRENGTH + total[room]), (STRENGTH + discounts[k] * open_tables) / (STRENGTH + total)
            if sweep >= BURN_IN:
                share[k] += own / SAMPLES
                pass_on[k] += rest / SAMPLES
            if k:
                base = (own + rest[room] * base)[up[k - 1]]
        for k in range(len(levels)):
            room, size = rooms[k][1], len(rooms[k][0])
            others = np.bincount(room, tables[k], size)[room] - tables[k]
            tables[k] = seat(customers[k], chances[k], others, discounts[k], draw)
            if k + 1 < len(levels):
                customers[k + 1] = np.bincount(up[k], tables[k], len(levels[k + 1])).astype(np.int64)
    made = []
    for k, level in enumerate(levels):
        made.append(pd.DataFrame({"depth": DEPTH - k, "context": level >> 8, "next": level & 255, "share": share[k]}))
        made.append(pd.DataFrame({"depth": DEPTH - k, "context": rooms[k][0], "next": -1, "share": pass_on[k]}))
    return pd.concat(made)


def spelled(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word, and its end, as (word number, key of three bytes before and itself)."""
    length = found.ends - found.starts + DEPTH + 1
    begins = np.cumsum(length) - length
    stream = np.full(int(length.sum()), _START, np.int64)
    word = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(stream)) - begins[word]
    inside = (place >= DEPTH) & (place < length[word] - 1)
    stream[inside] = found.data[(found.starts[word] + place - DEPTH)[inside]]
    stream[begins + length - 1] = _END
    at = np.flatnonzero(place >= DEPTH)
    return word[at], stream[at - 3] << 24 | stream[at - 2] << 16 | stream[at - 1] << 8 | stream[at]


class Spelling:
    """Probability of a word's spelling. Holds one number per context and byte pair seen, at
    most 256 ** 4 of them, and a few hundred thousand for the words of a language."""

    def __init__(self, shares: pd.DataFrame, root: np.ndarray) -> None:
        self.root, self.levels = root, []
        for depth in range(1, DEPTH + 1):
            level = shares[shares["depth"] == depth].sort_values(["context", "next"])
            seen, rest = level[level["next"] >= 0], level[level["next"] < 0]
            self.levels.append(((256 * seen["context"] + seen["next"]).to_numpy(np.int64), seen["share"].to_numpy(), rest["context"].to_numpy(np.int64), rest["share"].to_numpy()))

    def log10(self, found: Words) -> np.ndarray:
        def look(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
            place = np.minimum(keys.searchsorted(wanted), len(keys) - 1)
            return np.where(keys[place] == wanted, values[place], missing)

        word, keys = spelled(found)
        keys, back = np.unique(keys, return_inverse=True)
        chance = self.root[keys & 255]
        for depth, (pairs, share, contexts, rest) in enumerate(self.levels, 1):
            if len(pairs):
                key = keys & ((1 << 8 * (depth + 1)) - 1)
                chance = look(pairs, share, key, 0.0) + look(contexts, rest, key >> 8, 1.0) * chance
        return np.bincount(word, np.log10(chance)[back], len(found.starts))


def _word_counts(part: pa.RecordBatch) -> dict:
    found = words(part["text"])
    learn = part["learn"].to_numpy(zero_copy_only=False)
    codes, at, back = np.unique(found.hashes(), return_index=True, return_inverse=True)
    learnt = np.bincount(back, np.repeat(learn, np.diff(found.first)), len(codes))
    return {"code": np.append(codes.view(np.int64), BOUNDARY), "word": pa.array([*found.strings(at), ""], pa.string()),
            "learnt": np.append(learnt, learn.sum()).astype(np.int64), "every": np.append(np.bincount(back, minlength=len(codes)), part.num_rows)}


class Followers:
    """Each token of a text with the one before it. ``often`` are the sorted codes of frequent
    words, which are named by their place there: such numbers take less room than hashes."""

    def __init__(self, often: np.ndarray) -> None:
        self.often = often

    def short(self, codes: np.ndarray) -> np.ndarray:
        place = np.minimum(self.often.searchsorted(codes), len(self.often) - 1)
        return np.where(self.often[place] == codes, place, codes)

    def tokens(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """The token before and the token itself, for all words and ends of texts."""
        code = self.short(np.insert(found.hashes().view(np.int64), found.first[1:], BOUNDARY))
        return np.append(self.short(np.array([BOUNDARY])), code[:-1]), code

    def counts(self, part: pa.RecordBatch) -> dict:
        before, code = self.tokens(words(part["text"]))
        _, at, n = np.unique(pair_codes(before, code), return_index=True, return_counts=True)
        return {"before": before[at], "code": code[at], "n": n}


def pair_codes(before: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of tokens."""
    return mix(mix(before.astype(np.int64).view(np.uint64) + np.uint64(1)) + code.astype(np.int64).view(np.uint64)).view(np.int64)


def _pair_counts(part: pa.RecordBatch) -> dict:
    keys, n = np.unique(spelled(words(part["word"], lower=False))[1], return_counts=True)
    return {"key": pa.array(keys), "n": pa.array(n)}


def learn_spelling(vocabulary: DataFrame) -> Spelling:
    """Sample the spelling hierarchy from the distinct words learnt, one table each."""
    pairs = save(over_texts(vocabulary.filter(f"learnt > 0 and code <> {BOUNDARY}").select("word"), _pair_counts, "key long, n long", column="word").groupBy("key").agg(F.sum("n").alias("n")), "pairs")
    follows = pairs.select(F.expr("key & 65535").alias("k")).distinct().groupBy(F.expr("k & 255").alias("next")).count().collect()
    root = np.full(256, 0.5)
    for row in follows:
        root[row["next"]] += row["count"]
    root /= root.sum()
    shares = pairs.groupBy(F.expr("shiftright(key, 8) & 255")).applyInPandas(lambda x: spelling_restaurants(x, root), "depth int, context long, next int, share double")
    return Spelling(shares.toPandas(), root)


def _column(part: pa.RecordBatch, name: str) -> np.ndarray:
    return part[name].to_numpy(zero_copy_only=False)


def _discount(counts: DataFrame, name: str) -> float:
    """Discount that fits how many rows count one and two customers."""
    sizes = {r[name]: r["count"] for r in counts.filter(F.col(name).isin(1, 2)).groupBy(name).count().collect()}
    return float(np.clip(sizes.get(1, 0) / max(1, sizes.get(1, 0) + 2 * sizes.get(2, 0)), 0.1, 0.9))


def _word_scores(spelt: DataFrame, pairs: DataFrame, pair_discount: float) -> DataFrame:
    """Seat the tables of all contexts in the word restaurant.

    Returns per word its log10 probability there (score and spelled), the weight that new
    tables have in its own restaurant (fresh), and log10 of their share there (passes).
    """
    customers = pairs.groupBy("code").agg(F.round(F.sum("tables")).cast("long").alias("customers"))
    rooms = pairs.groupBy(F.col("before").alias("code")).agg(F.sum("tables").alias("open"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    spelt = save(spelt.join(customers, "code", "left").join(rooms, "code", "left").select("code", "learnt", "every", "spelling", zero("customers"), zero("open")), "customers")
    sums = spelt.agg(F.sum("customers").alias("n"), F.count(F.when(F.col("customers") > 0, 1)).alias("types")).first()
    discount, tables = _discount(spelt, "customers"), float(sums["types"] or 0)

    def seated(part, turn: int) -> np.ndarray:
        # The seed comes from the rows, so a task that runs again seats them alike.
        draw = np.random.default_rng([turn, int(_column(part, "code").sum() & 0xFFFFFFFF)])
        return seat(_column(part, "customers"), 10 ** _column(part, "spelling"), np.full(part.num_rows, tables), discount, draw)

    for sweep in range(WORD_SWEEPS):
        def count(batches, turn=sweep):
            for part in batches:
                yield pa.RecordBatch.from_arrays([pa.array([int(seated(part, turn).sum())], pa.int64())], ["tables"])

        tables = float(spelt.mapInArrow(count, "tables long").agg(F.sum("tables")).first()[0] or 0) + 1
    total = STRENGTH + (sums["n"] or 0)
    known = spelt.filter("learnt > 0").agg(F.sum(F.pow(F.lit(10.0), "spelling"))).first()[0] or 0.0
    unknown = float(np.log10((STRENGTH + discount * tables) / total * max(1 - round(known, 9), END_SHARE)))

    def score(batches):
        for part in batches:
            sat = sum(seated(part, WORD_SWEEPS + k) for k in range(SAMPLES)) / SAMPLES
            chance = (_column(part, "customers") - discount * sat + (STRENGTH + discount * tables) * 10 ** _column(part, "spelling")) / total
            # A spelling may be too unlikely for a double; then its logarithm counts.
            low = np.log10((STRENGTH + discount * tables) / total) + _column(part, "spelling")
            fresh = STRENGTH + pair_discount * _column(part, "open")
            with np.errstate(divide="ignore"):
                spelled = np.maximum(np.log10(chance), low)
            made = {"code": part["code"], "learnt": part["learnt"], "every": part["every"], "score": np.where(_column(part, "learnt") > 0, spelled, unknown), "spelled": spelled,
                    "fresh": fresh, "passes": np.log10(fresh / (STRENGTH + _column(part, "learnt")))}
            yield pa.RecordBatch.from_pydict(made)

    return save(spelt.mapInArrow(score, "code long, learnt long, every long, score double, spelled double, fresh double, passes double"), "words")


def _beside_words(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The pairs with the weight of new tables after the first word and the second word's score.

    Frequent words are in very many pairs, so their rows are sent to all tasks.
    """
    for key, name in (("before", "fresh"), ("code", "score")):
        values = table.select(F.col("code").alias(key), name)
        often = F.col(key).between(0, FREQUENT)
        pairs = pairs.filter(often).join(F.broadcast(values.filter(often)), key).unionByName(pairs.filter(~often).join(values.filter(~often), key))
    return pairs


def _seat_pairs(pairs: DataFrame, table: DataFrame, discount: float) -> DataFrame:
    """Mean number of tables of each word in the restaurant of the word before it."""
    def run(batches):
        for part in batches:
            n, others = _column(part, "n"), (_column(part, "fresh") - STRENGTH) / discount - 1
            draw = np.random.default_rng(int(_column(part, "code").sum() & 0xFFFFFFFF))
            sat = sum(seat(n, 10 ** _column(part, "score"), others, discount, draw) for _ in range(SAMPLES)) / SAMPLES
            yield pa.RecordBatch.from_arrays([part["before"], part["code"], part["n"], pa.array(sat)], ["before", "code", "n", "tables"])

    # A single customer always has one table.
    again = _beside_words(pairs.filter("n > 1"), table).sortWithinPartitions("before", "code")
    again = save(again.mapInArrow(run, "before long, code long, n long, tables double"), "tables")
    return pairs.filter("n = 1").withColumn("tables", F.lit(1.0)).unionByName(again)


def _pair_gains(pairs: DataFrame, table: DataFrame, discount: float) -> DataFrame:
    """How much log10 probability a word gains after a word that it followed in learning."""
    gain = F.log10(1 + (F.col("n") - discount * F.col("tables")) / (F.col("fresh") * F.pow(F.lit(10.0), "score")))
    rows = _beside_words(pairs, table).select("before", "code", "n", gain.alias("gain"))

    def run(batches):
        for part in batches:
            yield pa.RecordBatch.from_arrays([pa.array(pair_codes(_column(part, "before"), _column(part, "code"))), part["n"], part["gain"]], ["pair", "n", "gain"])

    return save(rows.mapInArrow(run, "pair long, n long, gain double").withColumn("gain", F.col("gain").cast("float")), "gains")


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every document under the model and under smoothed word counts.

    Learns from the rows where ``learn`` holds. n_tokens counts the words and one end,
    n_known those seen in learning. score takes an unseen word as the event of an unknown
    word, spelled_score as that very word. Null texts count as empty: just an end. Repeated rows
    come back as often as they occur, and count as often in learning.
    """
    rows = text_rows(docs).withColumn("learn", F.coalesce(learn, F.lit(True)))
    counts = over_texts(rows, _word_counts, "code long, word string, learnt long, every long")
    vocabulary = save(counts.groupBy("code", "word").agg(F.sum("learnt").alias("learnt"), F.sum("every").alias("every")), "vocabulary")
    sums = vocabulary.agg(F.coalesce(F.sum("learnt"), F.lit(0)).alias("n"), F.count(F.when(F.col("learnt") > 0, 1)).alias("types"), F.coalesce(F.sum("every"), F.lit(0)).alias("every")).first()
    tokens, types = sums["n"], sums["types"]
    frequent = (F.col("every") * FREQUENT >= sums["every"]) | (F.col("code") == BOUNDARY)
    follow = Followers(np.sort(vocabulary.filter(frequent).select("code").toPandas()["code"].to_numpy(np.int64)))
    spelling = learn_spelling(vocabulary)

    def spell(part: pa.RecordBatch) -> dict:
        # The end of a text has no letters; any other word takes its place in the batch.
        spelt_words = pc.if_else(pc.equal(part["word"], ""), "-", part["word"])
        chance = spelling.log10(words(spelt_words, lower=False)) + np.log10(1 - END_SHARE)
        return {"code": follow.short(_column(part, "code")), "learnt": part["learnt"], "every": part["every"], "spelling": np.where(_column(part, "code") == BOUNDARY, np.log10(END_SHARE), chance)}

    spelt = save(over_texts(vocabulary, spell, "code long, learnt long, every long, spelling double", column="word"), "spelt")
    pairs = save(over_texts(rows.filter("learn"), follow.counts, "before long, code long, n long").groupBy("before", "code").agg(F.sum("n").alias("n")), "followers")
    discount = _discount(pairs, "n")
    seated = _seat_pairs(pairs, _word_scores(spelt, pairs.withColumn("tables", F.lit(1.0)), discount), discount)
    table = _word_scores(spelt, seated, discount)
    gains = _pair_gains(seated, table, discount)

    below = np.log10(max(1e-300, tokens + 0.5 * (types + 1)))
    # Each token has a restaurant before it and one after it, so what new tables there take can be summed by word.
    table = table.select("code", (F.col("learnt") > 0).cast("long").alias("known"), (F.log10(F.col("learnt") + 0.5) - F.lit(float(below))).alias("base"),
                         (F.col("score") + F.col("passes")).alias("score"), (F.col("spelled") + F.col("passes")).alias("spelled"))
    often = table.filter(F.col("code").between(0, FREQUENT)).toPandas().sort_values("code")
    values = often[["known", "base", "score", "spelled"]].to_numpy(float)
    common = F.col("n") * FREQUENT >= tokens
    pairs_often = gains.filter(common).toPandas().sort_values("pair")
    pair_keys, pair_values = pairs_often["pair"].to_numpy(np.int64), pairs_often["gain"].to_numpy(float)

    def look_up(part: pa.RecordBatch) -> dict:
        found = words(part["text"])
        before, word = follow.tokens(found)
        n_tokens = np.diff(found.first) + 1
        row = np.repeat(np.arange(part.num_rows), n_tokens)
        lists = lambda which, keys: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(row[which], minlength=part.num_rows))), pa.int32()), pa.array(keys[which]))
        frequent = (word >= 0) & (word < len(values))
        sums = [np.bincount(row[frequent], values[word[frequent], k], part.num_rows) for k in range(4)]
        pair = pair_codes(before, word)
        place = np.minimum(pair_keys.searchsorted(pair), max(0, len(pair_keys) - 1))
        at_hand = pair_keys[place] == pair if len(pair_keys) else np.zeros(len(pair), bool)
        gain = np.bincount(row[at_hand], pair_values[place[at_hand]], part.num_rows)
        return {"doc_id": part["doc_id"], "learn": part["learn"], "n_tokens": n_tokens, "known": sums[0].astype(np.int64), "base": sums[1], "score": sums[2] + gain, "spelled": sums[3] + gain,
                "rare": lists(~frequent, word), "pairs": lists(~at_hand, pair)}

    # Frequent words and pairs are looked up on the spot; only rare ones, which are never skewed, travel to their scores.
    partial = over_texts(rows, look_up, "doc_id long, learn boolean, n_tokens long, known long, base double, score double, spelled double, rare array<long>, pairs array<long>")
    partial = save(partial.withColumn("row", F.monotonically_increasing_id()), "partial")
    rare = partial.select("row", F.explode("rare").alias("code")).join(table.filter(~F.col("code").between(0, FREQUENT)), "code")
    rare = rare.groupBy("row").agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score"), F.sum("spelled").alias("more_spelled"))
    gained = partial.select("row", F.explode("pairs").alias("pair")).join(gains.filter(~common).select("pair", "gain"), "pair").groupBy("row").agg(F.sum("gain").alias("gained"))
    plus = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    gain = F.coalesce("gained", F.lit(0.0))
    return partial.drop("rare", "pairs").join(rare, "row", "left").join(gained, "row", "left").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", plus("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        plus("base").alias("base_score"), (plus("score") + gain).alias("score"), (plus("spelled") + gain).alias("spelled_score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the documents table, learnt from four of five folds."""
    return score_documents(documents(spark, folder), F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 1)
