"""Quality rules: text statistics and a hashed n-gram log-likelihood ratio, in SQL functions only.

The ratio compares two multinomials over hashed word n-grams: one of trusted documents,
one of the whole corpus. A document's score is the mean log ratio of its n-grams, so its
length does not matter, and one fixed threshold decides on every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, text_rows

SPACES = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
# N-grams are taken over runs of letters and digits and runs of other signs, so that "word###" counts as the word and the signs.
PIECES = r"[\x20\x09-\x0D]+|(?U:\b)"
SYMBOLS = "#*$%&|<>"
BUCKETS = 16384
TRUSTED_DOCUMENTS = 20_000
LEAST_SCORE = -0.1
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


# A window is one number: hash bits above, its place in the text below.
PLACE_BITS = 24


def _indexes(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).otherwise(F.array().cast("array<int>"))


def word_list(text: Column) -> Column:
    """The words of a text; a text without any gives an empty array."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside three-word windows that occur at least twice."""
    codes, mask = F.col("codes"), F.lit((1 << PLACE_BITS) - 1)
    window = lambda i: F.shiftleft(F.xxhash64(codes[i], codes[i + 1], codes[i + 2]), PLACE_BITS).bitwiseOR(i.cast("long"))
    ordered = rows.withColumn("ordered", F.sort_array(F.transform(_indexes(F.size(codes) - 2), window)))

    # Equal windows are neighbours; the few pairs whose hash bits agree are compared word by word.
    alike = F.filter(_indexes(F.size("ordered") - 1), lambda j: F.shiftrightunsigned(F.get("ordered", j).bitwiseXOR(F.get("ordered", j + 1)), PLACE_BITS) == 0)
    place = lambda j: F.get("ordered", j).bitwiseAND(mask).cast("int")
    same = lambda one, two: (codes[one] == codes[two]) & (codes[one + 1] == codes[two + 1]) & (codes[one + 2] == codes[two + 2])
    twice = F.filter(F.transform(alike, lambda j: F.array(place(j), place(j + 1))), lambda pair: same(pair[0], pair[1]))
    placed = ordered.withColumn("places", F.sort_array(F.array_distinct(F.flatten(twice))))
    # A repeated window adds the words up to the next repeated one, three at most.
    added = lambda total, j: total + F.least(F.lit(3), F.coalesce(F.get("places", j + 1) - F.get("places", j), F.lit(3)))
    return placed.withColumn("n_repeat_words", F.aggregate(_indexes(F.size("places")), F.lit(0).cast("long"), added)).drop("ordered", "places")


def ngram_buckets(text: Column) -> Column:
    """Hash bucket of every piece of a text, alone and with the piece after it."""
    codes = F.transform(F.filter(F.split(text, PIECES), lambda piece: piece != ""), lambda piece: F.xxhash64(piece))
    bucket = lambda code: F.pmod(code, F.lit(BUCKETS)).cast("int")
    # Shifting the first code keeps "a b" and "b a" apart; the last piece pairs with nothing.
    pair = lambda code, following: bucket(F.shiftrightunsigned(code, 1).bitwiseXOR(following))
    return F.transform(F.array(codes), lambda found: F.concat(F.transform(found, bucket), F.transform(_indexes(F.size(found) - 1), lambda i: pair(found[i], found[i + 1]))))[0]


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the log ratio of every bucket, both multinomials smoothed by one count.

    The counts of the raw side cover every document. The table has BUCKETS numbers at any
    corpus size.
    """
    counted = lambda rows, name: rows.select(F.explode(ngram_buckets(F.col("text"))).alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    target = counted(docs.join(F.broadcast(ids), "doc_id", "left_semi"), "target")
    table = every.join(counted(docs, "raw"), "bucket", "left").join(target, "bucket", "left").fillna(0)
    lists = table.agg(F.array_sort(F.collect_list(F.struct("bucket", "target", "raw"))).alias("all"), F.sum("target").alias("n_target"), F.sum("raw").alias("n_raw"))
    weight = lambda x: F.log((x["target"] + 1) / (F.col("n_target") + BUCKETS)) - F.log((x["raw"] + 1) / (F.col("n_raw") + BUCKETS))
    return lists.select(F.transform("all", weight).alias("weights"))


def quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Text statistics, log-likelihood ratio score and verdict of every document.

    ``trusted`` has the doc_id of documents known to be good; at most TRUSTED_DOCUMENTS of
    them, chosen by hash, describe the target. A null text counts as empty: no words, score
    0, base_failed. With no trusted documents all ratios are nearly alike and only the base
    rules decide. Repeated rows come back as often as they occur.
    """
    rows = text_rows(docs).withColumn("text", F.coalesce("text", F.lit("")))
    # BUCKETS numbers, whatever the corpus: they travel with the plan as one constant.
    numbers = bucket_weights(rows, trusted).first()["weights"]
    weights = F.split(F.lit(",".join(f"{x:.6f}" for x in numbers)), ",").cast("array<double>")
    text, buckets = F.col("text"), F.col("buckets")
    without = lambda signs: sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sign), F.lit(""))) for sign in signs)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    listed = rows.withColumn("parts", word_list(text)).withColumn("lines", lines)
    coded = listed.select("doc_id", text, "lines", F.size("parts").cast("long").alias("n_words"), F.transform("parts", lambda word: F.xxhash64(word)).alias("codes"), ngram_buckets(text).alias("buckets"))
    total = F.aggregate(buckets, F.lit(0.0), lambda total, bucket: total + weights[bucket])
    scored = with_repeated_words(coded).select(
        "doc_id", "n_words", (F.length(text) - without(BLANKS)).cast("long").alias("word_chars"), without(SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.when(F.size(buckets) == 0, 0.0).otherwise(total / F.greatest(F.size(buckets), F.lit(1))).alias("score"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & (F.col("score") >= LEAST_SCORE)).alias("kept"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts of the documents table, trusting those labelled as good."""
    return quality_rules(documents(spark, folder), documents(spark, folder, "labels").filter("quality = 1"))
