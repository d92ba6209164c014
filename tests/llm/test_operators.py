"""Every corpus operator on small rows made up here: results, odd rows and empty tables."""

from __future__ import annotations

import base64
import bz2
import gzip
import itertools
import random
import re
import urllib.parse
from collections import Counter

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from llm import decontamination, language_model, licenses, main_text, near_duplicates, quality_rules, secrets, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, start long, component_id long"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdklmnrst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(n))


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", ("a", "b", None)[(i or 0) % 3], len(t or ""), 9.0, 9, 9, 9) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empties, a repeated row, a missing id and a very long text."""
    return table(spark, [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, prose(5, 60)), (5, prose(5, 60)), (None, prose(6, 60)), (7, prose(7, 30_000)), (8, "é \U0001f600 x" * 20)]).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(5, 1, 0), (7, 1, 1), (None, 0, None), (5, 1, 0)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, prose(7, 20)), (2, None), (3, "too short")], "item_id long, text string")


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(1), []
    for group in range(12):
        base = prose(group, draw.randint(4, 120)).split()
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = f"edit{draw.randrange(99)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = text.split()
        sets.append(set(zip(*[found[k:] for k in range(5)])) or {tuple(found)})
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in near_duplicates.near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    assert got == {i: (label[i], len(sets[i]), label[i] == i) for i in range(len(texts))}


def test_near_copies_meet_few_pivots_over_all_their_buckets(spark):
    draw = random.Random(3)
    members = [(bucket, node, node, 50, 50, 50) for bucket in range(40) for node in draw.sample(range(60), 30)]
    members = spark.createDataFrame(members, "bucket long, node long, component long, n_shingles long, weight long, shared long")
    pairs, left = near_duplicates._open_pairs(members, False, 0)
    assert {x for pair in pairs.collect() for x in pair} == set(range(60))
    assert pairs.count() <= 60 * near_duplicates.PIVOTS
    assert left.count() == members.count()


def test_secrets_in_nested_layers():
    # Made up for the test.
    secret = "token: madeup9999"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    wraps = [urllib.parse.quote(secret, safe=""), "".join(f"\\u{ord(c):04x}" for c in secret), base64.b64encode(secret.encode()).decode(), packed, base64.b64encode(urllib.parse.quote(packed, safe="").encode()).decode()]
    for wrapped in wraps:
        text = f"é see {wrapped} there"
        plain, found = secrets.secrets(text)
        assert plain == [] and found == [(6, 0, 6 + len(wrapped))]
        assert secrets.masked(text) == "é see [SECRET] there"
    # A value that is too short is dropped, and the words it took are not searched again.
    assert secrets.secrets("secret: token: abcdefgh")[0] == []


def test_secrets_in_layers_of_any_encoding_and_size():
    # Made up for the test.
    secret = "token: madeup9999"
    encoded = lambda data: base64.b64encode(data).decode()
    filler = b"nothing to see here, " * (70 * 2**20 // 21)
    layers = [f"\u00a0{secret}".encode(), f"\ufeff{secret}".encode(), f"\f\x1b\0{secret}".encode(), f"caf\xe9 {secret}".encode("latin-1"), secret.encode("utf-16"), secret.encode("utf-16-be"),
              gzip.compress(b"first") + gzip.compress(secret.encode()), bz2.compress(b"first") + bz2.compress(secret.encode()), gzip.compress(filler + secret.encode()), gzip.compress(gzip.compress(filler + secret.encode()))]
    for data in layers:
        assert secrets.secrets(f"see {encoded(data)} there")[1] == [(4, 0, 4 + len(encoded(data)))]
    # Across the border of two pieces, and across two lines of text that is not UTF-8.
    border = filler[: secrets.PIECE - 8] + b" " + secret.encode() + filler[: secrets.PIECE]
    assert secrets.masked(encoded(gzip.compress(border))) == "[SECRET]"
    text = encoded(b"\xe9" * 50 + secret.encode() + b"\xe9" * 50)
    assert secrets.masked(f"{text[:76]}\n{text[76:]}") == "[SECRET]"


def test_benchmark_items_with_edits(spark):
    draw, texts, items = random.Random(2), [], [(i, prose(100 + i, 16 + i)) for i in range(30)]
    for i, text in items:
        found = text.split()
        for at in draw.sample(range(len(found)), len(found) // 6):
            found[at] = "changed"
        texts.append((i, f"{prose(500 + i, i)} {' '.join(found)} {prose(900 + i, 9)}"))
    texts += [(1000 + i, prose(2000 + i, 80)) for i in range(30)]
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(i, i) for i, _ in items}


def test_license_notices_with_their_places(spark):
    text = "Café. Released under the MIT License. Also under the GNU General Public License, version 3."
    got = [(r.license, text[r.start : r.end]) for r in licenses.license_notices(table(spark, [(1, text), (2, prose(1, 50))])).orderBy("start").collect()]
    assert got == [("MIT", "Released under the MIT License"), ("GPL-3.0", "under the GNU General Public License, version 3")]


def test_license_windows_are_signed_only_where_a_notice_fits(monkeypatch):
    signed, index = [], licenses.TemplateIndex.of(licenses.NOTICES)
    keys = licenses.band_keys
    monkeypatch.setattr(licenses, "band_keys", lambda windows: signed.append(len(windows)) or keys(windows))
    found = lambda text: index.columns(pa.record_batch({"doc_id": [1], "text": [text]}))["license"].to_pylist()
    assert found(f"{prose(1, 40)} under the {prose(2, 40)} terms of the {prose(3, 40)}") == [] and not signed
    # Three of four word pairs are enough.
    assert found(f"{prose(1, 40)} under the MIT License {prose(2, 40)}") == ["MIT"] and signed


def test_main_text_leaves_out_what_surrounds_the_article():
    pages = [f"<html><body><nav><ul><li><a href='/'>{prose(i, 1)}</a></li></ul></nav><div class='ad'>{prose(i + 50, 9)}</div><article><h1>{prose(i + 100, 5)}</h1>"
             + "".join(f"<p>{prose(i * 9 + k, 8 + 9 * k)}.</p>" for k in range(4)) + f"</article><footer>&copy; {prose(i + 300, 3)}</footer></body></html>" for i in range(40)]
    model = main_text.train([main_text.blocks(p) for i, page in enumerate(pages[:30]) for p in main_text.layouts(page, i)])
    for i, page in enumerate(pages[30:], 30):
        assert main_text.main_text(page, model) == "\n".join([prose(i + 100, 5)] + [f"{prose(i * 9 + k, 8 + 9 * k)}." for k in range(4)])
    assert main_text.main_text("", model) == ""


def test_main_text_of_tables_without_article_elements(spark):
    text = lambda i: [prose(i + 100, 5)] + [f"{prose(i * 9 + k, 8 + 9 * k)}." for k in range(4)]
    inner = lambda i: f"<h1>{text(i)[0]}</h1>" + "".join(f"<p>{x}</p>" for x in text(i)[1:])
    page = lambda i, start, end: f"<html><body><div class='nav'><ul><li><a href='/'>{prose(i, 1)}</a></li></ul></div>{start}{inner(i)}{end}<div class='footer'>&copy; {prose(i + 300, 3)}</div></body></html>"
    for start, end in (("<div class='content'>", "</div>"), ("<div>", "</div>"), ("<ARTICLE>", "</ARTICLE>")):
        pages = spark.createDataFrame([(i, "", page(i, start, end)) for i in range(10)], "page_id long, url string, html string")
        got = main_text.extract(pages, main_text.train(main_text.labelled_pages(pages))).collect()
        assert {r.page_id: r.text for r in got} == {i: "\n".join(text(i)) for i in range(10)}


def test_quality_statistics_equal_brute_force(spark):
    texts = [(i, "\n".join(random.Random(i).choice(["a b c d", "x #1 | y", prose(i, 7), ""]) for _ in range(i))) for i in range(30)]
    got = {r.doc_id: r for r in quality_rules.quality_rules(table(spark, texts), table(spark, texts)).collect()}
    for i, text in texts:
        found = WORD.findall(text)
        windows = list(zip(found, found[1:], found[2:]))
        often = Counter(windows)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_tells_words_with_like_endings_apart(spark):
    # The junk is made up for the test: other words that end as the trusted ones do.
    good = [(i, prose(i, 80)) for i in range(60)]
    junk = [(100 + i, " ".join(f"xq{i % 3}{word[-2:]}" for word in prose(i, 80).split())) for i in range(20)]
    got = {r.doc_id: r for r in quality_rules.quality_rules(table(spark, good + junk), table(spark, good)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if r.kept} == {i for i, _ in good}


def test_toxic_words_are_learnt(spark):
    # The insult is made up for the test.
    texts = [(i, prose(i, 40) + (" you zorgle " if i % 5 == 0 else " ") + prose(i + 999, 40)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 200)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(table(spark, texts), labels).collect()}
    assert sum(got[i] == int(i % 5 == 0) for i in range(200, 400)) >= 196


def test_model_predicts_held_out_texts_better_than_counts(spark):
    texts = [(i, " ".join(prose(random.Random(i).randrange(10**6) % 700, 3) for _ in range(40))) for i in range(200)]
    docs = table(spark, texts)
    rows = [r for r in language_model.score_documents(docs, F.col("doc_id") % 5 != 1).collect() if r.held_out]
    assert len(rows) == 40 and all(r.spelled_score < 0 for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_model_knows_the_order_of_words(spark):
    phrases = [prose(i, 6) for i in range(60)]
    texts = [(i, " ".join(random.Random(i).choices(phrases, k=12))) for i in range(150)]
    # Held out: each text in its own order, and the same words sorted.
    texts += [(1000 + i, text) for i, text in texts[:30]] + [(2000 + i, " ".join(sorted(text.split()))) for i, text in texts[:30]]
    got = {r.doc_id: r for r in language_model.score_documents(table(spark, texts), F.col("doc_id").between(30, 999)).collect()}
    for i in range(30):
        text, mixed = got[1000 + i], got[2000 + i]
        assert text.base_score == pytest.approx(mixed.base_score)
        assert text.score > mixed.score + 10 and text.spelled_score > mixed.spelled_score + 10


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    copy, item = prose(1, 80), prose(2, 20)
    texts = [(i, prose(100 + i, 60)) for i in range(40)] + [(50, copy), (51, copy + " end"), (60, f"{prose(3, 20)} {item} {prose(4, 20)}")]
    # Made up for the test.
    texts.append((70, prose(5, 30) + " password=madeup12345"))
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == before
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(40), 50, 70} and kept[70].endswith("[SECRET]")
