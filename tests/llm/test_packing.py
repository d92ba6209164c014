"""Packing: whole round trips, plain best-fit decreasing, and little padding whatever the lengths."""

from __future__ import annotations

import bisect
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from llm import packing

SCHEMA = "doc_id long, text string, length long, ids string, sequence_id long"
ODD = ["", None, " \n\t ", "one. two! it's", "ΟΔΥΣΣΕΥΣ. İ, é ̈x \xa0y", "<|endoftext|> a<|endoftext|>.", "字" * 50, "x" * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_runs_equal_plain_best_fit_decreasing():
    for seed in range(60):
        draw = np.random.default_rng(seed)
        window = int(draw.integers(1, 70))
        counts = draw.integers(0, draw.integers(2, 9), window + 1)
        counts[0] = 0
        rooms = []
        for length in range(window, 0, -1):
            for _ in range(counts[length]):
                at = bisect.bisect_left(rooms, length)
                bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else window) - length)
        runs, spans = packing.best_fit_decreasing(counts, window)
        assert sorted(np.repeat(window - spans[:, 2], spans[:, 1]).tolist()) == sorted(rooms)
        assert runs[:, 5].sum() == counts.sum()


def test_words_give_the_ids_of_the_whole_text(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        known = packing.WordIds(file.read())
    draw = random.Random(4)
    signs = "aZé  ñÉ.,:;!?'\"-_<|>\n\t\x85\xa0ΣσİẞŞ́中12½e\U0001f600\x1csStTlL"
    for text in [t or "" for t in ODD] + ["".join(draw.choice(signs) for _ in range(40)) for _ in range(500)]:
        assert np.frombuffer(known.of_text(text.encode()), "<u4").tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_piece(spark, vocabulary):
    draw = random.Random(5)
    texts = ODD + [" ".join(draw.choice(["river", "Stone.", "über", "12"]) for _ in range(draw.choice([3, 700, 2500, 9000]))) for _ in range(60)]
    rows = [(n, text, 1, "x", 2) for n, text in enumerate(texts)] + [(3, texts[3], 1, "x", 2), (None, "no id", 1, "x", 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    pieces = packing.pack_documents(docs, vocabulary).cache()
    found, sequences = {}, {}
    for p in pieces.collect():
        assert len(p.ids) == 4 * p.length > 0
        found.setdefault(p.doc_id, []).append((p.start, p.ids, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    plain = Tokenizer.from_file(vocabulary)
    for n, text in enumerate(texts):
        expected = plain.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(ids for _, ids, _ in sorted(found[n])), "<u4").tolist() == expected * (2 if n == 3 else 1)
        assert {tokens for *_, tokens in found[n]} == {len(expected)}
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    joined = packing.sequences(pieces).collect()
    assert {len(r.ids) // 4 for r in joined} <= {1 << k for k in range(13)} and len(joined) == len(sequences)
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_documents_of_one_awkward_length_leave_little_padding():
    for length in (2100, 4095, 1366, 3):
        lengths = np.full(500, length)
        windows, offsets, held = packing._placed(lengths)
        pieces = packing._filled_up(list(zip(windows.tolist(), offsets.tolist(), range(500), [0] * 500, lengths.tolist())), held)
        sizes = np.zeros(max(p[0] for p in pieces) + 1, int)
        for window, _, _, _, part in pieces:
            sizes[window] += part
        padding = sum(packing.WINDOW - size for size in sizes.tolist() if size & (size - 1))
        assert sizes.sum() == 500 * length and padding <= 0.01 * sizes.sum()
