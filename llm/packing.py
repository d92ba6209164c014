"""Packing tokenised documents into fixed-length training sequences by best-fit decreasing.

Overlong documents are first cut into full windows, which are sequences already. What remains
of the documents gathers in a pool of bounded size within each task. A full pool is placed from
the longest piece to the shortest, each into the open window with the least room that still
holds it, which a segment tree indexed by remaining capacity finds. Nothing is shuffled, and a
lost task is simply done again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm.tables import documents, text_rows

WINDOW = 4096
END_ID = 2
# Tokens of document ends that are packed together: 2,048 windows.
POOL_TOKENS = WINDOW << 11
# Windows with at least this many free tokens are filled up with tokens of the emptiest windows.
LEAST_GAP = 32
# Long texts are tokenised in runs of about this many bytes.
RUN_BYTES = 1 << 18
# Distinct words whose ids a task remembers.
MOST_WORDS = 500_000

# The characters by which byte-level vocabularies write the bytes that have no sign of their own.
_BYTE_SIGNS = {byte: chr(256 + n) for n, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
# Capitals whose small form depends on the library or on what follows.
_UNLIKE = re.compile("[\u0130\u03a3]")
_BLANK = re.compile(rb"[\t-\r ]")
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordIds(dict):
    """The token ids of each word, as little-endian 32-bit numbers.

    The vocabulary never joins characters across white space, nor letters with the punctuation
    that follows them. So the ids of a text are those of its words in a row, and words that
    come again cost a look-up.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(".,;:!?")
        if not letters.isalpha() or _UNLIKE.search(letters) or not is_normalized("NFC", letters):
            found = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif letters != text:
            found = self[letters.encode()] + self[text[len(letters) :].encode()]
        else:
            # Letters alone need neither normalising nor splitting.
            signs = text.lower() if text.isascii() else text.lower().encode().decode("latin-1").translate(_BYTE_SIGNS)
            found = array("I", [token.id for token in self.model.tokenize(signs)]).tobytes()
        self[word] = found
        return found

    def of_text(self, text: bytes) -> bytes:
        made, at = [], 0
        while at < len(text):
            blank = _BLANK.search(text, at + RUN_BYTES)
            end = blank.start() if blank else len(text)
            if len(self) > MOST_WORDS:
                self.clear()
            made.append(b"".join(map(self.__getitem__, text[at:end].split())))
            at = end
        return b"".join(made)


class CapacityTree:
    """Segment tree over remaining capacities that finds the least one in use from a given size on."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.used = [0] * (2 * self.leaves)

    def add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.used[node] += change
            node //= 2

    def tightest(self, size: int) -> int | None:
        """The least capacity in use that is at least ``size``."""
        node = size + self.leaves
        while not self.used[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Place ``counts[n]`` pieces of every length n, the longest first, each in the tightest open window.

    Returns runs and windows. A run (length, first piece, first window, pieces in a window,
    offset, pieces) deals a row of pieces of one length, counted from 0, over neighbouring
    windows. The windows are rows (first window, number, tokens held). A window's room more
    than halves each time pieces of another length fill it, so both lists stay in proportion
    to the number of lengths, never to that of pieces.
    """
    tree, open_windows, runs, made = CapacityTree(window), [[] for _ in range(window + 1)], [], 0

    def keep(room: int, first: int, number: int) -> None:
        if number:
            open_windows[room].append((first, number))
            tree.add(room, 1)

    for length in range(window, 0, -1):
        piece, left = 0, int(counts[length])
        while left:
            room = tree.tightest(length)
            if room is None:
                new = -(-left // (window // length))
                keep(window, made, new)
                made += new
                continue
            first, number = open_windows[room].pop()
            tree.add(room, -1)
            each = min(room // length, left)
            filled = min(number, left // each)
            runs.append((length, piece, first, each, window - room, filled * each))
            keep(room - each * length, first, filled)
            keep(room, first + filled, number - filled)
            piece, left = piece + filled * each, left - filled * each
    held = [(first, number, window - room) for room, spans in enumerate(open_windows) for first, number in spans]
    return np.array(runs, np.int64).reshape(-1, 6), np.array(held, np.int64).reshape(-1, 3)


def _placed(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The window and offset of every piece, and the tokens held by each window."""
    order = np.argsort(lengths, kind="stable")
    first_of = np.searchsorted(lengths[order], np.arange(WINDOW + 1))
    runs, spans = best_fit_decreasing(np.bincount(lengths, minlength=WINDOW + 1))
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for length, piece, first, each, offset, number in runs.tolist():
        at = order[first_of[length] + piece :][:number]
        window, place = np.divmod(np.arange(number), each)
        windows[at], offsets[at] = first + window, offset + place * length
    held = np.zeros(int(spans[:, 1].sum()), np.int64)
    for first, number, tokens in spans.tolist():
        held[first : first + number] = tokens
    return windows, offsets, held


def _filled_up(pieces: list[tuple], held: np.ndarray) -> list[tuple]:
    """Cut the documents of the emptiest windows to fill the gaps of the others.

    ``pieces`` are (window, offset, row, skipped, length). One window at most is left with a
    gap; it is cut into sequences whose lengths are powers of two, which need no padding.
    """
    loose = np.flatnonzero(WINDOW - held >= LEAST_GAP)
    loose = loose[np.argsort(-held[loose], kind="stable")].tolist()
    if not loose:
        return pieces
    is_loose = np.isin(np.arange(len(held)), loose)
    inside, result = {window: [] for window in loose}, []
    for piece in sorted(pieces):
        (inside[piece[0]] if is_loose[piece[0]] else result).append(piece)
    at, last, fill = 0, len(loose) - 1, held[loose].tolist()
    while at < last:
        _, offset, row, skipped, length = inside[loose[last]].pop()
        moved = min(length, WINDOW - fill[at])
        # The end of the piece moves, so that what stays is still without a gap.
        inside[loose[at]].append((loose[at], fill[at], row, skipped + length - moved, moved))
        if moved < length:
            inside[loose[last]].append((loose[last], offset, row, skipped, length - moved))
        fill[at], fill[last] = fill[at] + moved, fill[last] - moved
        at, last = at + (fill[at] == WINDOW), last - (fill[last] == 0)
    rest = inside.pop(loose[at]) if at == last else []
    result.extend(piece for filled in inside.values() for piece in filled)
    sizes = [1 << bit for bit in range(WINDOW.bit_length()) if fill[at] >> bit & 1] if rest else []
    window, used = loose[at] if rest else 0, 0
    for _, _, row, skipped, length in rest:
        while length:
            part = min(length, sizes[-1] - used)
            result.append((window, used, row, skipped, part))
            skipped, length, used = skipped + part, length - part, used + part
            if used == sizes[-1]:
                window, used = max(len(held), window + 1), 0
                sizes.pop()
    return result


def _packer(vocabulary: str):
    """The work of one task: tokenise its documents and pack them."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = WordIds(vocabulary)
        sequence = TaskContext.get().partitionId() << 40
        whole, pool, pooled = [], [], 0

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [part.split()[0] for part in PIECES.split(", ")])

        def emptied() -> pa.RecordBatch:
            nonlocal sequence
            windows, offsets, held = _placed(np.array([len(ids) // 4 for *_, ids in pool], np.int64))
            spread = _filled_up(list(zip(windows.tolist(), offsets.tolist(), range(len(pool)), [0] * len(pool), (len(ids) // 4 for *_, ids in pool))), held)
            rows = []
            for window, offset, row, skipped, length in spread:
                doc_id, start, tokens, ids = pool[row]
                rows.append((doc_id, start + skipped, length, tokens, sequence + window, offset, ids[4 * skipped : 4 * (skipped + length)]))
            sequence += max((window for window, *_ in spread), default=-1) + 1
            return table(rows)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = known.of_text(text.as_buffer().to_pybytes() if text.is_valid else b"") + np.array([END_ID], "<u4").tobytes()
                tokens = len(ids) // 4
                full = tokens - tokens % WINDOW
                for start in range(0, full, WINDOW):
                    whole.append((doc_id, start, WINDOW, tokens, sequence, 0, ids[4 * start : 4 * (start + WINDOW)]))
                    sequence += 1
                    if len(whole) == 1024:
                        yield table(whole)
                        whole = []
                if full < tokens:
                    pool.append((doc_id, full, tokens, ids[4 * full :]))
                    pooled += tokens - full
                if pooled >= POOL_TOKENS:
                    yield emptied()
                    pool, pooled = [], 0
        yield table(whole)
        if pool:
            yield emptied()

    return packed


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most WINDOW tokens.

    ``tokenizer`` is the path of a vocabulary file whose tokens never reach over white space.
    Every document ends with END_ID. Returns the pieces: doc_id, start (tokens of the document
    before the piece), length, doc_tokens (of the whole document), sequence_id, offset (place
    in the sequence) and ids (little-endian unsigned 32-bit numbers). Every token lies in
    exactly one piece, and pieces follow each other in a sequence without a gap.

    A null or empty text is its END_ID alone. Every row is packed, also repeated ones and those
    without a doc_id; an empty table gives no pieces. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        return text_rows(docs).mapInArrow(_packer(file.read()), PIECES)


def sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """The sequences themselves: sequence_id, tokens (without padding), ids and the documents inside.

    A sequence is padded to WINDOW tokens unless its length is a power of two.
    """
    pad = F.lit(np.array([pad_id], "<u4").tobytes())
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("tokens"))
    ids = F.aggregate("parts", F.lit(b""), lambda made, part: F.concat(made, part["ids"]))
    size = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(F.lit(WINDOW))
    return joined.select("sequence_id", "tokens", F.rpad(ids, (4 * size).cast("int"), pad).alias("ids"), F.transform("parts", lambda part: part.dropFields("ids")).alias("documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents table lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
