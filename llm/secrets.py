"""Secrets in documents, also where they are wrapped in URL, Unicode, base64 or compressed layers.

A worklist starts with the text itself. Every layer is scanned for secrets and then
unwrapped, and what comes out joins the list unless it was seen before. Each character of
a layer keeps the range of the original text that it came from, so that every find is
reported as a span there.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import itertools
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, over_texts, text_rows

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# A shorter run cannot hold a match that is long enough, so the length is part of the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\x[0-9A-Fa-f]{2}|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]{16,})*={0,2}")
# Decoded data is read to its end in pieces of this size, so that data made to fill a worker's memory cannot.
PIECE = 16 << 20
# A piece starts at a blank at least this far before the end of the piece before it, so that what lies across the border is whole in one of them.
OVERLAP = 1 << 20
BLOCK = 1 << 16
OPENERS = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor),
           (b"x\x01", zlib.decompressobj), (b"x\x5e", zlib.decompressobj), (b"x\x9c", zlib.decompressobj), (b"x\xda", zlib.decompressobj))
LONGEST_MAGIC = max(len(magic) for magic, _ in OPENERS)


@dataclass
class Layer:
    """A text and its bounds in the original, per character or as a whole; without bounds it is the original."""

    text: str
    starts: list[int] | None = None
    ends: list[int] | None = None
    whole: tuple[int, int] | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.whole:
            return self.whole
        return (start, end) if self.starts is None else (min(self.starts[start:end]), max(self.ends[start:end]))


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets readable in a text: leftmost matches of each kind that do not overlap."""
    for found in ASSIGN.finditer(text):
        if len(found[2]) >= LEAST_VALUE:
            yield "assign", *found.span()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for found in pattern.finditer(text):
            yield kind, *found.span()


def _unescaped(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every escape replaced by what it stands for."""
    text, starts, ends, at = [], [], [], 0

    def copy(upto: int) -> None:
        text.append(layer.text[at:upto])
        if layer.whole:
            return
        starts.extend(layer.starts[at:upto] if layer.starts else range(at, upto))
        ends.extend(layer.ends[at:upto] if layer.ends else range(at + 1, upto + 1))

    for found in pattern.finditer(layer.text):
        plain = decode(found[0])
        if plain is None:
            continue
        copy(found.start())
        begin, end = layer.span(*found.span())
        text.append(plain)
        at = found.end()
        if not layer.whole:
            starts.extend([begin] * len(plain))
            ends.extend([end] * len(plain))
    if not text:
        return None
    copy(len(layer.text))
    return Layer("".join(text), whole=layer.whole) if layer.whole else Layer("".join(text), starts, ends)


def _from_url(escaped: str) -> str | None:
    try:
        return bytes.fromhex(escaped.replace("%", "")).decode()
    except UnicodeDecodeError:
        return None


def _from_unicode(escaped: str) -> str | None:
    if escaped.startswith("\\u"):
        return bytes.fromhex(escaped.replace("\\u", "")).decode("utf-16-be", "replace")
    code = int(escaped[2:], 16) if escaped.startswith("\\x") else int(escaped[3:-1], 16) if escaped[2] in "xX" else int(escaped[2:-1])
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _opener(data: bytes) -> Callable | None:
    return next((opener for magic, opener in OPENERS if data.startswith(magic)), None)


def _blocks(data: bytes) -> Iterator[bytes]:
    for at in range(0, len(data), BLOCK):
        yield data[at : at + BLOCK]


def _members(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """What a compressed layer holds: all its members, and any bytes that follow them or cannot be unpacked."""
    rest = b""
    while True:
        while len(rest) < LONGEST_MAGIC and (block := next(blocks, None)) is not None:
            rest += block
        opener = _opener(rest)
        if opener is None:
            yield rest
            yield from blocks
            return
        unpacker = opener()
        while not unpacker.eof:
            block = rest
            try:
                while not unpacker.eof:
                    out = unpacker.decompress(block, BLOCK)
                    yield out
                    block = getattr(unpacker, "unconsumed_tail", b"")
                    if not block and len(out) < BLOCK:
                        break
            except (zlib.error, OSError, lzma.LZMAError):
                yield rest
                yield from blocks
                return
            if not unpacker.eof and (rest := next(blocks, None)) is None:
                return
        rest = unpacker.unused_data


def _taken(blocks: Iterator[bytes]) -> bytes:
    """The next blocks, up to about the size of a piece."""
    found, size = [], 0
    while size < PIECE and (block := next(blocks, None)) is not None:
        found.append(block)
        size += len(block)
    return b"".join(found)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Data without its compressed layers, in overlapping pieces."""
    piece, blocks, seen = data, iter(()), set()
    # Some data unpacks to itself.
    while _opener(piece) and (mark := hashlib.blake2b(piece).digest()) not in seen:
        seen.add(mark)
        blocks = _members(itertools.chain(_blocks(piece), blocks))
        piece = _taken(blocks)
    yield piece
    while more := _taken(blocks):
        start = max(piece.rfind(b" ", 0, max(0, len(piece) - OVERLAP)), len(piece) - PIECE, 0)
        # An even start keeps two-byte characters whole.
        piece = piece[start & ~1 :] + more
        yield piece


def _readings(data: bytes) -> Iterator[tuple[int, str]]:
    """Bytes a character and the text, for each way to read the data.

    Secrets and escapes are ASCII, which Latin-1 reads alike in UTF-8 and all its kin; only
    two-byte characters need readings of their own, where other signs become one that no
    secret holds.
    """
    yield 1, data.decode("latin-1")
    if b"\0" in data:
        for order in "<>":
            units = np.frombuffer(data, f"{order}u2", len(data) // 2)
            yield 2, np.where(units < 128, units, 127).astype(np.uint8).tobytes().decode("latin-1")


def _bytes(encoded: str) -> bytes | None:
    """The data in a base64 run, or None where its length fits none."""
    plain = re.sub(r"[\r\n=]", "", encoded).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4))
    except binascii.Error:
        return None


def _is_one(data: bytes) -> bool:
    """Whether the lines of a base64 run belong together: they hold packed data or plain text."""
    piece = next(_unpacked(data))
    if piece != data:
        return True
    try:
        return all(c.isprintable() or c in "\r\n\t" for c in data.decode())
    except UnicodeDecodeError:
        return False


def _across_lines(layer: Layer, data: bytes, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """The text of several base64 lines, each character with the bounds of the line that holds it."""
    bounds = np.array([layer.span(*line) for line in lines])
    upto = np.cumsum([end - begin for begin, end in lines])
    line_of = lambda sextets: np.minimum(upto.searchsorted(sextets, "right"), len(lines) - 1)
    for width, text in _readings(data):
        first = np.arange(len(text)) * width
        yield Layer(text, bounds[line_of(first * 8 // 6), 0].tolist(), bounds[line_of(((first + width) * 8 - 1) // 6), 1].tolist())


def _from_base64(layer: Layer) -> Iterator[Layer]:
    for found in BASE64.finditer(layer.text):
        runs = [found.span()]
        if "\n" in found[0]:
            data = _bytes(found[0])
            if data is None or not _is_one(data):
                runs = [(found.start() + x.start(), found.start() + x.end()) for x in re.finditer(r"[^\r\n]+", found[0])]
                if data is not None:
                    yield from _across_lines(layer, data, runs)
        for begin, end in runs:
            data = _bytes(layer.text[begin:end])
            for piece in _unpacked(data) if data else ():
                for _, text in _readings(piece):
                    yield Layer(text, whole=layer.span(begin, end))


def _inner(layer: Layer) -> Iterator[Layer]:
    """The layers wrapped in this one, made one at a time."""
    if "%" in layer.text and (plain := _unescaped(layer, URL_ESCAPES, _from_url)):
        yield plain
    if ("\\" in layer.text or "&#" in layer.text) and (plain := _unescaped(layer, UNICODE_ESCAPES, _from_unicode)):
        yield plain
    yield from _from_base64(layer)


def secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (start, kind number, end) readable in the text, and those of all its layers."""
    plain, every, seen, work = [], set(), set(), [iter([Layer(text)])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        mark = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), layer.span(0, len(layer.text)) if layer.text else (0, 0)
        if mark in seen:
            continue
        seen.add(mark)
        for kind, start, end in scan(layer.text):
            begin, stop = layer.span(start, end)
            every.add((begin, KINDS.index(kind), stop))
            if layer.starts is None and layer.whole is None:
                plain.append((begin, KINDS.index(kind), stop))
        work.append(_inner(layer))
    return sorted(plain), sorted(every)


def _told(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _secret_columns(part: pa.RecordBatch) -> dict:
    made = {"n_assign": [], "n_access": [], "n_hex": [], "base_sha256": [], "spans": []}
    for text in part["text"].to_pylist():
        plain, every = secrets(text or "")
        for number, kind in enumerate(KINDS):
            made[f"n_{kind}"].append(sum(x[1] == number for x in plain))
        made["base_sha256"].append(hashlib.sha256(_told(plain).encode()).hexdigest())
        made["spans"].append(_told(every))
    return {"doc_id": part["doc_id"]} | made


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets of every document, one row per row of ``docs``.

    n_assign, n_access and n_hex count what the text shows without decoding, base_sha256
    digests those spans, and spans lists them together with the decoded ones, in code
    points. Null and empty texts have no secrets.
    """
    return over_texts(text_rows(docs), _secret_columns, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def masked(text: str, mask: str = "[SECRET]") -> str:
    """The text with every secret, or the encoded run that holds it, replaced."""
    out, at = [], 0
    for start, _, end in secrets(text)[1]:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets masked; n_chars, where present, follows the text."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([x if x is None else masked(x) for x in batch["text"].to_pylist()], batch["text"].type)
            yield batch.set_column(names.index("text"), "text", texts)

    clean = docs.mapInArrow(run, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else clean


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents table."""
    return scan_documents(documents(spark, folder))
