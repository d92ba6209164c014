"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page becomes the sequence of its leaf blocks. Each block has features of its ancestors
(tags, and what their class and id say) and of its text. The field is trained on labelled
pages, and Viterbi decoding picks the blocks that belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.page_layouts import labelled_layouts
from llm.tables import documents, over_texts

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript".split())
# Opening one of these ends an open one of the same kind, also without an end tag.
SELF_ENDING = {"p": "p", "li": "li", "option": "option", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
# What the words of a class or id say about a block.
HINTS = {
    "comment": r"comment|repl(y|ies)|discuss|disqus|respon[ds]", "menu": r"nav|menu|breadcrumb|tabs?\b|pager|pagination|toc", "side": r"side|aside|related|recommend|widget|rail|popular|tags?\b",
    "foot": r"foot|copyright|legal|imprint", "head": r"header|masthead|topbar|logo|branding", "ad": r"\bads?\b|\bad[-_]|advert|sponsor|promo|banner",
    "notice": r"cookie|consent|notice|alert|gdpr|popup|modal|overlay|paywall", "form": r"form|subscribe|newsletter|signup|login|search|share|social",
    "main": r"article|content|post|entry|story|main|body|text",
}
_HINTS = {name: re.compile(pattern, re.IGNORECASE) for name, pattern in HINTS.items()}
MARK = "data-main-text"

# The field is trained on at most this many pages, each in a few layouts.
TRAINING_PAGES = 120
LAYOUTS = 6


@dataclass
class Block:
    """A run of text without a block tag inside."""

    text: str
    features: list[str]
    label: int = 0


@dataclass
class _Open:
    tag: str
    features: list[str] = field(default_factory=list)
    label: int | None = None


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack: list[_Open] = []
        self.held: list[str] = []
        self.linked = 0
        self.links = 0
        self.hidden = 0

    def flush(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            known = {f for x in self.stack for f in x.features}
            label = next((x.label for x in reversed(self.stack) if x.label is not None), 0)
            n = text.count(" ") + 1
            known.add(f"words:{n.bit_length()}")
            known.add("inside:" + (self.stack[-1].tag if self.stack else ""))
            if self.linked * 2 > len(text):
                known.add("linked")
            if text[-1] in ".!?":
                known.add("sentence")
            if "©" in text:
                known.add("copyright")
            self.blocks.append(Block(text, sorted(known), label))
        self.held, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden += 1
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            self.held.append(" " if tag == "br" else "")
            return
        self.flush()
        if tag in VOID:
            return
        ended = SELF_ENDING.get(tag, "").split()
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag in ended:
                del self.stack[depth:]
                break
            if self.stack[depth].tag in ("div", "section", "article", "table", "ul", "ol", "body"):
                break
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        marked = dict(attrs).get(MARK)
        self.stack.append(_Open(tag, [f"tag:{tag}"] + [f"named:{n}" for n, p in _HINTS.items() if named and p.search(named)], None if marked is None else int(marked == "1")))

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.flush()
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.held.append(data)
            self.linked += len(data) * (self.links > 0)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def layouts(html: str, seed: int) -> Iterator[str]:
    """Labelled variants of a page whose article stands in an article element.

    They carry the label in an attribute, and differ in the elements that hold the article
    and in what surrounds it, so that the field learns from more than one way to write a page.
    """
    draw = np.random.default_rng(seed)
    pick = lambda *x: x[draw.integers(len(x))]
    quoted = re.findall(r"(?i)<p>([^<]{20,})", html) or ["Thanks for this."]
    for number in range(LAYOUTS):
        holder = "article" if number == 0 else pick("article", "main", "div class='post-content'", "div id='content'", "section class='entry'", "div class='story-body'", "div")
        extra = {
            "top": pick("<header><p>{}</p></header>", "<div class='site-header'>{}</div>", "<div class='cookie-notice'><p>{}</p></div>", "<div role='alert' class='notice'>{}</div>", ""),
            "in": pick("<aside><p>{}</p></aside>", "<div class='advert'>{}</div>", "<div class='related'><ul><li>{}</li></ul></div>", "<form><p>{}</p><input></form>", "<div class='newsletter'>{}</div>", "", ""),
            "after": pick("<section class='comments'><h2>Comments</h2><div class='comment'><p>{}</p></div><div class='comment'><p>{}</p></div></section>", "<div id='comments'><ol><li><p>{}</p></li></ol></div>",
                          "<div class='sidebar'><p>{}</p></div>", "<aside>{}</aside>", "<form class='subscribe'><label>{}</label></form>", ""),
        } if number else dict.fromkeys(("top", "in", "after"), "")
        made = {k: re.sub(r"^<(\w+)", rf"<\1 {MARK}='0'", re.sub(r"\{\}", lambda _: pick(*quoted), v)) for k, v in extra.items()}
        end = f"</{holder.split()[0]}>"
        page = re.sub(r"(?i)<article\b[^>]*>", lambda _: made["top"] + f"<{holder} {MARK}='1'>", html)
        closed = (made["in"] + end if draw.random() < 0.5 else end) + made["after"]
        page = re.sub(r"(?i)</article\s*>", lambda _: closed, page)
        if number:
            page = re.sub(r"(?i)<(/?)nav\b", lambda m: f"<{m[1]}nav" if number == 1 else f"<{m[1]}div" + ("" if m[1] else " class='menu'"), page)
            page = re.sub(r"(?i)<(/?)footer\b", lambda m: f"<{m[1]}footer" if number < 3 else f"<{m[1]}div" + ("" if m[1] else " id='footer'"), page)
        yield page


@dataclass
class BlockField:
    """Weights of a two-label chain: per feature, and per pair of neighbouring labels."""

    weights: dict[str, np.ndarray]
    pairs: np.ndarray

    def decode(self, page: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks."""
        if not page:
            return []
        zero, back, pairs = np.zeros(2), [], self.pairs.tolist()
        at = [0.0, 0.0]
        for block in page:
            own = sum((self.weights.get(f, zero) for f in block.features), zero).tolist()
            came = [int(at[1] + pairs[1][y] > at[0] + pairs[0][y]) for y in (0, 1)]
            back.append(came)
            at = [at[came[y]] + pairs[came[y]][y] + own[y] for y in (0, 1)]
        labels = [int(at[1] > at[0])]
        for came in reversed(back[1:]):
            labels.append(came[labels[-1]])
        return labels[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def train(pages: list[list[Block]], steps: int = 200, shrink: float = 2e-5) -> BlockField:
    """Maximum-likelihood weights by gradient steps over all labelled pages at once."""
    pages = sorted((p for p in pages if p), key=len)
    names = sorted({f for p in pages for b in p for f in b.features})
    number = {n: i for i, n in enumerate(names)}
    longest = max(map(len, pages), default=1)
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, real = np.zeros((len(pages), longest), np.int64), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        for t, block in enumerate(page):
            x[i, t, [number[f] for f in block.features]] = 1
            y[i, t], real[i, t] = block.label, True
    w, pairs = np.zeros((len(names), 2)), np.zeros((2, 2))
    speed = [np.zeros_like(w), np.zeros_like(pairs)]
    truth = np.eye(2)[y] * real[..., None]
    both = (real[:, 1:] & real[:, :-1])[..., None, None]
    true_pairs = (truth[:, :-1, :, None] * truth[:, 1:, None, :] * both).sum((0, 1))
    for _ in range(steps if pages else 0):
        own = (x @ w.astype(np.float32)).astype(float) * real[..., None]
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], own[:, t] + _log_sum(ahead[:, t - 1, :, None] + pairs, 1), ahead[:, t - 1])
            s = longest - 1 - t
            behind[:, s] = np.where(real[:, s + 1, None], _log_sum(pairs + (own[:, s + 1] + behind[:, s + 1])[:, None, :], 2), 0)
        total = _log_sum(ahead[:, -1], 1)[:, None]
        likely = np.exp(ahead + behind - total[..., None]) * real[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + pairs + (own[:, 1:] + behind[:, 1:])[:, :, None, :] - total[..., None, None]) * both
        slope = [np.tensordot(x, truth - likely, ((0, 1), (0, 1))) / real.sum() - shrink * w, (true_pairs - joint.sum((0, 1))) / real.sum() - shrink * pairs]
        for k, value in enumerate((w, pairs)):
            speed[k] = 0.9 * speed[k] + slope[k]
            value += 3.0 * speed[k]
    return BlockField({n: w[i] for n, i in number.items()}, pairs)


def labelled_pages(pages: DataFrame) -> list[list[Block]]:
    """Blocks of a bounded sample of pages that mark their article, each in several layouts.

    Where the table has fewer such pages than the bound, stored layouts take their places.
    """
    sample = pages.filter(F.col("html").rlike(r"(?i)<article[\s>]")).select("html").orderBy(F.xxhash64("html"), "html").limit(TRAINING_PAGES).collect()
    own = [blocks(page) for seed, row in enumerate(sample) for page in layouts(row["html"], seed)]
    return own + [blocks(page) for page in labelled_layouts(LAYOUTS * (TRAINING_PAGES - len(sample)))]


def main_text(html: str, model: BlockField) -> str:
    """The article's blocks, one per line."""
    page = blocks(html)
    return "\n".join(block.text for block, label in zip(page, model.decode(page)) if label)


def extract(pages: DataFrame, model: BlockField) -> DataFrame:
    """page_id, url, text and n_chars of every page, one row per row of ``pages``.

    Null and empty pages, and pages without an article, have an empty text.
    """
    def work(part: pa.RecordBatch) -> dict:
        texts = [main_text(html or "", model) for html in part["html"].to_pylist()]
        return {"page_id": part["page_id"], "url": part["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return over_texts(rows, work, "page_id long, url string, text string, n_chars long", column="html")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the pages table, by a field trained on pages of the same table and, where few mark their article, on stored layouts."""
    pages = documents(spark, folder, "pages")
    return extract(pages, train(labelled_pages(pages)))
