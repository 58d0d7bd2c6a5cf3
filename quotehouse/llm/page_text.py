"""The main text of web pages: gradient-boosted trees over DOM blocks.

Every block element gets features: its tag, depth and place among its siblings, the amount and
density of text and links below it, and the words in its class, id and role and in those of
its ancestors. Gradient-boosted trees, trained with Spark's ML library on composed pages, give
the odds that the block is part of the main text. Decoding then chooses, for the whole tree at
once, the likeliest set of blocks in which nothing is kept below a dropped block.
"""

from __future__ import annotations

import functools
import random
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm.staging import ship_package
from quotehouse.session import read_table

TRAINING_PAGES = 600

# Elements without a closing tag, and elements whose text is never shown as text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg math iframe object audio video canvas button select "
                   "textarea option datalist title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr br img".split())
# What a head can hold; anything else that begins ends an open head, whose tags may be left out.
IN_HEAD = frozenset("head title base link meta style script noscript template noframes basefont bgsound".split())
# A new one of these ends an open one of the second set.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
TAGS = ("article", "main", "section", "div", "p", "h1", "h2", "h3", "li", "ul", "ol", "table", "td", "nav", "header",
        "footer", "aside", "form", "blockquote", "pre", "figure", "body", "dl")
BUCKETS = 256
N_NUMBERS = 10
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


class Block:
    """One block element, with its text in order: strings, and child blocks where they stand."""

    __slots__ = ("tag", "attributes", "parent", "depth", "content", "children", "links", "size", "below", "tags", "linked",
                 "kept", "number")

    def __init__(self, tag: str, attributes: str, parent: Block | None):
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.depth = parent.depth + 1 if parent else 0
        self.content: list[str | Block] = []
        self.children: list[Block] = []
        self.links = 0
        if parent:
            parent.children.append(self)
            parent.content.append(self)


class PageParser(HTMLParser):
    """Builds the tree of blocks of one page, whatever its markup leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Block("html", "", None)
        self.blocks = [self.root]
        self.open: list[tuple[str, Block]] = [("html", self.root)]
        self.hidden = self.in_link = 0

    def _close(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.hidden -= tag in HIDDEN
            self.in_link -= tag == "a"
        del self.open[depth:]

    def _end_head(self) -> None:
        """Close an open head, unless one of its elements is still open and holds what comes."""
        if self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == "head":
                    self._close(depth)
        elif tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            if tag in ("br", "hr"):
                self.open[-1][1].content.append(" ")
            return
        if tag not in INLINE:
            # Blocks end an open paragraph, and list items and cells their predecessor.
            ended = ENDS.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.open[depth][0]
                if name in ended:
                    self._close(depth)
                    break
                if name not in INLINE:
                    break
        block = self.open[-1][1]
        if tag not in INLINE and tag not in HIDDEN and not self.hidden:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
            block = Block(tag, names, block)
            self.blocks.append(block)
        self.open.append((tag, block))
        self.hidden += tag in HIDDEN
        self.in_link += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.hidden:
            block = self.open[-1][1]
            block.content.append(data)
            if self.in_link:
                block.links += len(data.strip())


def parse_page(html: str | None) -> list[Block]:
    """The blocks of a page in order, the root first."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


@functools.lru_cache(100_000)
def _buckets(attributes: str) -> tuple[int, ...]:
    return tuple({zlib.crc32(t.lower().encode()) % BUCKETS for t in _TOKEN.findall(attributes)})


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of features per block."""
    for b in reversed(blocks):
        own = [x.strip() for x in b.content if isinstance(x, str)]
        b.below = sum(c.size for c in b.children)
        b.size = sum(map(len, own)) + b.below
        b.linked = b.links + sum(c.linked for c in b.children)
        b.tags = 1 + sum(c.tags for c in b.children)
    found = np.zeros((len(blocks), N_NUMBERS + len(TAGS) + 2 * BUCKETS), np.float32)
    whole = max(1, blocks[0].size)
    base = N_NUMBERS + len(TAGS)
    for i, (row, b) in enumerate(zip(found, blocks)):
        b.number = i
        siblings = b.parent.children if b.parent else [b]
        around = b.parent.below if b.parent else b.size
        row[:N_NUMBERS] = (b.depth, np.log1p(b.size), b.size / whole, b.linked / max(1, b.size), np.log1p(b.size / b.tags),
                           np.log1p(len(siblings)), b.size / max(1, around),
                           len(b.children), np.log1p(b.tags), b.parent.linked / max(1, b.parent.size) if b.parent else 0)
        if b.tag in TAGS:
            row[N_NUMBERS + TAGS.index(b.tag)] = 1
        row[[base + t for t in _buckets(b.attributes)]] = 1
        if b.parent:
            # What stands above the parent, with the parent's own names and tag.
            row[base + BUCKETS:] = found[b.parent.number, base + BUCKETS:]
            row[[base + BUCKETS + t for t in (*_buckets(b.parent.attributes), *_buckets(b.parent.tag))]] = 1
    return found


def decode(blocks: list[Block], odds: np.ndarray) -> None:
    """Mark the blocks to keep: the likeliest choice with no kept block below a dropped one."""
    odds = odds.tolist()
    below, best = [0.0] * len(blocks), [0.0] * len(blocks)
    for i in range(len(blocks) - 1, -1, -1):
        children = blocks[i].children
        below[i] = odds[i] + sum(below[c.number] for c in children)
        keep = odds[i] + sum(best[c.number] for c in children)
        blocks[i].kept = keep > -below[i]
        best[i] = max(keep, -below[i])
    blocks[0].kept = True
    for b in blocks[1:]:
        b.kept = b.kept and b.parent.kept


def kept_text(blocks: list[Block]) -> str:
    """Text of the kept blocks in page order, one line for each stretch of text."""
    lines: list[str] = []
    stack: list[tuple[Block, int]] = [(blocks[0], 0)]
    while stack:
        block, at = stack.pop()
        piece: list[str] = []
        while at < len(block.content) and isinstance(block.content[at], str):
            piece.append(block.content[at])
            at += 1
        line = _SPACE.sub(" ", "".join(piece)).strip()
        if line:
            lines.append(line)
        if at < len(block.content):
            stack.append((block, at + 1))
            if block.content[at].kept:
                stack.append((block.content[at], 0))
    return "\n".join(lines)


# The names that pages give to their parts, by what the part is.
MAIN_NAMES = ("article", "post", "entry", "content", "story", "main", "article-body", "post-content", "entry-content",
              "story-text", "blog-post", "articleBody", "page-content", "text", "news-item", "")
OTHER_NAMES = {
    "nav": ("nav", "menu", "navbar", "breadcrumbs", "topnav", "navigation", "pagination", "tags", "toc", ""),
    "header": ("header", "masthead", "site-header", "top", "banner", "branding", ""),
    "footer": ("footer", "site-footer", "bottom", "copyright", "legal", "colophon", ""),
    "aside": ("sidebar", "side", "widget", "related", "recommended", "popular", "trending", "more-stories", "author-bio", ""),
    "ad": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot", "banner-ad"),
    "notice": ("cookie", "cookie-notice", "consent", "notice", "alert", "popup", "modal", "gdpr", "warning", "message"),
    "form": ("newsletter", "subscribe", "signup", "search", "login", "contact-form", ""),
    "share": ("share", "social", "social-buttons", "sharing", "follow"),
    "comments": ("comments", "comment-list", "comment", "discussion", "replies", "respond", "reader-comments", "disqus"),
}


def composed_page(rng: random.Random) -> str:
    """A page of random words for training; parts of the main text carry data-main."""
    def words(a: int, b: int) -> str:
        return " ".join("".join(rng.choices("aeioubcdfglmnprst", k=rng.randint(2, 8))) + rng.choice(("", "", "", "", ",", "."))
                        for _ in range(rng.randint(a, b)))

    def named(names: tuple[str, ...]) -> str:
        name = rng.choice(names)
        return f' {rng.choice(("class", "id", "class"))}="{name}"' if name else ""

    def other(kind: str) -> str:
        tag = kind if kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.6 else "div"
        names = OTHER_NAMES[kind] if tag != "div" else tuple(n for n in OTHER_NAMES[kind] if n)
        if kind == "comments":
            tag = rng.choice(("div", "section", "ol"))
            body = "".join(f"<{t}{named(OTHER_NAMES[kind])}><p>{words(4, 60)}</p></{t}>" for t in
                           ["li" if tag == "ol" else rng.choice(("div", "article"))] * rng.randint(1, 5))
            body = rng.choice(("", f"<h3>{words(1, 3)}</h3>")) + body
        elif kind in ("nav", "share", "aside") and rng.random() < 0.7:
            body = "<ul>" + "".join(f"<li><a href='#'>{words(1, 6)}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"
        elif kind == "form":
            body = f"<label>{words(1, 5)}</label><input><p>{words(2, 14)}</p>"
        else:
            body = rng.choice((words(2, 25), f"<p>{words(2, 40)}</p>", f"<h3>{words(1, 4)}</h3><p>{words(5, 30)}</p>"))
        return f"<{tag}{named(names)}>{body}</{tag}>"

    def main_part() -> str:
        tag = rng.choice(("p",) * 9 + ("h2", "h3", "blockquote", "pre", "ul", "ol", "table", "figure"))
        if tag in ("ul", "ol"):
            return f"<{tag} data-main>" + "".join(f"<li data-main>{words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + f"</{tag}>"
        if tag == "table":
            return "<table data-main>" + "".join(f"<tr data-main><td data-main>{words(1, 4)}</td><td data-main>{words(1, 4)}</td></tr>"
                                                  for _ in range(rng.randint(1, 5))) + "</table>"
        return f"<{tag} data-main>{words(1, 12) if tag[0] == 'h' else words(1, rng.choice((1, 4, 30, 110, 300)))}</{tag}>"

    parts = [main_part() for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 14)))]
    for kind in rng.choices(("ad", "share", "aside", "form", "notice", "comments"), k=rng.choice((0, 0, 1, 2, 3))):
        parts.insert(rng.randint(1, len(parts)), other(kind))
    tag = rng.choice(("article", "article", "main", "div", "section"))
    title = f"<h1 data-main>{words(1, 12)}</h1>"
    if rng.random() < 0.2:
        title = f"<header data-main>{title}</header>"
    names = MAIN_NAMES if tag in ("article", "main") else MAIN_NAMES[:-1]
    main = f"<{tag}{named(names)} data-main>{title}{''.join(parts)}</{tag}>"
    beside = [other(k) for k in rng.choices(("aside", "comments", "ad", "nav", "form", "notice"), k=rng.randint(0, 3))]
    cut = rng.randint(0, len(beside))
    main = "".join(beside[:cut]) + main + "".join(beside[cut:])
    for _ in range(rng.choice((0, 0, 1, 2))):
        main = f"<div{named(('wrapper', 'container', 'page', 'layout', 'row', 'site', ''))} data-main>{main}</div>"
    before = "".join(other(k) for k in ("notice", "header", "nav", "ad") if rng.random() < 0.6)
    after = "".join(other(k) for k in ("aside", "comments", "form", "footer") if rng.random() < 0.5)
    return f"<html><body data-main>{before}{main}{after}</body></html>"


class _MarkedParser(PageParser):
    """Also notes which blocks carry data-main."""

    def __init__(self) -> None:
        super().__init__()
        self.main = [True]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        before = len(self.blocks)
        super().handle_starttag(tag, attrs)
        if len(self.blocks) > before:
            self.main.append(any(k == "data-main" for k, _ in attrs))


def parse_tree(text: str) -> list[tuple[int, float, int, int]]:
    """A decision tree from its printed form: (feature or -1, threshold or value, left, right)."""
    lines = [x.strip() for x in text.split("\n") if x.strip().startswith(("If", "Else", "Predict"))]
    nodes: list[tuple[int, float, int, int]] = []

    def read(at: int) -> tuple[int, int]:
        number = len(nodes)
        nodes.append((-1, 0.0, 0, 0))
        if lines[at].startswith("Predict"):
            nodes[number] = (-1, float(lines[at].split(":")[1]), number, number)
            return number, at + 1
        feature, threshold = re.match(r"If \(feature (\d+) <= ([^)]+)\)", lines[at]).groups()
        left, at = read(at + 1)
        right, at = read(at + 1)  # past the line with Else
        nodes[number] = (int(feature), float(threshold), left, right)
        return number, at

    read(0)
    return nodes


_fitted: dict[int, list[tuple[float, np.ndarray]]] = {}


def fit_trees(spark: SparkSession, n_pages: int = TRAINING_PAGES) -> list[tuple[float, np.ndarray]]:
    """Weighted trees, fitted on `n_pages` composed pages once per process."""
    if n_pages not in _fitted:
        rng, features, labels = random.Random(17), [], []
        for _ in range(n_pages):
            parser = _MarkedParser()
            parser.feed(composed_page(rng))
            parser.close()
            features.append(block_features(parser.blocks))
            labels += map(float, parser.main)
        x = np.concatenate(features)
        ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
        rows = pa.table({"x": pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel())), "label": labels})
        data = spark.createDataFrame(rows).select(
            array_to_vector("x").alias("features"), "label").cache()
        model = GBTClassifier(maxIter=16, maxDepth=5, stepSize=0.5, maxBins=16, seed=3).fit(data)
        data.unpersist()
        _fitted[n_pages] = [(w, np.array(parse_tree(t.toDebugString))) for w, t in zip(model.treeWeights, model.trees)]
    return _fitted[n_pages]


def log_odds(trees: list[tuple[float, np.ndarray]], features: np.ndarray) -> np.ndarray:
    """Log odds of each row under the boosted trees."""
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for weight, tree in trees:
        feature, children = tree[:, 0].astype(int), tree[:, 2:].astype(int)
        at = np.zeros(len(features), int)
        while (feature[at] >= 0).any():
            right = features[rows, np.maximum(feature[at], 0)] > tree[at, 1]
            at = children[at, right.astype(int)]
        total += weight * tree[at, 1]
    return 2 * total


def main_texts(pages: DataFrame, html_col: str = "html", result: str = "main_text") -> DataFrame:
    """`pages` with the main text of `html_col` in place of it, in the column `result`.

    Blocks are joined by line feeds, white space inside a block is one space, and character
    references are decoded. A null, empty or textless page has an empty text. Other columns
    pass through; repeated rows are treated alike.
    """
    ship_package(pages.sparkSession)
    trees = pages.sparkSession.sparkContext.broadcast(fit_trees(pages.sparkSession))
    others = [c for c in pages.columns if c != html_col]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                part = batch.slice(first, 100)
                trees_of = [parse_page(h) for h in part.column(html_col).to_pylist()]
                odds = log_odds(trees.value, np.concatenate([block_features(b) for b in trees_of]))
                texts, at = [], 0
                for blocks in trees_of:
                    decode(blocks, odds[at:at + len(blocks)])
                    at += len(blocks)
                    texts.append(kept_text(blocks))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], pa.array(texts, pa.string())],
                                                 names=[*others, result])

    schema = pages.select(*others, F.lit("").alias(result)).schema
    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_texts(pages, result="text").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
