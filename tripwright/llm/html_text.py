"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of styles. A node is a place in
the markup: its tags and classes from the root. It holds how the pages lay out
this place (the sequence of elements in it) and what they write there.

The importance of a node's text is the entropy of that text over the pages.
Navigation and notices read alike on page after page, articles do not. It is
combined up the tree: a branch is as important as the text below it, weighted
by its length, and as its layouts are varied. A scrap of text counts little in
a branch that is otherwise alike on all pages, such as the date in a footer.
Text of low importance against the best of the host is taken out of each page.

Markup also says what a branch is for. Elements like ``nav`` never hold main
text. Forms, and classes that speak of furniture, only lower the importance,
unless they wrap most of the page and its article. What a page declares as its
article counts for more, but a notice in it that the host repeats still goes,
and a main text outside of it stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import prepare_workers, free_name, staged

CONTENT_WEIGHT = 0.9
LOW_IMPORTANCE = 0.3
LEAST_PAGES = 5
# How much more important text is for lying in an article, and for each form
# or furniture class around it.
ARTICLE_FACTOR = 2.0
FURNITURE_FACTOR = 0.1
# Elements nested deeper than this count as lying at this depth of the tree.
DEEPEST = 64

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>",
    re.S,
)
_MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose text is not markup, and elements that cannot hold anything.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stay inside a line of text. All others start and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr td th".split()
)
# Elements that never hold main text.
FURNITURE = set(
    "aside button dialog footer head iframe input menu nav noscript object script select style svg template "
    "textarea title xmp".split()
)
# Words in class, id or role that speak of page furniture, and words before
# them that say what a page has or lacks ("has-sidebar").
FURNITURE_MARKS = set(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "replies reply search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
STATES = {"has", "hide", "no", "show", "with", "without"}
ARTICLE = {"article", "main"}
ROOT = 0
MOST_MARKS = 9
# What a new element ends, where that is more than an open paragraph.
ENDED_BY = {tag: {"p", tag} for tag in ("li", "option", "tr")} | dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"})


class Block(NamedTuple):
    """A block of text, the node that it lies in, and what the markup says of it."""

    node: int
    text: str
    marks: int  # forms and furniture classes around it
    article: bool


class Element(NamedTuple):
    """An open element."""

    tag: str
    path: tuple[int, ...]  # nodes from the root to this element
    block: int  # position of the innermost open element that is not inline
    hidden: bool
    marked: bool
    article: bool
    start: int  # blocks before it
    articles: int  # outermost articles before it


def number(value: str) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh64_intdigest(value.encode("utf-8", "surrogatepass")) - 2**63


def speaks_of_furniture(marks: str) -> bool:
    """Whether a class, id or role names page furniture, not what the page has or lacks."""
    words = (re.split(r"[^a-z]+", name) for name in marks.split())
    return any(own[0] not in STATES and not FURNITURE_MARKS.isdisjoint(own) for own in words)


def page_tree(page: str) -> tuple[list[Block], dict[int, tuple[int, ...]], dict[int, int]]:
    """The visible blocks of a page, and for each node its path and its layout.

    Takes time in proportion to the page, however badly its tags are closed.
    """
    found: list[tuple[int, str, bool]] = []
    paths: dict[int, tuple[int, ...]] = {ROOT: (ROOT,)}
    layouts: dict[int, int] = {ROOT: 0}
    stack = [Element("", (ROOT,), 0, False, False, False, 0, 0)]
    open_tags: Counter[str] = Counter()
    marked: list[tuple[int, int, bool]] = []  # first block, end, whether an article lies in it
    hidden = articles = outermost = 0
    parts: list[str] = []
    at, end = 0, len(page)

    def finish() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append((stack[stack[-1].block].path[-1], text, articles > 0))

    def pop() -> str:
        nonlocal hidden, articles
        element = stack.pop()
        open_tags[element.tag] -= 1
        hidden -= element.hidden
        articles -= element.article
        if element.marked and element.start < len(found):
            marked.append((element.start, len(found), outermost > element.articles))
        return element.tag

    while at < end:
        token = _TOKEN.search(page, at)
        if not hidden:
            piece = page[at : token.start() if token else end]
            if piece:
                parts.append(html.unescape(piece) if "&" in piece else piece)
        if not token:
            break
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            parts.append(" ")
            continue
        if token["close"]:
            if open_tags[tag]:
                if tag not in INLINE:
                    finish()
                while pop() != tag:
                    pass
            continue
        if tag not in INLINE:
            finish()
            # A new block ends an open paragraph, and an item the one before it.
            closes = ENDED_BY.get(tag, {"p"})
            while stack[stack[-1].block].tag in closes:
                for _ in range(len(stack) - stack[-1].block):
                    pop()
        elif tag in ("td", "th"):
            parts.append(" ")
        if tag in VOID or token["rest"].endswith("/") and tag not in RAW:
            continue
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        marks = " ".join(a or b or c for a, b, c in _MARKS.findall(token["rest"])).lower() if token["rest"] else ""
        furniture = tag == "form" or bool(marks) and tag not in ("html", "body") and speaks_of_furniture(marks)
        article = tag in ARTICLE and not furniture
        outside = tag in FURNITURE or tag == "header" and not articles
        above = stack[-1]
        path, block = above.path, above.block
        if tag not in INLINE:
            block = len(stack)
            if not hidden and not outside:
                label = ".".join([tag, *sorted(set(re.split(r"[^a-z]+", marks)) - {""})])
                parent = path[-1] if len(path) < DEEPEST else path[-2]
                node = number(f"{parent} {label}")
                layouts[parent] = (layouts[parent] * 1_000_003 + node) % 2**63
                path = paths.setdefault(node, (*path[: DEEPEST - 1], node))
                layouts.setdefault(node, 0)
        stack.append(Element(tag, path, block, outside, furniture, article, len(found), outermost))
        open_tags[tag] += 1
        hidden += outside
        outermost += article and not articles
        articles += article
    finish()
    while len(stack) > 1:
        pop()

    # What wraps an article and most of the page is no furniture.
    lengths = [0, *accumulate(len(text) for _, text, _ in found)]
    changes = [0] * (len(found) + 1)
    for first, last, holds_article in marked:
        if not (holds_article and 2 * (lengths[last] - lengths[first]) > lengths[-1]):
            changes[first] += 1
            changes[last] -= 1
    blocks = [Block(node, text, min(n, MOST_MARKS), own) for (node, text, own), n in zip(found, accumulate(changes))]
    return blocks, paths, layouts


PARSED = """
    blocks binary,
    texts array<struct<node: bigint, marks: bigint, article: boolean, content: bigint, chars: bigint>>,
    nodes array<struct<node: bigint, path: array<bigint>, layout: bigint>>
"""


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed blocks of each page, what it writes in each node, and how it lays it out."""
    pack = zstandard.ZstdCompressor(level=3).compress
    text = pa.struct([("node", pa.int64()), ("marks", pa.int64()), ("article", pa.bool_()), ("content", pa.int64()), ("chars", pa.int64())])
    layout = pa.struct([("node", pa.int64()), ("path", pa.list_(pa.int64())), ("layout", pa.int64())])
    for batch in batches:
        if not batch.num_rows:
            continue
        packed, texts, nodes = [], [], []
        for page in batch.column(batch.num_columns - 1).to_pylist():
            blocks, paths, layouts = page_tree(page or "")
            filled: dict[tuple[int, int, bool], list[str]] = {}
            for block in blocks:
                filled.setdefault((block.node, block.marks, block.article), []).append(block.text)
            texts.append(
                [
                    {"node": node, "marks": marks, "article": article, "content": number("\n".join(own)), "chars": sum(map(len, own))}
                    for (node, marks, article), own in filled.items()
                ]
            )
            used = {above for node, _, _ in filled for above in paths[node]}
            nodes.append([{"node": node, "path": paths[node], "layout": layouts[node]} for node in used])
            rows = "\n".join(f"{block_key(block.node, block.marks, block.article)} {block.text}" for block in blocks)
            packed.append(pack(rows.encode("utf-8", "surrogatepass")))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(packed, pa.binary()), pa.array(texts, pa.list_(text)), pa.array(nodes, pa.list_(layout))],
            names=[*batch.schema.names[:-1], "blocks", "texts", "nodes"],
        )


def block_key(node: int, marks: int, article: bool) -> str:
    """What blocks are judged by, as one word."""
    return f"{node}:{marks}:{str(article).lower()}"


def _entropy(n: Column, weight: Column, logs: Column) -> Column:
    """Between 0 (all ``n`` pages alike) and 1 (no two alike), from weights and weighted log counts."""
    return F.when(n < LEAST_PAGES, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - logs / (weight * F.log(n))))


def text_importance(pages: DataFrame) -> DataFrame:
    """Importance of the text in each node (``host``, ``node``, ``marks``, ``article``)."""
    place = ["host", "node"]
    layouts = (
        pages.select("host", F.explode("nodes").alias("x"))
        .groupBy("host", "x.node", "x.layout")
        .agg(F.count("*").alias("c"), F.first("x.path").alias("path"))
        .groupBy(*place)
        .agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.log("c")).alias("logs"), F.first("path").alias("path"))
        .select(*place, "n", "path", _entropy(F.col("n"), F.col("n"), F.col("logs")).alias("varied"))
    )
    keys = [*place, "marks", "article"]
    texts = (
        pages.select("host", F.explode("texts").alias("x"))
        .groupBy("host", "x.node", "x.marks", "x.article", "x.content")
        .agg(F.count("*").alias("c"), F.sum("x.chars").alias("chars"))
        .groupBy(*keys)
        .agg(F.sum("c").alias("n"), F.sum("chars").alias("chars"), F.sum(F.col("c") * F.log("c")).alias("logs"))
        .select(*keys, "chars", _entropy(F.col("n"), F.col("n"), F.col("logs")).alias("own"))
    )
    # From here on there is one row for each kind of place, not for each page.
    texts = staged(texts.join(layouts.select(*place, "path"), place), "page-texts")
    inside = texts.select(*keys, "chars", "own", F.explode("path").alias("branch"))
    branches = (
        inside.groupBy("host", "branch")
        .agg(F.sum("chars").alias("total"), F.sum(F.col("chars") * F.col("own")).alias("important"))
        .join(layouts.select("host", F.col("node").alias("branch"), "varied"), ["host", "branch"])
        .withColumn("mean", CONTENT_WEIGHT * F.col("important") / F.col("total") + (1 - CONTENT_WEIGHT) * F.col("varied"))
    )
    share = F.col("chars") / F.col("total")
    # The text's own entropy counts by its share of a branch, the branch for the rest.
    combined = F.least("own", F.min(share * F.col("own") + (1 - share) * F.col("mean")))
    hints = F.when(F.col("article"), ARTICLE_FACTOR).otherwise(1.0) * F.pow(F.lit(FURNITURE_FACTOR), "marks")
    return (
        inside.join(branches, ["host", "branch"])
        .groupBy(*keys, "own")
        .agg(combined.alias("combined"))
        .select(*keys, hints.alias("hints"), (hints * F.col("combined")).alias("importance"))
    )


def low_importance(pages: DataFrame) -> DataFrame:
    """For each host its ``best`` importance, and as ``removed`` the keys of blocks to take out.

    Blocks whose hints alone put them below the limit are not listed, so the
    list holds only nodes that many pages share.
    """
    importance = staged(text_importance(pages), "page-importance")
    best = importance.groupBy("host").agg(F.max("importance").alias("best"))
    limit = LOW_IMPORTANCE * F.col("best")
    key = F.concat_ws(":", "node", "marks", F.col("article").cast("string"))
    listed = F.when((F.col("importance") < limit) & (F.col("hints") >= limit), key)
    return importance.join(best, "host").groupBy("host").agg(F.first("best").alias("best"), F.collect_list(listed).alias("removed"))


def main_text(rows: str, best: float | None, removed: list[str] | None) -> str:
    """The text of a page from its keyed blocks."""
    gone = set(removed or ())
    limit = LOW_IMPORTANCE * (best or 0.0)
    kept = []
    for key, _, text in (row.partition(" ") for row in rows.split("\n")):
        if text and key not in gone:
            _, marks, article = key.split(":")
            if (ARTICLE_FACTOR if article == "true" else 1.0) * FURNITURE_FACTOR ** int(marks) >= limit:
                kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` without their markup, with the main text of each in ``text_column``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line in page order. A null page
    and one without main text give an empty text. Pages without a URL count as
    one host. Repeated rows are returned as often as they occur.
    """
    prepare_workers(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    kept = [c for c in pages.columns if c != html_column]
    plain = pages.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(kept)), host.alias("host"), F.col(html_column).alias("html"))
    schema = StructType([*plain.drop("html").schema.fields, *StructType.fromDDL(PARSED).fields])
    parsed = staged(plain.mapInArrow(_parse, schema), "pages")
    # A written table has a known size: a small one is sent to all tasks, and
    # beyond that the pages of a host that has very many are dealt to several.
    removed = staged(low_importance(parsed), "page-branches")
    joined = parsed.drop("texts", "nodes").join(removed, "host", "left").drop("host")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts = []
            for blocks, best, removed in zip(*(c.to_pylist() for c in batch.columns[-3:])):
                texts.append(main_text(unpack(blocks).decode("utf-8", "surrogatepass"), best, removed))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], pa.array(texts, pa.string())], names=[*batch.schema.names[:-3], "text"]
            )

    output = joined.drop("blocks", "best", "removed").schema.add("text", "string")
    name = free_name(pages.drop(html_column), text_column)
    return joined.mapInArrow(rebuild, output).select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), F.col("text").alias(name)
    )
