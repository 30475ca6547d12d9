"""The main text of web pages, found with a style tree for each site.

Pages of one host share templates.  Merging their element trees shows how a
branch varies over the site: menus and notices repeat, articles don't.  The
importance of a branch is low if its text is nearly the same on many pages
(entropy of content) or is made of links or styled as something other than an
article (presentation).  Branches of low importance are removed.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .frames import map_batches, read_table, stored

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+[^>]*)(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style)\b\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_TOKEN = re.compile(r"[a-z]+")

#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead "
    "title tr ul".split()
)
EMPTY = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "track", "area", "base", "col", "embed", "param"}
#: Elements whose content isn't text of the page.
UNREAD = {"script", "style", "noscript", "template", "iframe", "svg", "math", "textarea", "object", "canvas", "audio", "video"}
#: Elements, and words in class, id or role, of parts that are never the article.
ASIDE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "title"}
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notification "
    "popup modal newsletter subscribe signup login menu nav navbar navigation breadcrumb breadcrumbs sidebar widget related recommended "
    "share sharing social comment comments disqus respond replies footer pagination pager complementary contentinfo search dialog alert".split()
)
#: The same, but an article may have one of its own.
HEADER_WORDS = {"header", "masthead", "banner"}


class _Element:
    __slots__ = ("name", "path", "aside", "level", "styled")

    def __init__(self, name: str, attributes: str, parent: _Element | None):
        found = {k.lower(): (v or "").strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
        label = " ".join(found.get(k, "") for k in ("class", "id", "role")).strip()
        words = set(_TOKEN.findall(label))
        level = parent.level if parent else 0
        self.name = name
        self.path = f"{parent.path if parent else ''}/{name}" + (f".{found.get('class', '')}" if label else "")
        hidden = "hidden" in found or "display:none" in found.get("style", "").replace(" ", "")
        header = not level and (name == "header" or bool(words & HEADER_WORDS))
        nested = name == "article" and level == 2  # an article within an article is a comment on it
        aside = name in ASIDE_ELEMENTS or bool(words & ASIDE_WORDS) and name not in ("body", "html", "article", "main")
        self.aside = bool(parent and parent.aside) or aside or hidden or header or nested
        self.level = max(level, 2 if name == "article" else 1 if name == "main" or found.get("role") == "main" else 0)
        self.styled = bool(parent and parent.styled and self.level == level) or bool(label) and self.level == level


def page_blocks(source: str) -> Iterator[tuple[str | None, int, float, str]]:
    """Blocks of text of a page in order, without what is styled as something beside the article.

    Yields the branch of the block, its level (2 in an article, 1 in the main
    element, else 0), the share of its text in links, and the text.  The
    branch is None for plain elements of an article, which always stay.
    """
    stack: list[_Element] = []
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0

    def block() -> Iterator[tuple[str | None, int, float, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not (stack and stack[-1].aside):
            own = stack[-1] if stack else _Element("", "", None)
            yield None if own.level and not own.styled else own.path, own.level, min(1.0, linked / len(text)), text
        parts.clear()

    while at < len(source):
        tag = _MARKUP.search(source, at)
        text = source[at : tag.start() if tag else len(source)]
        parts.append(text)
        linked += len(text) if in_link else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name in UNREAD and not tag[1]:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name == "a":
            in_link = 0 if tag[1] else 1
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            yield from block()
            linked = 0
            if tag[1]:
                if any(x.name == name for x in stack):
                    while stack.pop().name != name:
                        pass
            else:
                if stack and (stack[-1].name == "p" or name == stack[-1].name and name in ("li", "dt", "dd", "tr", "td", "th", "option")):
                    stack.pop()
                if name not in EMPTY:
                    stack.append(_Element(name, tag[3], stack[-1] if stack else None))
    yield from block()


def _parsed(pages: DataFrame) -> DataFrame:
    kind = pa.list_(pa.struct([("branch", pa.string()), ("level", pa.int32()), ("linked", pa.float64()), ("text", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [[dict(zip(("branch", "level", "linked", "text"), b)) for b in page_blocks(x or "")] for x in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, kind)], ["page_id", "url", "blocks"])

    schema = "page_id long, url string, blocks array<struct<branch: string, level: int, linked: double, text: string>>"
    return map_batches(pages.select(F.col("page_id").cast("long"), "url", "html"), parse, schema)


def _unimportant_branches(pages: DataFrame, least: float) -> DataFrame:
    """Per host the branches (``removed``) whose importance is below ``least``.

    Pages of a host with equal blocks count as one, so that only text shared
    by different pages makes a template.

    Content: 1 less the mean, over the texts of a branch, of log(pages with
    the text) / log(pages with the branch).  Presentation: the share of text
    outside links.  The importance is their product.
    """
    open_blocks = F.filter("blocks", lambda b: b["branch"].isNotNull())
    texts = F.array_distinct(F.transform(open_blocks, lambda b: F.struct(b["branch"].alias("branch"), F.xxhash64(b["text"]).alias("text"), b["linked"].alias("linked"))))
    different = pages.select("host", F.xxhash64("blocks").alias("content"), texts.alias("texts")).dropDuplicates(["host", "content"])
    different = stored(different, "page-branches")
    of_text = different.select("host", F.explode("texts").alias("b")).groupBy("host", "b.branch", "b.text").agg(F.count("*").alias("n"), F.avg("b.linked").alias("linked"))
    of_branch = different.select("host", F.explode(F.array_distinct("texts.branch")).alias("branch")).groupBy("host", "branch").agg(F.count("*").alias("pages"))
    joined = of_text.join(of_branch, ["host", "branch"])
    alike = F.when(F.col("pages") > 1, F.least(F.lit(1.0), F.log("n") / F.log("pages"))).otherwise(0)
    weight = F.sum("n")
    importance = (1 - F.sum(F.col("n") * alike) / weight) * (1 - F.sum(F.col("n") * F.col("linked")) / weight)
    low = joined.groupBy("host", "branch").agg(importance.alias("importance")).where(F.col("importance") < least)
    return low.groupBy("host").agg(F.collect_list("branch").alias("removed"))


def extract_main_text(pages: DataFrame, *, least_importance: float = 0.3, spread: int = 64) -> DataFrame:
    """The article of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored.  White
    space within a block becomes one space, and blocks are joined by an empty
    line.  Null or empty pages, and pages without an article, have an empty
    text.  Pages without a url count as one site.

    Pages of a host are dealt to ``spread`` keys, so a large site isn't one task.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    # Pages are parsed again for the result, as storing the texts of all blocks would double the disk used.
    parsed = _parsed(pages).withColumn("host", host)
    removed = _unimportant_branches(parsed, least_importance).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    joined = parsed.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(spread)).cast("int")).join(removed, ["host", "part"], "left")
    wanted = F.filter("blocks", lambda b: b["branch"].isNull() | ~F.coalesce(F.array_contains("removed", b["branch"]), F.lit(False)))
    joined = joined.withColumn("wanted", wanted).withColumn("level", F.array_max(F.transform("wanted", lambda b: b["level"])))
    texts = F.transform(F.filter("wanted", lambda b: b["level"] == F.col("level")), lambda b: b["text"])
    text = F.coalesce(F.array_join(texts, "\n\n"), F.lit(""))
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
