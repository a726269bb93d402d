"""Main text of web pages, from the container their host's pages agree on."""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwatch.llm.common import written
from boxwatch.session import ship_package

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = set("p li dt dd tr td th option".split())
# Text blocks belong to the container around them.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote ul ol dl figure figcaption".split())
ASIDE_TAGS = set("head nav header footer aside button select dialog menu".split())
ASIDE_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo related "
                  "share sharing sidebar social sponsor sponsored subscribe widget".split())
# "with-sidebar" or "no-comments" tell of a layout, not of what the container holds; "entry-header" holds a headline.
LAYOUT = re.compile(r"(^|[-_])(with|without|no|has|hide|show)[-_]|(article|entry|post|story)[-_]header")
NEARLY_ALL = 0.9


def blocks(page: str) -> list[tuple[str, str, int]]:
    """The page's text blocks outside menus, adverts and the like: container path, text, characters in links.

    A path names tags and classes from the root down, with digits generalised,
    and ends at an ``article`` or ``main``. Forms and containers named like an
    advert or menu may wrap the whole page, so they stay if they hold the only
    ``article`` or ``main`` or, without one, most of the text outside links.
    """
    out, text, linked = [], [], 0
    stack = [("", "", False, ())]  # tag, path, left out, wrappers that may be left out
    wrappers, mains = 0, []
    links = 0

    def flush():
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((stack[-1][1], joined, linked, stack[-1][3]))
        text.clear()
        linked = 0

    def add(part):
        nonlocal linked
        if part and not stack[-1][2]:
            text.append(part)
            linked += len(part) if links else 0

    at = 0
    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if found[2] else 1
            names = not found[2] and _names(found[4])
            if not (names and names & ASIDE_NAMES) and not (found[2] and stack[-1][0] == tag):
                continue
        if tag in VOID:
            if tag in ("br", "hr"):
                add(" ")
            continue
        flush()
        if found[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in CLOSES_ITSELF and stack[-1][0] == tag or stack[-1][0] == "p":
            stack.pop()
        _, path, aside, within = stack[-1]
        names = _names(found[4])
        # An article's own header holds its headline.
        aside = aside or tag in ASIDE_TAGS and not (tag == "header" and any(s[0] == "article" for s in stack))
        if tag in ("article", "main") and not aside:
            mains.append(within)
        elif tag == "form" or _is_aside(names) and tag not in ("html", "body", "article", "main", "header"):
            wrappers += 1
            within = (*within, wrappers)
        if tag not in BLOCKS and not re.search(r"/(article|main)\b", path):
            classes = ".".join(sorted(re.sub(r"\d+", "0", n) for n in names))
            path = f"{path}/{tag}" + (f".{classes}" if classes and tag not in ("html", "body") else "")
        stack.append((tag, path, aside, within))
    add(page[at:])
    flush()
    stay = set()
    if mains and () not in mains:
        stay = {wrapper for within in mains if len(within) == min(map(len, mains)) for wrapper in within}
    elif not mains:
        held = defaultdict(int)
        for _, part, in_links, within in out:
            for wrapper in (0, *within):
                held[wrapper] += max(0, len(part) - in_links)
        stay = {wrapper for wrapper, size in held.items() if size > held[0] / 2}
    return [(path, part, in_links) for path, part, in_links, within in out if stay.issuperset(within)]


def _names(attributes: str) -> set[str]:
    """Whole class names, ids and roles, without a number at their end."""
    if "=" not in attributes:
        return set()
    return {re.sub(r"[-_]*\d+$", "", n) for _, *values in NAMES.findall(attributes) for v in values
            for n in v.lower().split()} - {""}


def _is_aside(names: set[str]) -> bool:
    """Whether a container's names, or the parts of one, are those of adverts, menus, notices and the like."""
    return any(n in ASIDE_NAMES or not LAYOUT.search(n) and not ASIDE_NAMES.isdisjoint(re.split("[-_]+", n))
               for n in names)


def best_container(found: list[tuple[str, str, int]]) -> str | None:
    """The lowest path that holds nearly all text outside links; of ``article`` and ``main`` if they have most of it."""
    sizes = [(path, max(0, len(text) - 2 * linked)) for path, text, linked in found]
    if not any(size for _, size in sizes):
        sizes = [(path, len(text)) for path, text, _ in found]
    marked = [(path, size) for path, size in sizes if re.search(r"/(article|main)\b", path)]
    if 2 * sum(size for _, size in marked) > sum(size for _, size in sizes):
        sizes = marked
    held = defaultdict(int)
    for path, size in sizes:
        parts = path.split("/")
        for depth in range(1, len(parts) + 1):
            held["/".join(parts[:depth])] += size
    return max((p for p in held if held[p] >= NEARLY_ALL * held[""]), key=lambda p: (p.count("/"), p), default=None)


def _inside(found: list[tuple[str, str, int]], path: str | None) -> list[tuple[str, str, int]]:
    return [b for b in found if path is not None and (b[0] + "/").startswith(path + "/")]


def main_text(page: str, path: str | None) -> str:
    """Text of the containers at ``path`` and within, if that is nearly all of the page's own best one; else of that."""
    found = blocks(page)
    own = _inside(found, best_container(found))
    shared = _inside(own, path)
    if sum(len(text) for _, text, _ in shared) >= NEARLY_ALL * sum(len(text) for _, text, _ in own):
        own = _inside(found, path) or own
    return " ".join(text for _, text, _ in own)


def extract(df: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``df`` with ``text`` in place of ``page``: every page's main text, empty if it has none.

    Each page votes for its best container; the path with the most votes on a host
    is used for the pages of that host whose main text it holds. Pages without a
    host vote together.
    """
    ship_package(df.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    source = df.drop("text").withColumn("_host", host)

    def vote(batches):
        for batch in batches:
            paths = [best_container(blocks(p.as_py() or "")) for p in batch.column("page")]
            yield pa.RecordBatch.from_arrays([batch.column("_host"), pa.array(paths, pa.string())], ["_host", "_path"])

    votes = source.select("_host", F.col(page).alias("page")).mapInArrow(vote, "_host string, _path string")
    winners = written(votes.where("_path is not null").groupBy("_host", "_path").count()
                      .groupBy("_host").agg(F.max_by("_path", F.struct("count", "_path")).alias("_path")), "host-paths")
    joined = source.join(winners, "_host", "left").drop("_host")
    schema = joined.drop(page, "_path").schema.add("text", "string")

    def take(batches):
        for batch in batches:
            texts = [main_text(p.as_py() or "", path.as_py()) for p, path in zip(batch.column(page), batch.column("_path"))]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([page, "_path"]).columns, pa.array(texts, pa.string())],
                                             schema.names)

    return joined.mapInArrow(take, schema)
