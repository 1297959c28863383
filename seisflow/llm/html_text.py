"""Main text of web pages, with the pages of a host agreeing on where it is.

Pages of one host share a template. Each page scores its containers by the
running text in them and votes for their generalised paths (tags and classes
from the root, without digits). The votes are added up per host in Spark, and
every page is then read again at the path that won on its host. A page without
that path falls back to its own best container, so odd pages lose nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import stored

#: Winning paths are sent to all executors up to this size, else joined by host.
BROADCAST_BYTES = 32 << 20

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>|<[a-zA-Z][^>]*>",
    re.S | re.I,
)
_CLASS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form table tbody tr td th"
    " ul ol dl figure blockquote details fieldset dialog menu center".split()
)
#: Tags that stay inside a line of text; every other tag ends a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Containers that are part of an article and never the whole of it.
_PARTS = frozenset("ul ol dl blockquote figure details".split())
_UNWANTED_TAGS = frozenset("nav header footer aside form dialog menu button head".split())
_UNWANTED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|side-?bar"
    r"|header|masthead|footer|comments?|respond|disqus\w*|cookies?|consent|notice|gdpr|popup|modal"
    r"|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommend\w*|widget)"
    r"(?:$|[\s_-])",
    re.I,
)
#: Unwanted names that are also subjects of an article's sections, like ``related-work``.
_SUBJECTS = re.compile(r"consent|menu|search|shar(?:e|ing)|social|related|recommend", re.I)
#: Containers nested more deeply count as part of the one around them.
_DEEPEST = 64
#: What looks like a tag behind the last ``>`` of a page is text.
_UNCLOSED = re.compile(r"<(?!!--)")


@dataclass
class Block:
    """A block of running text and the paths of the containers around it."""

    text: str
    paths: tuple[str, ...]
    linked: int


def _named(attributes: str) -> tuple[str, str]:
    """Generalised first class of a tag, and all its names."""
    found = {k.lower(): v.strip("\"' \t\n") for k, v in _CLASS.findall(attributes)}
    first = (found.get("class") or " ").split(" ")[0]
    return re.sub(r"\d+", "", first), " ".join(found.values())


def text_blocks(page: str) -> list[Block]:
    """Blocks of a page outside menus, notices, adverts and other unwanted parts.

    A page wrapper can have a name like ``has-sidebar``. So a name does not
    reject the container that holds the page's first article or main element
    or, on pages without one, most of the running text. Nor does it reject a
    part of an article that is named by its subject and is not mostly links.
    """
    last = page.rfind(">") + 1
    page = page[:last] + _UNCLOSED.sub("&lt;", page[last:])
    blocks: list[tuple[Block, tuple[int, ...]]] = []
    # Tag, path, whether a tag makes it unwanted, and the containers around with unwanted names.
    open_tags: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
    suspects, wrappers = 0, None
    subjects: set[int] = set()
    known: dict[str, str] = {}
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text and not open_tags[-1][2]:
                blocks.append((Block(text, tuple(t[1] for t in open_tags[: _DEEPEST + 1]), linked), open_tags[-1][3]))
            parts.clear()
        linked = 0

    for found in _TAG.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
            linked += in_link and found.start() - at
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in _INLINE:
            if tag == "a":
                in_link = not found[2]
            continue
        if tag == "br":
            parts.append(" ")
            continue
        end_block()
        if tag not in _CONTAINERS and tag not in _UNWANTED_TAGS:
            continue
        if found[2]:
            while opened[tag]:
                closed = open_tags.pop()[0]
                opened[closed] -= 1
                if closed == tag:
                    break
        elif not found[4].endswith("/"):
            name, names = _named(found[4]) if found[4] else ("", "")
            _, path, unwanted, named = open_tags[-1]
            unwanted = unwanted or tag in _UNWANTED_TAGS
            deep = len(open_tags) > _DEEPEST
            found_names = _UNWANTED_NAMES.findall(names) if tag != "body" and not deep else []
            if found_names:
                suspects += 1
                named = (*named, suspects)
                if opened["article"] and all(map(_SUBJECTS.search, found_names)):
                    subjects.add(suspects)
            if wrappers is None and tag in ("article", "main") and not unwanted:
                wrappers = set(named)
            if not deep:
                path = f"{path}>{tag}.{name}" if name else f"{path}>{tag}"
                path = known.setdefault(path, path)
            open_tags.append((tag, path, unwanted, named))
            opened[tag] += 1
    parts.append(page[at:])
    end_block()
    held: dict[int, int] = defaultdict(int)
    links: dict[int, int] = defaultdict(int)
    for b, named in blocks:
        for k in (0, *named):
            held[k] += max(len(b.text) - b.linked, 0)
            links[k] += b.linked
    if wrappers is None:
        wrappers = {k for k, size in held.items() if 2 * size > held[0]}
    wrappers |= {k for k in subjects if held[k] > links[k]}
    return [b for b, named in blocks if wrappers.issuperset(named)]


def container_votes(blocks: list[Block]) -> dict[str, float]:
    """Share of a page's running text by container path.

    Text counts in full for the container it stands in and half as much for
    each one further out, so the innermost container that holds the article
    together wins over the page around it.
    """
    votes: dict[str, float] = defaultdict(float)
    total = sum(len(b.text) for b in blocks) or 1
    for b in blocks:
        weight = max(len(b.text) - b.linked, 0) / total
        for path in reversed(b.paths):
            votes[path] += weight
            weight /= 2
    return votes


def whole_article(paths: tuple[str, ...], path: str) -> str:
    """The path of the article that ``path``, one of the nested ``paths``, is in.

    Most of an article's text can stand in its sections, lists or table cells,
    which then win the votes. The outermost article element around them holds
    the rest; without one, lists and quotes give way to what is around them.
    """
    tags = [""] + [own[len(outer) + 1 :].partition(".")[0] for outer, own in zip(paths, paths[1:])]
    at = paths.index(path)
    if "article" in tags[: at + 1]:
        return paths[tags.index("article")]
    inner = at
    while tags[inner] in _PARTS:
        inner -= 1
    return path if tags[inner] in ("", "html", "body") else paths[inner]


def text_at(blocks: list[Block], path: str | None) -> str:
    """Text of the article that ``path`` is in, or that the page's own best
    container is in where the path holds no text."""
    within = next((b.paths for b in blocks if path in b.paths), None)
    if within is None and blocks:
        votes = container_votes(blocks)
        path = min(votes, key=lambda p: (-votes[p], p))
        within = next(b.paths for b in blocks if path in b.paths)
    if within is None:
        return ""
    path = whole_article(within, path)
    return "\n".join(b.text for b in blocks if path in b.paths)


def host_paths(pages: DataFrame) -> DataFrame:
    """The path that wins the votes of each host: ``host, path``."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for host, page in zip(batch["host"], batch["html"]):
                for path, share in container_votes(text_blocks(page)).items():
                    votes[host, path] += share
            yield pd.DataFrame(
                [(h, p, v) for (h, p), v in votes.items()], columns=["host", "path", "votes"]
            )

    return (
        pages.where("host is not null and html != ''")
        .select("host", "html")
        .mapInPandas(vote, "host string, path string, votes double")
        .groupBy("host", "path")
        .agg(F.round(F.sum("votes"), 6).alias("votes"))
        .groupBy("host")
        .agg(F.min(F.struct(-F.col("votes"), "path"))["path"].alias("path"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Null html gives empty
    text; a page whose url names no host uses its own best container. Blocks
    are joined by a line feed, white space within a block is one space.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.when(host != "", host).alias("host"),
    )
    paths = stored(host_paths(rows), "host-paths")
    size = paths.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        paths = F.broadcast(paths)

    @F.pandas_udf("string")
    def text(page: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([text_at(text_blocks(h), p) for h, p in zip(page, path)], dtype=object)

    return rows.join(paths, "host", "left").select("page_id", "url", text("html", "path").alias("text"))
