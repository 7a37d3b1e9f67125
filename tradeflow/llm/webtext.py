"""Main text of web pages from their mark-up and from what a host's pages repeat.

An article element tells where the main text is; a page without one may have it
anywhere. Class names that speak of
adverts, sidebars or comments drop an element, but not an article in it or one
that is so named itself, unless the page has an article with fewer such names
around it. The text found is then judged per host with a suffix array: the token streams of the host's
pages are laid end to end and their suffixes sorted by their first
``repeat`` tokens. Neighbours that agree on all of them are one long substring
in two places. One that a good share of the host's pages have is boilerplate,
and the blocks that such substrings cover from end to end are removed. All other
blocks stay whole, so a sentence or paragraph that a few pages share is kept,
however many pages a host has. A block of an article must also stand outside the
articles of its host, so headlines and paragraphs that several articles share stay. Only pages with a block that
begins like one on a good share of the host's pages can hold boilerplate, so the
suffixes of the others are not sorted. Each task sorts its own
pages' suffixes and passes on one row per distinct beginning, so a host with
very many pages is never in one place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.shared import stored
from tradeflow.operators.ordered import broadcast_if_small

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_NEVER = frozenset("aside button canvas footer head iframe menu nav noscript object script select style svg template textarea title".split())
_MAIN, _ARTICLE = 1, 2  # kinds of text: in a main element, in an article
#: Words in class, id or role that mark something other than the article.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav\w*|newsletter|notice|popup|"
    r"promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
#: Names that say how a page is laid out around the article.
_LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-][a-z]+")
_SPACE = re.compile(r"\s+")
_JUDGED = ["text", "_blocks", "_article", "_places", "_marked"]
_FEW = 10_000  # pages with boilerplate that are sent to every task instead of shuffling all pages


@dataclass(frozen=True)
class WebTextParams:
    """Substrings of ``repeat`` tokens on ``pages`` distinct pages of a host, and on ``share`` of them, are boilerplate."""

    repeat: int = 10
    pages: int = 2
    share: float = 0.5


class _Place(NamedTuple):
    """Where in a page the parser is."""

    left_out: bool = False
    never: bool = False  # left out together with any article inside
    kind: int = 0
    marks: int = 0  # enclosing elements named as something other than the article, twice each
    level: int = 0  # marks on the article that the text is in


class _Page(HTMLParser):
    """Collects blocks of visible text, those in an article apart from the rest."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, _Place]] = []  # tag, place around it
        self.place = _Place()
        self.main: list[tuple[int, int, str]] = []  # level, kind, text
        self.rest: list[list[str]] = [[]]  # by block
        self.aside: list[list[str]] = [[]]  # by block, left out of the text

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self._break()
            if self.open and self.open[-1][0] == "p":
                self._close(len(self.open) - 1)
        if tag in _VOID:
            return
        at = self.place
        self.open.append((tag, at))
        if tag in ("html", "body") or at.never:
            return
        values = dict(attrs)
        named = " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower() if attrs else ""
        marked = tag == "form" or bool(named) and _ASIDE.search(_LAYOUT.sub("", named)) is not None
        kind = _ARTICLE if tag == "article" else _MAIN if tag == "main" or values.get("role") == "main" else 0
        if tag in _NEVER or tag == "header" and not at.kind or "hidden" in values:
            self.place = at._replace(left_out=True, never=True)
        elif kind > at.kind:
            self.place = _Place(kind=kind, marks=at.marks, level=at.marks + marked)
        elif marked:
            self.place = at._replace(left_out=True, marks=at.marks + 2)

    def handle_startendtag(self, tag, attrs):
        if tag not in _INLINE:
            self._break()

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._break()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def handle_data(self, data):
        if self.place.left_out:
            if self.open[-1][0] not in ("script", "style"):
                self.aside[-1].append(data)
        elif self.place.kind:
            self.main.append((self.place.level, self.place.kind, data))
        else:
            self.rest[-1].append(data)

    def article(self) -> list[list[str]]:
        """Text by block of the articles with the fewest marks, and of main elements with no more; main elements alone if there is no article."""
        written = [(-kind, level) for level, kind, data in self.main if kind and not data.isspace()]
        most = min(written)[1] if written else 0
        blocks: list[list[str]] = [[]]
        for level, kind, data in self.main:
            if not kind:
                blocks.append([])
            elif level <= most:
                blocks[-1].append(data)
        return blocks

    def _close(self, at: int) -> None:
        self.place = self.open[at][1]
        del self.open[at:]

    def _break(self) -> None:
        self.main.append((0, 0, " "))
        for blocks in (self.rest, self.aside):
            if blocks[-1]:
                blocks.append([])


def _spaced(blocks: list[list[str]]) -> list[str]:
    return [b for x in blocks if (b := _SPACE.sub(" ", "".join(x)).strip())]


class PageText(NamedTuple):
    """Text of a page's article, or all its visible text if it has none."""

    text: str
    blocks: list[int]  # number of words of each
    article: bool
    around: list[str]  # blocks outside the article


def page_text(html: str) -> PageText:
    page = _Page()
    page.feed(html)
    page.close()
    article, rest = _spaced(page.article()), _spaced(page.rest)
    blocks = article or rest
    return PageText(" ".join(blocks), [b.count(" ") + 1 for b in blocks], bool(article), rest + _spaced(page.aside))


def _block_starts(text: str, blocks: list[int], repeat: int) -> list[int | None]:
    """Per block, a hash of the first ``repeat`` tokens of the suffix that begins with it, if it has as many."""
    import xxhash

    tokens = text.split(" ")
    starts = np.cumsum([0, *blocks[:-1]]).tolist() if blocks else []
    return [xxhash.xxh64_intdigest(" ".join(tokens[at : at + repeat])) >> 1 if at + repeat <= len(tokens) else None for at in starts]


def _begun(found: list[int | None]) -> list[int]:
    return sorted({h for h in found if h is not None})


def _parse(repeat: int):
    def run(batches):
        for batch in batches:
            found = [page_text(h or "") for h in batch.column("_html").to_pylist()]
            kept = batch.drop_columns(["_html"])
            added = {
                "text": pa.array([p.text for p in found], pa.string()),
                "_blocks": pa.array([p.blocks for p in found], pa.list_(pa.int32())),
                "_article": pa.array([p.article for p in found], pa.bool_()),
                "_starts": pa.array([_begun(_block_starts(p.text, p.blocks, repeat)) for p in found], pa.list_(pa.int64())),
                "_around": pa.array([_begun([h for b in p.around for h in _block_starts(b, [b.count(" ") + 1], repeat)]) for p in found], pa.list_(pa.int64())),
            }
            yield pa.record_batch([*kept.columns, *added.values()], [*kept.schema.names, *added])

    return run


def _beginnings(text: str, repeat: int) -> np.ndarray:
    """A hash of the first ``repeat`` tokens of each suffix that has as many."""
    import xxhash

    tokens = np.array([xxhash.xxh64_intdigest(t) for t in text.split(" ")], dtype=np.uint64)
    size = max(len(tokens) - repeat + 1, 0)
    h = np.zeros(size, dtype=np.uint64)
    for j in range(repeat):
        h = (h ^ tokens[j : j + size]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return h.view(np.int64)


def _suffixes(repeat: int):
    """Per host and beginning, the number of this batch's pages that have it."""

    def run(batches):
        for batch in batches:
            streams = defaultdict(list)
            for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                streams[host].append(text)
            for host, texts in streams.items():
                each = [np.unique(_beginnings(t, repeat)) for t in texts]
                begin, pages = np.unique(np.concatenate(each), return_counts=True)
                yield pa.record_batch([pa.array([host] * len(begin), pa.string()), pa.array(begin), pa.array(pages, pa.int64())], ["_host", "begin", "pages"])

    return run


def _places(repeat: int):
    def run(batches):
        for batch in batches:
            for host, text, stream in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                begin = _beginnings(text, repeat)
                n = len(begin)
                yield pa.record_batch([pa.array([host] * n, pa.string()), pa.array([stream] * n, pa.int64()), pa.array(begin), pa.array(np.arange(n, dtype=np.int32))], ["_host", "_stream", "begin", "at"])

    return run


def _own_blocks(repeat: int):
    def run(batches):
        for batch in batches:
            out = []
            for text, blocks, article, places, marked in zip(*(batch.column(c).to_pylist() for c in _JUDGED), strict=True):
                if places:
                    tokens = np.array(text.split(" "), dtype=object)
                    covered = np.zeros(len(tokens), dtype=bool)
                    for at in places:
                        covered[at : at + repeat] = True
                    ends = np.cumsum(blocks)
                    whole = np.logical_and.reduceat(covered, ends - blocks)
                    if article:
                        whole &= np.array([h in marked for h in _block_starts(text, blocks, repeat)])
                    text = " ".join(tokens[~np.repeat(whole, blocks)])
                out.append(text)
            kept = batch.drop_columns(_JUDGED)
            yield pa.record_batch([*kept.columns, pa.array(out, pa.string())], [*kept.schema.names, "text"])

    return run


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", keep: tuple[str, ...] = ("page_id", "url"), params: WebTextParams = WebTextParams()) -> DataFrame:
    """``pages``' columns ``keep`` with the main ``text`` and its length ``n_chars``.

    NULL or empty pages have an empty text. Pages with the same text count as
    one page of their host, so a repeated page keeps its text; a NULL or
    unreadable url belongs to the host "".
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(*keep, host.alias("_host"), F.col(html).alias("_html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_html").schema)
    parsed = stored(rows.mapInArrow(_parse(params.repeat), f"{fields}, text string, _blocks array<int>, _article boolean, _starts array<long>, _around array<long>"))
    parsed = parsed.withColumn("_stream", F.xxhash64("text"))

    each = parsed.where("text != ''").groupBy("_host", "_stream").agg(F.min("_starts").alias("_starts"), F.bool_and("_article").alias("_article"))
    # a host's number of pages stands in several rows, so that no task has all of a large host's substrings
    part = F.pmod("begin", F.lit(64))
    hosts = each.groupBy("_host").agg(F.count("*").alias("all")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long"))))

    def repeated(counted: DataFrame) -> DataFrame:
        """Beginnings (_host, begin) on so many of their host's pages that they are boilerplate."""
        often = counted.groupBy("_host", "begin").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= params.pages)
        return often.withColumn("part", part).join(hosts, ["_host", "part"]).where(F.col("pages") >= params.share * F.col("all")).select("_host", "begin")

    begun = each.select("_host", "_stream", "_article", F.explode("_starts").alias("begin"))
    around = parsed.select("_host", F.explode("_around").alias("begin")).distinct().withColumn("marked", F.col("begin"))
    framed = begun.join(repeated(begun.withColumn("pages", F.lit(1))), ["_host", "begin"]).join(around, ["_host", "begin"], "left")
    framed = framed.groupBy("_host", "_stream").agg(F.bool_and("_article").alias("_article"), F.collect_set("marked").alias("_marked"))
    framed = broadcast_if_small(stored(framed.where("not _article or size(_marked) > 0").drop("_article")), _FEW)
    streams = parsed.join(framed, ["_host", "_stream"], "left_semi").select("_host", "text", "_stream").distinct()
    counted = streams.select("_host", "text").mapInArrow(_suffixes(params.repeat), "_host string, begin long, pages long")
    places = streams.select("_host", "text", "_stream").mapInArrow(_places(params.repeat), "_host string, _stream long, begin long, at int")
    covered = places.join(repeated(counted), ["_host", "begin"]).groupBy("_host", "_stream").agg(F.collect_list("at").alias("_places"))
    covered = covered.join(framed, ["_host", "_stream"])

    judged = parsed.join(broadcast_if_small(stored(covered), _FEW), ["_host", "_stream"], "left")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema)
    judged = judged.select(*keep, *_JUDGED).mapInArrow(_own_blocks(params.repeat), f"{fields}, text string")
    return judged.withColumn("n_chars", F.char_length("text").cast("long"))
