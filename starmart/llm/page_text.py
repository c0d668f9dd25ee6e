"""Main text of web pages, by wrappers inferred for each host.

Pages of a host come from few templates. A page is read as a stream of texts,
each known by the block elements it stands in. Streams of one host are aligned one
after the other, and mismatches are resolved into a union-free expression, the
host's wrapper: adjacent equal runs become a repeated group, what only some
pages have becomes optional, and texts that differ become slots, while a text that
stays the same belongs to the template. Each page is then aligned with its wrapper.
Its main text is what stands in the slots; menus, notices, adverts, comments and
other surroundings are left out by their elements and labels, unless such an element holds
the article itself. Text of the template that stands between slots of one article, such as a
subheading that all pages have, belongs to the article. An article or main
element is a hint only: it may also surround a teaser, and the text may stand beside it.

A host may have very many pages: streams are merged within each task first, and then
in groups of a bounded number, over and over, until each host has one wrapper.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import with_row
from starmart.session import work_dir

# Elements whose content is never text of the page.
_SKIPPED = frozenset("script style title template noscript svg iframe object textarea".split())
_MARKUP = re.compile(r"<(?:(?P<comment>!--)|(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)|[!?/])", re.I)
# What ends a tag or begins a quoted value in it.
_IN_TAG = re.compile(r"""=\s*(?P<quote>["'])|>""")
# A quote that closes behind the end of its tag and other tags belongs to one of those.
_NEVER_CLOSED = re.compile(r"[^<>]*>[^<]*<(?:/[a-z]|[a-z][a-z0-9]*[\s/>])", re.I)
_LABELS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"<>]*|'[^'<>]*|[^\s>]+)""", re.I)

# Elements that only mark up words; a text runs on through them.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta link nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element on the left ends when one on the right begins inside it.
_ENDED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "option": frozenset(["option"]),
    "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}

_MAIN = frozenset(["article", "main"])
_SURROUNDING = frozenset("aside button dialog footer header menu nav select".split())
# Labels of surroundings, and words that may stand beside one in a name such as "sidebar-left". Other names
# that hold a label, such as "has-sidebar" or "share-prices", say something else.
_SURROUNDING_LABELS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disqus footer form header menu nav navbar navigation newsletter notice popup promo related share sidebar "
    "social sponsored subscribe toolbar widget".split())
_BESIDE_LABELS = frozenset(
    "area bar block body bottom box button buttons column container content global group icons inner item items left "
    "links list main module outer page panel primary right row secondary section site slot thread top unit wrap wrapper "
    "zone".split())

# Longer repeated groups are recognised if one of their places stands in them once.
SHORT_GROUP = 16
# Fewer pages can't tell a template's text from one that happens to repeat.
LEAST_PAGES = 3
# About so many wrappers of a host are merged in one task.
MERGED_WRAPPERS = 64


@dataclass(frozen=True)
class Part:
    """One step of a wrapper: where a text stands, or a repeated group of such places.

    ``constant`` is the hash of the text if it is the same on all pages, null for a slot.
    A group has it for its first text, and ``last`` for its last one; those between are slots.
    ``seen`` has the hashes of different pages with this part, as many as are needed to trust it.
    """

    place: str
    optional: bool = False
    constant: int | None = None
    seen: tuple[int, ...] = ()
    last: int | None = None

    @property
    def settled(self) -> bool:
        return len(self.seen) >= LEAST_PAGES


def _text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def _seen(parts: Iterable[Part]) -> tuple[int, ...]:
    return tuple(sorted({page for x in parts for page in x.seen})[:LEAST_PAGES])


def _merged_part(x: Part, y: Part) -> Part:
    return Part(x.place, x.optional or y.optional, x.constant if x.constant == y.constant else None, _seen([x, y]),
                x.last if x.last == y.last else None)


def _group(place: str, run: list[Part]) -> Part:
    end = run[-1]
    return Part(place, any(x.optional for x in run), run[0].constant, _seen(run),
                end.last if end.place.endswith(")+") else end.constant)


class Block(NamedTuple):
    """A text of a page and its place: the open block elements from the outside in.

    An element of the place has ``!`` in front if it only surrounds the article. ``section`` numbers
    the article or main element around the text or, without one, the outermost element.
    """

    place: str
    text: str
    section: int


class _Element(NamedTuple):
    name: str
    surrounds: bool
    # A number if the element surrounds the article by its label, unless it turns out to hold it.
    doubt: int
    section: int


def _tag_end(html: str, at: int) -> int:
    """Where the tag ends in whose attributes ``at`` is."""
    while found := _IN_TAG.search(html, at):
        if not found["quote"]:
            return found.end()
        close = html.find(found["quote"], found.end())
        if close < 0 or _NEVER_CLOSED.match(html, found.end(), close):
            close = html.find(">", found.end())
            return close + 1 if close >= 0 else len(html)
        at = close + 1
    return len(html)


def page_texts(html: str) -> list[Block]:
    """Every block of a page that has any text, in page order."""
    around: list[_Element] = []
    found: list[tuple[tuple[_Element, ...], str]] = []
    pieces: list[str] = []
    at, numbers = 0, count(1)

    def flush() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append((tuple(around), text))

    while markup := _MARKUP.search(html, at):
        pieces.append(html[at:markup.start()])
        name = (markup["name"] or "").lower()
        if markup["comment"]:
            at = html.find("-->", markup.end() - 2) + 3
            at = at if at > 2 else len(html)
            continue
        at = _tag_end(html, markup.end()) if name else html.find(">", markup.end()) + 1 or len(html)
        if name in _SKIPPED and not markup["end"]:
            close = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif name == "br":
            pieces.append(" ")
        elif name and name not in _INLINE:
            flush()
            if markup["end"]:
                depth = next((i for i in reversed(range(len(around))) if around[i].name == name), None)
                if depth is not None:
                    del around[depth:]
            else:
                while around and name in _ENDED_BY.get(around[-1].name, ()):
                    around.pop()
                if name not in _EMPTY:
                    around.append(_opened(name, html[markup.end():at], around, numbers))
    pieces.append(html[at:])
    flush()
    held = _holding_article(found)
    return [Block("/".join("!" * (x.surrounds or x.doubt > 0 and x.doubt not in held) + x.name for x in place), text,
                  place[-1].section if place else 0) for place, text in found]


def _surrounding_label(label: str) -> bool:
    words = [w for w in re.split(r"[^a-z]+", label) if w]
    return not _SURROUNDING_LABELS.isdisjoint(words) and _SURROUNDING_LABELS.union(_BESIDE_LABELS).issuperset(words)


def _opened(name: str, attributes: str, around: list[_Element], numbers: Iterator[int]) -> _Element:
    labels = {x for found in _LABELS.findall(attributes) for x in found.lower().strip("\"'").split()}
    outer = [x for x in around if x.name not in ("html", "body")]
    within_main = any(x.name in _MAIN for x in outer)
    if within_main:
        labels.discard("header")
    labelled = any(map(_surrounding_label, labels)) and name not in _MAIN | {"html", "body"}
    comment = name == "article" and any(x.startswith("comment") and _surrounding_label(x) for x in labels)
    section = next(numbers) if name in _MAIN or not outer else outer[-1].section
    return _Element(name, name in _SURROUNDING and not (name == "header" and within_main) or comment,
                    next(numbers) if labelled or name == "form" else 0, section)


def _holding_article(found: list[tuple[tuple[_Element, ...], str]]) -> set[int]:
    """The doubtful elements with the article in them.

    They have most of what stands in article and main elements that they surround, or the main heading and most of all text.
    """
    sizes, headed = {}, set()
    for place, text in found:
        if any(x.surrounds for x in place):
            continue
        last_main = max((i for i, x in enumerate(place) if x.name in _MAIN), default=-1)
        for i, x in enumerate((_Element("", False, 0, 0), *place), -1):
            if i < 0 or x.doubt:
                all_text, articles = sizes.get(x.doubt, (0, 0))
                sizes[x.doubt] = all_text + len(text), articles + len(text) * (i < last_main)
                if place and place[-1].name == "h1":
                    headed.add(x.doubt)
    whole, in_articles = sizes.get(0, (0, 0))
    return {x for x, (all_text, articles) in sizes.items()
            if x and (2 * articles > in_articles or x in headed and 2 * all_text > whole)}


def folded(parts: list[Part]) -> tuple[list[Part], list[list[int]]]:
    """``parts`` with adjacent equal runs as one repeated group, and the positions each part stands for."""
    members = [[i] for i in range(len(parts))]

    def fold(at: int, size: int) -> bool:
        unit = [x.place for x in parts[at:at + size]]
        end = at + size
        while [x.place for x in parts[end:end + size]] == unit:
            end += size
        if end == at + size:
            return False
        group = unit[0] if size == 1 and unit[0].endswith(")+") else f"({' '.join(unit)})+"
        parts[at:end] = [_group(group, parts[at:end])]
        members[at:end] = [sum(members[at:end], [])]
        return True

    for size in range(1, SHORT_GROUP + 1):
        at = 0
        while at + 2 * size <= len(parts):
            fold(at, size)
            at += 1
    at, seen = 0, {}
    while at < len(parts):
        before = seen.get(parts[at].place, at)
        seen[parts[at].place] = at
        if at - before > SHORT_GROUP and fold(before, at - before):
            at, seen = before, {x.place: i for i, x in enumerate(parts[:before])}
        at += 1
    return parts, members


def _with_groups(parts: list[Part], groups: set[str]) -> tuple[list[Part], list[int]]:
    """``parts`` with single occurrences of repeated ``groups`` written as those, and where each part went."""
    out, where, at = [], [], 0
    units = {g: g[1:-2].split(" ") for g in groups}
    while at < len(parts):
        for group, unit in units.items():
            if [x.place for x in parts[at:at + len(unit)]] == unit:
                where += [len(out)] * len(unit)
                out.append(_group(group, parts[at:at + len(unit)]))
                at += len(unit)
                break
        else:
            where.append(len(out))
            out.append(parts[at])
            at += 1
    return out, where


def aligned(left: list[Part], right: list[Part]) -> list[Part]:
    """The wrapper that covers all pages of both wrappers."""
    groups = {x.place for x in [*left, *right] if x.place.endswith(")+") and "(" not in x.place[1:]}
    left, right = _with_groups(left, groups)[0], _with_groups(right, groups)[0]
    merged = []
    matcher = SequenceMatcher(None, [x.place for x in left], [x.place for x in right], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += map(_merged_part, left[a:b], right[c:d])
        else:
            merged += [replace(x, optional=True) for x in [*left[a:b], *right[c:d]]]
    return merged


@lru_cache(maxsize=4096)
def _template_hashes(places: tuple[str, ...], wrapper: tuple[Part, ...]) -> tuple[tuple[int, ...], ...]:
    """For each place of a page, the hashes of the texts that the template has there."""
    hashes: list[tuple[int, ...]] = [()] * len(places)
    if any(x.settled and (x.constant, x.last) != (None, None) for x in wrapper):
        parts, members = folded([Part(x) for x in places])
        groups = {x.place for x in wrapper if x.place.endswith(")+") and "(" not in x.place[1:]}
        parts, where = _with_groups(parts, groups)
        texts: list[list[int]] = [[] for _ in parts]
        for old, new in enumerate(where):
            texts[new] += members[old]
        matcher = SequenceMatcher(None, [x.place for x in wrapper], [x.place for x in parts], autojunk=False)
        for a, b, n in matcher.get_matching_blocks():
            for part, own in zip(wrapper[a:a + n], texts[b:b + n]):
                for i, known in ((own[0], part.constant), (own[-1], part.last)):
                    if part.settled and known is not None:
                        hashes[i] += (known,)
    return tuple(hashes)


def main_text(html: str | None, wrapper: tuple[Part, ...] = ()) -> str:
    """The main text of one page; without a wrapper no text counts as the template's.

    A text of the template stays if texts before and after it in its section are the page's own, and the
    texts in an article or main element all stay if the template has every one of
    them, as on a host with many versions of one page. If more than half of the text that is left stands in
    article or main elements, it is the main text, and else all of it is.
    """
    texts = page_texts(html or "")
    hashes = _template_hashes(tuple(x.place for x in texts), wrapper)
    own = [(x, not _MAIN.isdisjoint(x.place.split("/")), bool(known) and _text_hash(x.text) in known)
           for x, known in zip(texts, hashes) if "!" not in x.place]
    edges: dict[int, tuple[int, int]] = {}
    for i, (x, _, fixed) in enumerate(own):
        if not fixed:
            edges[x.section] = edges.get(x.section, (i, i))[0], i
    all_fixed = all(fixed for _, within, fixed in own if within)
    chosen = [(x.text, within) for i, (x, within, fixed) in enumerate(own)
              if not fixed or within and all_fixed or x.section in edges and edges[x.section][0] < i < edges[x.section][1]]
    inside = [text for text, within in chosen if within]
    if 2 * sum(map(len, inside)) <= sum(len(text) for text, _ in chosen):
        inside = [text for text, _ in chosen]
    return "\n\n".join(inside)


_PART_COLUMNS = ["places", "optional", "constants", "seen", "last"]
_WRAPPER = ("host string, places array<string>, optional array<boolean>, constants array<long>, "
            "seen array<array<long>>, last array<long>, pages long")


def _rows(wrappers: list[tuple[str | None, list[Part], int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([h for h, _, _ in wrappers], pa.string()),
         pa.array([[x.place for x in w] for _, w, _ in wrappers], pa.list_(pa.string())),
         pa.array([[x.optional for x in w] for _, w, _ in wrappers], pa.list_(pa.bool_())),
         pa.array([[x.constant for x in w] for _, w, _ in wrappers], pa.list_(pa.int64())),
         pa.array([[x.seen for x in w] for _, w, _ in wrappers], pa.list_(pa.list_(pa.int64()))),
         pa.array([[x.last for x in w] for _, w, _ in wrappers], pa.list_(pa.int64())),
         pa.array([n for _, _, n in wrappers], pa.int64())],
        ["host", *_PART_COLUMNS, "pages"])


def _parts(row: dict) -> list[Part]:
    return [Part(place, optional, constant, tuple(seen), last)
            for place, optional, constant, seen, last in zip(*(row[c] for c in _PART_COLUMNS))]


def _page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A wrapper for each host and sequence of places in a batch."""
    for batch in batches:
        found: dict[tuple, tuple[list[Part], int]] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            texts = page_texts(html or "")
            parts, _ = folded([Part(x.place, constant=_text_hash(x.text)) for x in texts])
            # Copies that differ in their surroundings only are the same page.
            page = _text_hash("\n".join(x.text for x in texts if "!" not in x.place))
            parts = [replace(x, seen=(page,)) for x in parts]
            key = (host, *(x.place for x in parts))
            known, n = found.get(key, (parts, 0))
            found[key] = list(map(_merged_part, known, parts)), n + 1
        yield _rows([(key[0], parts, n) for key, (parts, n) in found.items()])


def _merged(rows: pa.Table) -> pa.Table:
    wrappers = sorted(rows.to_pylist(), key=lambda x: (-x["pages"], x["places"]))
    whole = _parts(wrappers[0])
    for x in wrappers[1:]:
        whole = aligned(whole, _parts(x))
    return pa.Table.from_batches([_rows([(wrappers[0]["host"], whole, sum(x["pages"] for x in wrappers))])])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of every host in ``pages``, which has the columns host and html."""
    spark = pages.sparkSession
    folder = work_dir(spark, "wrappers")
    merged = pages.select("host", "html").mapInArrow(_page_wrappers, _WRAPPER)
    for step in count():
        merged.write.parquet(f"{folder}/{step}")
        merged = spark.read.schema(_WRAPPER).parquet(f"{folder}/{step}")
        most = merged.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        if most <= MERGED_WRAPPERS:
            return merged.groupBy("host").applyInArrow(_merged, _WRAPPER)
        groups = -(-most // MERGED_WRAPPERS)
        salted = merged.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        merged = salted.groupBy("host", "salt").applyInArrow(_merged, _WRAPPER)


def extracted(pages: DataFrame, html_column: str = "html", url_column: str = "url",
              columns: list[str] | None = None) -> DataFrame:
    """row (a struct of ``columns``, all but the html by default) and text of every row of ``pages``.

    Blocks are joined by an empty line, white space inside a block is one space, and
    character references are decoded. Null and empty html give an empty text. Pages
    without a host share a wrapper. Repeated rows each give a row.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url_column}`"), r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    chosen = [F.col(f"`{c}`") for c in columns or pages.columns if c != html_column]
    rows = pages.select(F.struct(*chosen, F.lit(None).cast("int").alias("_")).alias("row"),
                        F.col(f"`{html_column}`").alias("html"), host.alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[Part, ...]] = {}
        for batch in batches:
            texts = []
            wrappers = batch.select(_PART_COLUMNS)
            for i, (host, html) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("host", "html")))):
                if host not in known:
                    known = known if len(known) < 4096 else {}
                    known[host] = tuple(_parts(wrappers.slice(i, 1).to_pylist()[0]))
                texts.append(main_text(html, known[host]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return rows.join(host_wrappers(rows), "host").mapInArrow(run, with_row(rows, "text string"))
