"""Main text of web pages by comparing each page with its nearest neighbour on the same host.

Pages of a host share their frame: menus, notices, footers. Sorted by host and URL path, the next
page is the most alike one, so the lines that a page shares with it, in the same order, belong to
the frame and are deleted. The alignment is a longest common subsequence of text lines.

Markup narrows the comparison where it is explicit. Elements that say they are not content
(navigation, forms, scripts, adverts, comments and the like) go even when their text is unique to
the page. An ``article`` or ``main`` element, when a page has one, holds all of its content, less
the lines that the pages on both sides repeat; a paragraph or heading that only one of them shares is
content. Copies of a page say nothing about the frame, so no page loses text for being copied.
"""

import html
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstats.sources.scratch import RunTables

# Elements whose text is never content.
SKIPPED = frozenset(
    "head title script style template noscript nav aside footer form button select textarea svg iframe object".split()
)
# Names that mark frame elements, as the first or last part of a name in class, id or role.
FRAME_NAME = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget",
    re.IGNORECASE,
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var ins del".split()
)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
TELLING = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _skipped(attributes: str, named: bool) -> bool:
    """Whether attributes hide an element or, where ``named`` counts, name it as part of the frame."""
    values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or UNSEEN.search(values.get("style", "")):
        return True
    names = " ".join(values.get(x, "") for x in ("class", "id", "role")).split() if named else ()
    parts = (re.split("[-_]+", name.strip("-_")) for name in names)
    return any(FRAME_NAME.fullmatch(x[0]) or FRAME_NAME.fullmatch(x[-1]) for x in parts)


def text_lines(page: str | None) -> list[tuple[str, bool]]:
    """(line, whether it lies in the page's main element) for every block of text that may be content."""
    page = page or ""
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # element, skipped, main
    at = 0

    def end_block() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            lines.append((line, bool(stack) and stack[-1][2]))
        parts.clear()

    for found in MARKUP.finditer(page):
        if not (stack and stack[-1][1]):
            parts.append(page[at : found.start()])
        at = found.end()
        closing, name, attributes = found.group(2), (found.group(3) or "").lower(), found.group(4)
        if not name:
            continue
        if name in INLINE and not (attributes and TELLING.search(attributes)) and not (
            closing and any(x[0] == name for x in stack)
        ):
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            end_block()
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    end_block()
                    del stack[k:]
                    break
            continue
        if name in VOID:
            continue
        if name not in INLINE and stack and stack[-1][0] == "p":
            stack.pop()  # a paragraph ends where the next block begins
        skipped, main = (stack[-1][1], stack[-1][2]) if stack else (False, False)
        main = main or name in ("article", "main")
        skipped = skipped or name in SKIPPED or (name == "header" and not main)
        if not skipped and attributes and TELLING.search(attributes):
            skipped = _skipped(attributes, named=name not in ("html", "body", "article", "main"))
        if skipped or main or name not in INLINE:
            stack.append((name, skipped, main))
    if not (stack and stack[-1][1]):
        parts.append(page[at:])
    end_block()
    return lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for k, line in enumerate(other):
        places.setdefault(line, []).append(k)
    ends: list[int] = []
    tails: list[tuple] = []
    for k, line in enumerate(own):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            step = (k, tails[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                tails.append(step)
            else:
                ends[length], tails[length] = place, step
    found, step = set(), tails[-1] if tails else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def _content(page: dict) -> tuple[list[str], bool]:
    """Lines of the page's main element, or all lines when it has none, and whether it has one."""
    if "content" not in page:
        lines = [x if isinstance(x, tuple) else (x["line"], x["main"]) for x in page["lines"]]
        main = [line for line, inside in lines if inside]
        page["content"] = main or [line for line, _ in lines], bool(main)
    return page["content"]


def _main_text(page: dict, before: dict | None, after: dict | None) -> str:
    """The page's content lines, given its neighbours in URL order.

    In a main element, a line goes if it is shared with the pages on both sides. Elsewhere it goes if
    the page with the most similar path shares it. A page that shares over half of a main element, or
    all of a page without one, is a copy: it agrees with whatever the other neighbour says.
    """
    own, has_main = _content(page)

    def alike(other: dict) -> int:
        pairs = enumerate(zip(page["path"], other["path"]))
        return next((k for k, (a, b) in pairs if a != b), min(len(page["path"]), len(other["path"])))

    others = [x for x in (before, after) if x and x["host"] == page["host"]]
    frames = []
    for other in sorted(others, key=alike, reverse=True):
        shared = shared_lines(own, _content(other)[0])
        kept = sum(len(line) for k, line in enumerate(own) if k not in shared)
        if other["path"] != page["path"] and (2 * kept >= sum(map(len, own)) if has_main else kept):
            frames.append(shared)
    frame = set()
    if frames and has_main:
        frame = set.intersection(*frames) if len(others) == 2 else frame
    elif frames:
        frame = frames[0]
    return " ".join(line for k, line in enumerate(own) if k not in frame)


ROWS_OUT = 500


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each page, as dealing out moves and stores all of them."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_OUT):
            batch = whole.slice(start, ROWS_OUT)
            small = [zlib.compress((x or "").encode("utf-8", "surrogatepass"), 4) for x in batch.column("html").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("html"), "html", pa.array(small, pa.binary()))


def _parsed(page: dict) -> dict:
    """A dealt-out page with its lines in place of its markup."""
    markup = zlib.decompress(page.pop("html")).decode("utf-8", "surrogatepass")
    return page | {"lines": text_lines(markup)}


_LINES = pa.list_(pa.struct([("line", pa.string()), ("main", pa.bool_())]))
_PAGE = pa.struct([("host", pa.string()), ("path", pa.string()), ("lines", _LINES)])
_WALKED = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("is_last", pa.bool_())]
    + [(name, _PAGE) for name in ("before", "page", "after")]
)


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk a range's pages in URL order, each with the page before and after it.

    The first and the last page have a neighbour in another range, so they leave without text but
    with their lines and those of the neighbour they have.
    """

    def pages() -> Iterator[dict | None]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                yield from map(_parsed, batch.slice(start, ROWS_OUT).to_pylist())
        yield None

    def stored(page: dict | None) -> dict | None:
        """What a page's neighbours in another range need of it."""
        if page is None:
            return None
        lines = [{"line": line, "main": main} for line, main in page["lines"]]
        return {"host": page["host"], "path": page["path"], "lines": lines}

    before, page, done = None, None, []
    for after in pages():
        if page is not None:
            row = {"page_id": page["page_id"], "url": page["url"]}
            if before is None or after is None:
                row |= {"is_last": before is not None}
                row |= {"before": stored(before), "page": stored(page), "after": stored(after)}
            else:
                row["text"] = _main_text(page, before, after)
            done.append(row)
        before, page = page, after
        if done and (len(done) >= ROWS_OUT or after is None):
            yield pa.RecordBatch.from_pylist(done, _WALKED)
            done = []


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of pages that come with both neighbours."""
    for batch in batches:
        texts = [_main_text(x["page"], x["before"], x["after"]) for x in batch.to_pylist()]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space and blocks are joined by one space. NULL and empty
    pages have empty text; a page alone on its host is compared with nothing; repeated rows and
    pages of one address are copies. Pages are dealt out by ranges of host and path, so a very large host spreads over many tasks; the first and last page of a range then meet
    their neighbours in the ranges beside it. Other columns are not read.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://", "")
    placed = pages.select(
        "page_id", "url",
        F.lower(F.regexp_extract(address, r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(address, r"^[^/?#]*([^#]*)", 1).alias("path"),
        "html",
    )
    page = "struct<host:string,path:string,lines:array<struct<line:string,main:boolean>>>"
    small = placed.mapInArrow(_shrink, "page_id long, url string, host string, path string, html binary")
    walked, _ = RunTables(pages.sparkSession, "pages").write(
        small.repartitionByRange("host", "path", "page_id")
        .sortWithinPartitions("host", "path", "page_id")
        .mapInArrow(
            _difference,
            f"page_id long, url string, text string, is_last boolean, before {page}, page {page}, after {page}",
        )
        .withColumn("place", F.spark_partition_id() * 2 + F.col("is_last").cast("int")),
        "walked",
        codec="zstd",
    )
    edges = walked.where(F.col("place").isNotNull())
    order = Window.orderBy("place")  # two short rows per range
    beside = edges.select("place", F.lag("place").over(order).alias("place_before"), F.lead("place").over(order).alias("place_after"))
    finished = (
        edges.join(beside, "place")
        .join(edges.select(F.col("place").alias("place_before"), F.col("page").alias("page_before")), "place_before", "left")
        .join(edges.select(F.col("place").alias("place_after"), F.col("page").alias("page_after")), "place_after", "left")
        .select(
            "page_id", "url", "page",
            F.coalesce("before", "page_before").alias("before"), F.coalesce("after", "page_after").alias("after"),
        )
        .mapInArrow(_finish, "page_id long, url string, text string")
    )
    return walked.where(F.col("place").isNull()).select("page_id", "url", "text").unionByName(finished)
