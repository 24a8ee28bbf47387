"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages are sorted by host and URL path.  Every page is compared with the page
before or after it on the same host, whichever shares more of its path: their
text lines are aligned by longest common subsequence, and shared lines go, since
templates repeat and articles don't.  What the markup names as boilerplate goes
too.  Lines inside an article element stay even if they are shared, for two
articles may quote the same passage.  An article element says nothing about the
lines outside it: it may be no more than a card for another story.

A line is a block of text with white space collapsed.  Null or empty pages have
no text.  Pages without a URL, and pages alone on their host, are judged by their
markup only.  So is a page whose neighbours have just the same lines, as copies and
repeated rows do.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.sorted_keys import array_of, count_below, evenly_spaced
from fleetlens.llm.storage import for_python, hash_sample

#: Comments, declarations and tags; an unfinished one at the end of a page counts too.  In a tag, quotes only
#: count right after an equals sign.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not HTML text.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr br".split()
)
ARTICLE = {"article", "main"}
BOILERPLATE = set("nav footer aside form button select dialog menu template svg head".split())
#: Words that name boilerplate in a class, id or role, and words that only say which or where it is.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
PLACE_WORDS = set(
    "area articles bar block bottom box buttons container form global header item items left links list main mobile page"
    " panel posts right section site slot stories thread top unit wrap wrapper".split()
)


def names_boilerplate(name: str) -> bool:
    """Whether a whole class, id or role means boilerplate: ``top-ad`` does, ``share-prices`` doesn't."""
    words = {w for w in re.split(r"[-_0-9]+", name) if w}
    return bool(words & BOILERPLATE_WORDS) and words <= BOILERPLATE_WORDS | PLACE_WORDS


@dataclass
class Line:
    text: str
    in_article: bool
    boilerplate: bool


def lines_of(page: str | None) -> list[Line]:
    """The page's text blocks in order."""
    page = page or ""
    lines: list[Line] = []
    block: list[str] = []
    #: Open elements as (tag, in an article, in boilerplate).
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]

    def close_block() -> None:
        text = " ".join("".join(block).split())
        block.clear()
        if text:
            lines.append(Line(text, *open_tags[-1][1:]))

    at = 0
    while at < len(page):
        markup = MARKUP.search(page, at)
        end = markup.start() if markup else len(page)
        if end > at:
            block.append(html.unescape(page[at:end]))
        if not markup:
            break
        at = markup.end()
        if not markup[2]:
            continue
        tag = markup[2].lower()
        if tag == "br":
            block.append(" ")
        if tag not in INLINE:
            close_block()
        if markup[1]:
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == tag:
                    if any(open_tags[depth][2] != t[2] for t in (open_tags[depth - 1],)):
                        close_block()
                    del open_tags[depth:]
                    break
        elif tag in RAW:
            closing = re.compile(f"</{tag}", re.I).search(page, at)
            at = closing.start() if closing else len(page)
        elif tag not in VOID and not markup[3].endswith("/"):
            _, article, dropped = open_tags[-1]
            names = {w for m in NAMES.finditer(markup[3]) for w in (m[1] or m[2] or m[3] or "").lower().split()}
            article = article or tag in ARTICLE or "main" in names and tag == "div"
            named = tag in BOILERPLATE or tag == "header" and not article or tag not in ARTICLE | {"html", "body"} and any(map(names_boilerplate, names))
            if named and not dropped:
                close_block()
            open_tags.append((tag, article, dropped or named))
    close_block()
    return lines


def shared_lines(mine: list[str], other: list[str]) -> set[int]:
    """Positions in ``mine`` that a longest common subsequence with ``other`` covers.

    Row i has a zero bit where the subsequence of the first i lines grows, so a row costs few machine words."""
    places: dict[str, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    rows = [full]
    for line in mine:
        matched = rows[-1] & places.get(line, 0)
        rows.append((rows[-1] + matched | rows[-1] - matched) & full)
    length = lambda i, j: j - (rows[i] & (1 << j) - 1).bit_count()
    i, j, shared = len(mine), len(other), set()
    while i and j:
        if mine[i - 1] not in places or length(i, j) == length(i - 1, j):
            i -= 1
        elif length(i, j) == length(i, j - 1):
            j -= 1
        else:
            i, j = i - 1, j - 1
            shared.add(i)
    return shared


def main_text(page: list[Line], neighbour: list[Line] | None) -> str:
    """The lines of a page that are its own, joined by line feeds."""
    shared = shared_lines([x.text for x in page], [x.text for x in neighbour]) if neighbour else set()
    return "\n".join(x.text for i, x in enumerate(page) if not x.boilerplate and (x.in_article or i not in shared))


#: Ranges of pages for each task, so that tasks get about the same, and pages drawn for each range to find its ends.
RANGES_PER_TASK, SAMPLED = 4, 50


def in_ranges(pages: DataFrame) -> DataFrame:
    """Pages with their ``host`` and ``path``, in URL order within each ``range``.

    The last page before a range and the first one after it come along as guests, so that every page stands
    next to its true neighbours, however many ranges there are."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    text = lambda c: F.coalesce(c, F.lit(""))
    key = F.concat_ws("\0", text(host), text(path), text(F.col("url")), F.lpad(text(F.col("page_id").cast("string")), 20, "0"))
    placed = for_python(pages).select("page_id", "url", "html", host.alias("host"), path.alias("path"), key.alias("key"))
    ranges = RANGES_PER_TASK * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = evenly_spaced(hash_sample(placed.select("key"), "key", SAMPLED * ranges), "key", ranges)
    placed = placed.withColumn("range", count_below(array_of(bounds, "string"), len(bounds), F.col("key")).cast("int"))
    ends = sorted(placed.groupBy("range").agg(F.min("key"), F.max("key")).collect())
    at = {r: i for i, (r, _, _) in enumerate(ends)}
    number = F.get(array_of([at.get(r, 0) for r in range(len(bounds) + 1)], "int"), F.col("range"))
    placed = placed.withColumn("range", number)
    first, last = (F.get(array_of([e[i] for e in ends], "string"), F.col("range")) for i in (1, 2))
    own = F.col("range")
    homes = F.array(own, F.when((F.col("key") == first) & (own > 0), own - 1), F.when((F.col("key") == last) & (own + 1 < len(ends)), own + 1))
    spread = placed.withColumn("home", F.explode(F.array_compact(homes))).withColumn("guest", F.col("home") != own)
    return spread.repartition("home").sortWithinPartitions("home", "key")


def extracted(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    Pages are dealt out in URL order, so a large host spreads over many tasks."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The page before, and the page that waits for the one after it.
        before = waiting = None

        def text_of(page, previous, following) -> list[tuple]:
            if page[6]:
                return []
            near = [p for p in (previous, following) if p and page[2] and p[2:6:3] == page[2:6:3] and p[4] != page[4]]
            nearest = max(near, key=lambda p: len(commonprefix([p[3], page[3]])), default=None)
            text = main_text(page[4], nearest and nearest[4])
            return [(page[0], page[1], text, len(text))]

        for batch in batches:
            rows = []
            for page_id, url, source, site, route, home, guest in batch.itertuples(index=False):
                page = (page_id, url, site, route, lines_of(source), home, guest)
                if waiting:
                    rows += text_of(waiting, before, page)
                before, waiting = waiting, page
            yield pd.DataFrame(rows, columns=["page_id", "url", "text", "n_chars"])
        if waiting:
            yield pd.DataFrame(text_of(waiting, before, None), columns=["page_id", "url", "text", "n_chars"])

    placed = in_ranges(pages).select("page_id", "url", "html", "host", "path", "home", "guest")
    return placed.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
