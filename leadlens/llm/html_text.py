"""Extract the main text of web pages and drop what a site repeats on its pages.

A page is parsed once into text blocks.  Elements that never hold the article
(menus, footers, forms, scripts, adverts, comments and the like, by tag, role or
class) are skipped, and if the page marks its article, only that counts.

What is left may still hold parts of the site's template.  So every block carries
the hashes of the element subtrees it lies in; Spark counts, per host, on how
many different pages each subtree occurs, and blocks inside subtrees that recur on
many of them are deleted, inside a marked article too, since many sites wrap their
notices in it.  Copies of one page count as one page.

Counts are partly added up before the shuffle, so a host with a third of all pages
is no burden, and each page gets back only its own recurring subtrees.

Odd input: a null or empty page has an empty text; broken markup is read as far as
it goes; a missing or odd address belongs to the host ``""``; repeated rows get equal
texts; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import materialise, read_table

#: A subtree is template if it occurs on this many different pages of a host and on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.3

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is its own block.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
SKIPPED = RAW | set("head nav footer aside form button select menu dialog svg canvas object audio video".split())
SKIPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
#: Words in a class or id that mark what is not the article.
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo related replies share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: A start tag closes an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS_OPEN = {"ul", "ol", "table", "dl", "article", "main", "section", "div", "body"}


class _Element:
    __slots__ = ("tag", "skipped", "article", "digest", "blocks")

    def __init__(self, tag: str, skipped: bool, article: bool, first_block: int):
        self.tag, self.skipped, self.article, self.blocks = tag, skipped, article, first_block
        self.digest = hashlib.blake2b(tag.encode(), digest_size=8)


def _is_skipped(tag: str, attributes: str) -> bool:
    if tag in SKIPPED:
        return True
    for name, value in NAMES.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "role" and value in SKIPPED_ROLES:
            return True
        if name in ("class", "id") and tag not in ("html", "body") and SKIPPED_NAMES & set(re.split(r"[\s_-]+", value)):
            return True
    return False


def page_blocks(page: str) -> list[tuple[str, bool, list[int]]]:
    """(text, in a marked article, hashes of the subtrees it lies in) of each block in page order."""
    blocks: list[tuple[str, bool, list[int]]] = []
    stack = [_Element("", False, False, 0)]
    words: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            blocks.append((text, any(e.article for e in stack), []))
            for e in stack:
                e.digest.update(text.encode("utf-8", "replace") + b"\n")

    def close(down_to: int) -> None:
        while len(stack) > down_to:
            e = stack.pop()
            if e.tag in BLOCKS and e.tag not in ("html", "body"):
                value = int.from_bytes(e.digest.digest(), "big", signed=True)
                for block in blocks[e.blocks :]:
                    block[2].append(value)

    while match := TAG.search(page, at):
        if not stack[-1].skipped and match.start() > at:
            words.append(html.unescape(page[at : match.start()]))
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if place:
                if any(e.tag in BLOCKS for e in stack[place:]):
                    end_block()
                close(place)
            continue
        if tag in BLOCKS or tag == "br":
            if tag == "br":
                words.append(" ")
            else:
                end_block()
                _close_implied(stack, tag, close)
        if tag in VOID or match[3].endswith("/"):
            continue
        skipped = stack[-1].skipped or _is_skipped(tag, match[3])
        if tag in RAW:  # its content is not markup
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = end.start() if end else len(page)
        stack.append(_Element(tag, skipped, tag in ("article", "main") and not skipped, len(blocks)))
    if not stack[-1].skipped:
        words.append(html.unescape(page[at:]))
    end_block()
    close(0)
    if any(b[1] for b in blocks):
        blocks = [b for b in blocks if b[1]]
    return blocks


def _close_implied(stack: list[_Element], tag: str, close) -> None:
    """Close what a start tag ends without an end tag: a paragraph, an item, a cell."""
    ended = CLOSES.get(tag, set()) | {"p"}
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in ended:
            close(i)
            return
        if stack[i].tag in KEEPS_OPEN or stack[i].skipped:
            return


def parse_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as blocks, with the row number ``row_no`` and a hash of the whole text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("subtrees", pa.list_(pa.int64()))]))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [page_blocks(page.as_py() or "") for page in part.column(3)]
                texts = ["\n".join(b[0] for b in blocks) for blocks in found]
                digests = [hashlib.blake2b(t.encode("utf-8", "replace"), digest_size=8).digest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:3],
                        pa.array([[{"text": b[0], "subtrees": b[2]} for b in blocks] for blocks in found], kind),
                        pa.array([int.from_bytes(d, "big", signed=True) for d in digests], pa.int64()),
                    ],
                    names=["row_no", "page_id", "url", "blocks", "text_hash"],
                )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select(F.monotonically_increasing_id().alias("row_no"), "page_id", "url", "html").mapInArrow(
        parse,
        f"row_no long, page_id {kind}, url string, "
        "blocks array<struct<text: string, subtrees: array<bigint>>>, text_hash long",
    )


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html)."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1), F.lit("")))
    parsed = materialise(parse_pages(pages).withColumn("host", host), "page-blocks")
    subtrees = parsed.select(
        "row_no", "host", "text_hash", F.explode(F.array_distinct(F.flatten("blocks.subtrees"))).alias("subtree")
    )
    sizes = parsed.select("host", "text_hash").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    template = (
        subtrees.select("host", "subtree", "text_hash")
        .distinct()
        .groupBy("host", "subtree")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_pages)
        .join(sizes, "host")
        .filter(F.col("n") >= min_share * F.col("pages"))
        .select("host", "subtree")
    )
    found = subtrees.join(template, ["host", "subtree"]).groupBy("row_no")
    # written first, so that Spark knows its size before it decides whether to move the pages
    dropped = materialise(found.agg(F.collect_set("subtree").alias("template")), "page-templates")
    kept = F.filter("blocks", lambda b: F.col("template").isNull() | ~F.arrays_overlap(b["subtrees"], F.col("template")))
    return parsed.join(dropped, "row_no", "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text")
    )


def run_html_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
