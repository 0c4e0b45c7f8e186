"""The main text of web pages, without the templates of their sites.

A page is read once into elements.  Elements whose tag or class names them as
navigation, advertising, forms, comments and the like are left out.  What remains
of a site's template gives itself away by repetition: every element is hashed with
all it contains, Spark counts on how many different pages of a host each hash
occurs, and elements that recur on many of them are removed.  Copies of an article
repeat all of its paragraphs, so an element that holds a part of an article counts
once for all pages whose article is otherwise the same, judged by its longest block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from factloom.llm.storage import stored

LEAST_PAGES = 10
LEAST_SHARE = 0.2
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
VERBATIM = frozenset("script style textarea title noscript iframe template".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("head nav footer aside form button select option svg menu dialog object canvas audio video".split()) | VERBATIM
#: Words that name such parts in an element's class, id or role.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu "
    "modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsored subscribe widget".split()
)
#: Start tags that end an open element of the given kinds.
ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS |= dict.fromkeys("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article blockquote pre form footer header nav aside main hr".split(), {"p"})
SCOPE = frozenset("article aside body div footer header main nav ol section table td th ul".split())


def mixed(content: str | int, before: int = 0) -> int:
    """``before``, a hash of what came first, with a further piece of text or inner hash; 63 bits."""
    piece = content.to_bytes(8, "little") if isinstance(content, int) else content.encode("utf-8", "surrogatepass")
    return xxh64_intdigest(piece, before) >> 1


class Element:
    """An open element: its tag, what of it counts, and a running hash of its content.

    ``out`` says that its text is left out, ``barred`` that its tag or one around it is the
    reason.  ``named`` counts the elements around it, itself included, whose names speak
    against them; an article inside them has that count as its ``article`` rank.
    """

    __slots__ = ("article", "barred", "content", "first_block", "named", "out", "tag")

    def __init__(self, tag: str, first_block: int, out: bool = False, barred: bool = False, named: int = 0, article: int | None = None):
        self.tag, self.first_block, self.out, self.barred, self.named, self.article = tag, first_block, out, barred, named, article
        self.content = mixed(tag)


def read_page(html: str) -> tuple[list[tuple[str, bool]], list[tuple[int, int, int]]]:
    """Blocks of text with whether they belong to the article, and (hash, first block, end) of each element.

    Names such as ``with-sidebar`` don't remove an article that has or is in such an
    element.  Of several articles only those with the fewest such names count, which
    leaves out comments that are articles of their own.
    """
    blocks: list[tuple[str, int | None]] = []
    elements: list[tuple[int, int, int]] = []
    text: list[str] = []
    stack = [Element("", 0)]

    def flush() -> None:
        if text:
            if joined := " ".join(unescape("".join(text)).split()):
                blocks.append((joined, stack[-1].article))
            text.clear()

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1].tag not in INLINE:
                flush()
            done = stack.pop()
            stack[-1].content = mixed(done.content, stack[-1].content)
            if not done.out and done.tag not in INLINE and len(blocks) > done.first_block:
                elements.append((done.content, done.first_block, len(blocks)))

    at = 0
    while at < len(html):
        match = MARKUP.search(html, at)
        piece = html[at : match.start() if match else len(html)]
        if piece:
            stack[-1].content = mixed(piece, stack[-1].content)
            if not stack[-1].out:
                text.append(piece)
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if closing:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag), 0)
            if depth and (tag in SCOPE or not any(e.tag in SCOPE for e in stack[depth + 1 :])):
                close(depth)
            elif tag not in INLINE:
                flush()
            continue
        if ends := ENDS.get(tag):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    close(depth)
                    break
                if stack[depth].tag in SCOPE:
                    break
        if tag not in INLINE:
            flush()
        elif tag == "br" and not stack[-1].out:
            text.append(" ")
        if tag in VOID:
            continue
        names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower() if "=" in attributes else ""
        around = stack[-1]
        named = bool(names) and tag not in ("html", "body") and not LEFT_OUT_NAMES.isdisjoint(re.split(r"[\s_-]+", names))
        barred = around.barred or tag in LEFT_OUT or (tag == "header" and around.article is None)
        begins = not barred and (tag in ("article", "main") or (not named and "main" in names.split()))
        out = barred or (not begins and (around.out or named))
        if tag in VERBATIM:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if out and not around.out and tag in INLINE:
            text.append(" ")
        ignored = around.named + named
        stack.append(Element(tag, len(blocks), out, barred, ignored, ignored if begins else around.article))
    close(1)
    flush()
    best = min((rank for _, rank in blocks if rank is not None), default=None)
    return [(block, rank is not None and rank == best) for block, rank in blocks], elements


def main_text(html: str | None, templates: set[int]) -> str:
    """The article's blocks, or those of the whole page if it has no article, without templates, joined by line breaks."""
    blocks, elements = read_page(html or "")
    whole_page = not any(article for _, article in blocks)
    removed = {n for content, first, end in elements if content in templates for n in range(first, end)}
    return "\n".join(block for n, (block, article) in enumerate(blocks) if n not in removed and (article or whole_page))


def page_elements(html: str) -> set[tuple[int, int]]:
    """(page, hash) of each element, and hash 0 for the page.

    For an element with a part of the article, the longest other block of the article stands for the page.
    """
    page = mixed(html)
    blocks, elements = read_page(html)
    found = {(page, 0)}
    longest = sorted((n for n, (_, article) in enumerate(blocks) if article), key=lambda n: -len(blocks[n][0]))
    for content, first, end in elements:
        if any(article for _, article in blocks[first:end]):
            other = next((blocks[n][0] for n in longest if not first <= n < end), "")
            found.add((mixed(other), content))
        else:
            found.add((page, content))
    return found


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``host`` and ``templates``: hashes of elements on many of its pages.

    Pages with equal HTML count once.  Each template is on a fixed share of a host's
    pages, so a host has no more of them than a few pages have elements.
    """

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                found += [(host, page, content) for page, content in page_elements(html)]
            yield pd.DataFrame(found, columns=["host", "page", "content"])

    seen = pages.where("html IS NOT NULL").select(host_of(F.col("url")).alias("host"), "html").mapInPandas(hashes, "host string, page long, content long")
    counts = stored(seen.groupBy("host", "content").agg(F.countDistinct("page").alias("pages")).where(F.col("pages") >= least_pages), "elements")
    hosts = counts.where("content = 0").select("host", F.col("pages").alias("all_pages"))
    often = counts.where("content != 0").join(hosts, "host").where(F.col("pages") >= least_share * F.col("all_pages"))
    return often.groupBy("host").agg(F.collect_list("content").alias("templates"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``, any other columns).

    Returns ``page_id``, ``url``, ``text`` (blocks joined by one line break, empty if
    there are none) and ``n_chars``.  NULL HTML counts as empty; pages without a
    host form a site of their own; repeated rows are extracted each.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, set(templates) if templates is not None else set()) for html, templates in zip(batch["html"], batch["templates"], strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(text) for text in texts]})

    templates = stored(site_templates(pages), "templates")
    known = pages.select(F.col("page_id").cast("long"), "url", "html", host_of(F.col("url")).alias("host")).join(templates, "host", "left")
    return known.select("page_id", "url", "html", "templates").mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page of ``<source_dir>/pages.parquet``."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
