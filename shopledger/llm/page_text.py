"""Main text of web pages: elements that a site repeats on its pages, and those marked as navigation or adverts, are removed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import slices
from shopledger.llm.stored import stored

# An element is part of a site's template when it recurs on this many different pages of a host and on this share of them.
# The share only keeps the lists short. Inside an article, and on a small site, most pages must have it: articles quote, too.
LEAST_PAGES, LEAST_SHARE = 10, 0.05
SMALL_PAGES, SMALL_SHARE = 3, 0.5

_MARKUP = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z))", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=[\s/]|$)", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title xmp noframes".split())
_SKIPPED = frozenset("""script style title head nav footer aside form button select textarea noscript template svg math
    iframe object canvas menu dialog video audio datalist map xmp noframes""".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
_CLOSES_P = frozenset("""address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
# An element with one of these tags ends an open one of the others, up to the nearest of the last group.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar form".split())
# Words that pages use in class and id names for what is not the article, and words that go with them.
_MARKED = frozenset("""ad ads advert adverts advertisement advertisements advertising adsense adslot banner sponsor sponsored sponsors promo promos
    promotion cookie cookies consent gdpr notice notices alert alerts disclaimer sidebar menu nav navbar navigation breadcrumb breadcrumbs footer
    masthead topbar comment comments disqus respond reply replies share sharing social related recommended newsletter subscribe subscription signup
    popup modal overlay pagination pager toolbar skiplink siteheader pageheader""".split())
_NEUTRAL = frozenset("""site page main global top bottom left right primary secondary post article entry box bar block section container wrapper
    wrap inner outer area list item items links link buttons button posts stories content header widget unit slot form thread text the and
    1 2 3 4 5""".split())
_PARTS = re.compile(r"[a-z]+|\d+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _names_extra(names: str) -> bool:
    """Whether one of an element's class or id names stands for something beside the article.

    All parts of a name must fit: `site-footer` does, `with-sidebar` does not.
    """
    for name in names.lower().split():
        parts = _PARTS.findall(name)
        if any(p in _MARKED for p in parts) and all(p in _MARKED or p in _NEUTRAL for p in parts):
            return True
    return False


def _is_extra(tag: str, attributes: str) -> bool | None:
    """Whether an element's tag or attributes say that it is not part of the article; None if only its names do."""
    if tag in _SKIPPED:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    named = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if (name == "hidden" or (name == "aria-hidden" and value.lower() == "true")
                or (name == "role" and value.lower() in _ROLES) or (name == "style" and _HIDDEN.search(value))):
            return True
        named = named or (name in ("class", "id") and _names_extra(value))
    return None if named and tag not in ("article", "main") else False


class Page:
    """A page's text runs in order, and its block elements as ranges of them.

    `runs` holds decoded texts, with None where a block begins or ends.
    `elements` has (hash, first run, run after the last) of each block
    element with text; equal hashes mean the same tag around the same texts.
    `articles` are the ranges of article and main elements, `extras` those of
    elements whose names stand for something else.
    """

    def __init__(self, html: str):
        self.runs: list[str | None] = []
        self.elements: list[tuple[int, int, int]] = []
        self.articles: list[tuple[int, int]] = []
        self.extras: list[tuple[int, int]] = []
        self._sums = [0]
        self._open: list[tuple[str, int, bool]] = []
        skipping = 0
        at, end = 0, len(html)
        while at < end:
            found = _MARKUP.search(html, at)
            stop = found.start() if found else end
            if stop > at and not skipping:
                self._add(unescape(html[at:stop]))
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
            if not tag:
                continue
            if closing:
                depth = next((i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag), -1)
                if depth >= 0 and not (skipping and depth < skipping - 1 and tag in ("p", *_INLINE)):
                    self._close(depth, skipping)
                    skipping = 0 if depth < skipping else skipping
                continue
            if not skipping:
                self._end_implied(tag)
            if tag in _VOID:
                if not skipping:
                    self._add(" " if tag in _INLINE else None)
                continue
            page_header = tag == "header" and not any(o[0] in ("article", "main") for o in self._open)
            extra = page_header or _is_extra(tag, attributes)
            if tag in _RAW:
                close = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else end
                continue
            if not skipping and tag not in _INLINE:
                self._add(None)
            self._open.append((tag, len(self.runs), extra is None))
            if extra and not skipping:
                skipping = len(self._open)
        self._close(0, skipping)

    def name(self) -> int:
        """A number that pages with the same text share."""
        return self._sums[-1]

    def _add(self, run: str | None) -> None:
        self.runs.append(run)
        value = 1 if run is None else xxhash.xxh3_64_intdigest(" ".join(run.split()))
        self._sums.append((self._sums[-1] * 1_000_003 + value) % (2**61 - 1))

    def _end_implied(self, tag: str) -> None:
        ends, within = _ENDS.get(tag, ({"p"} if tag in _CLOSES_P else (), {"table", "td", "th", "div", "article", "section"}))
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] in ends:
                self._close(i, 0)
                return
            if self._open[i][0] in within:
                return

    def _close(self, depth: int, skipping: int) -> None:
        """End the open elements from `depth` on."""
        while len(self._open) > depth:
            tag, start, named = self._open.pop()
            if skipping and len(self._open) >= skipping - 1:
                continue
            end = len(self.runs)
            if named:
                self.extras.append((start, end))
            if tag in _INLINE:
                continue
            if end > start:
                inner = (self._sums[end] - self._sums[start] * pow(1_000_003, end - start, 2**61 - 1)) % (2**61 - 1)
                name = xxhash.xxh3_64_intdigest(f"{tag} {inner}")
                self.elements.append((name - (1 << 63), start, end))
                if tag in ("article", "main"):
                    self.articles.append((start, end))
            self._add(None)

    def text(self, template: frozenset[int] = frozenset(), around: frozenset[int] = frozenset()) -> str:
        """The blocks outside of `template` elements, `around` elements that are in no article, and extras, two line feeds between them; inside the articles, if these have most of the text.

        An element that holds most of the text, or an article with a quarter of it, is no extra.
        """
        sizes = [0]
        for run in self.runs:
            sizes.append(sizes[-1] + len((run or "").strip()))
        keep = bytearray(b"\1" * len(self.runs))
        large = [(a, b) for a, b in self.articles if 4 * (sizes[b] - sizes[a]) >= sizes[-1]]
        for start, end in self.extras:
            if 2 * (sizes[end] - sizes[start]) <= sizes[-1] and not any(start <= a and b <= end for a, b in large):
                keep[start:end] = bytes(end - start)
        for name, start, end in self.elements:
            if name in template or (name in around and not any(a <= start and end <= b for a, b in large)):
                keep[start:end] = bytes(end - start)
        inside = bytearray(len(self.runs))
        for start, end in self.articles:
            inside[start:end] = keep[start:end]
        left, in_articles = (sum(sizes[i + 1] - sizes[i] for i, k in enumerate(kept) if k) for kept in (keep, inside))
        if 2 * in_articles >= left and in_articles:
            keep = inside
        blocks, block = [], []
        for run, kept in zip([*self.runs, None], [*keep, 1]):
            if run is None:
                if words := "".join(block).split():
                    blocks.append(" ".join(words))
                block = []
            elif kept:
                block.append(run)
        return "\n\n".join(blocks)


def _page_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        hosts, names, pages = [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = Page(html or "")
            found = {0, *(e[0] for e in page.elements)}
            names += found
            hosts += [host] * len(found)
            pages += [page.name()] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(names, pa.int64()), pa.array(pages, pa.int64())], ["host", "element", "page"])


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template, around): the hashes of block elements that recur on most of a host's pages, and on fewer.

    An element counts once for each different page, so an article that a host
    serves under many addresses is not taken for template. With the least
    share, a host's list has at most some twenty times as many elements as its
    average page, however many pages there are.
    """
    counts = stored(pages.mapInArrow(_page_elements, "host string, element long, page long").distinct().groupBy("host", "element").count()
                    .where(f"count >= {SMALL_PAGES}"), "page-elements")
    hosts = counts.where("element = 0").select("host", F.col("count").alias("pages"))
    found = counts.where("element <> 0").join(hosts, "host")
    often, most = ((F.col("count") >= least) & (F.col("count") > share * F.col("pages"))
                   for least, share in ((LEAST_PAGES, LEAST_SHARE), (SMALL_PAGES, SMALL_SHARE)))
    return (found.where(often | most).groupBy("host")
            .agg(F.collect_list(F.when(most, F.col("element"))).alias("template"), F.collect_list(F.when(~most, F.col("element"))).alias("around")))


def _page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = []
        for html, template, around in zip(*(batch.column(c).to_pylist() for c in ("html", "template", "around"))):
            page = Page(html or "")
            # A host that serves one article under many addresses repeats all of it; that is no template.
            texts.append(((template or around) and page.text(frozenset(template), frozenset(around))) or page.text())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page: (page_id, url, text).

    Removed are elements repeated across different pages of a host, and
    elements whose tag, role, class or id marks them as menu, header, footer,
    sidebar, notice, advert, form, comments or code, unless only a name does
    and they hold most of the text. Where article elements have most of the
    text, only they are read. Character references are decoded, white space inside a
    block becomes one space, and blocks are joined by two line feeds. Null or
    empty html gives an empty text. Pages with a null or odd url share one
    host. Other columns are dropped; an empty table gives an empty result.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    templates = stored(site_templates(pages.select("host", "html")), "templates")
    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.join(templates, "host", "left").select("page_id", "url", "html", "template", "around")
            .mapInArrow(_page_texts, f"page_id {kind}, url string, text string"))
