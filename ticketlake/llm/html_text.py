"""The main text of web pages, without what their sites repeat on every page.

Each page is parsed once, into blocks of text and the element subtrees around
them. A subtree's hash covers its names and text; where most of the text is
links, as in a menu, only its names, since links vary from page to page. Spark
counts the hashes per host, and subtrees that recur on many pages of a host are
its template. What a template can't show, because a host has few pages or an
advert is new each time, goes by the names of elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.plans.storage import materialize

MANY_PAGES = 5
MANY_SHARE = 0.01
DEEPEST = 500  # elements nested deeper only add their text, as in browsers

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements whose text is no part of a page's text.
HIDDEN = frozenset("script style title template noscript iframe object svg canvas audio video select textarea button datalist".split())
#: Elements around an article, and words in the class, id or role of such elements.
AROUND = frozenset("nav footer aside form dialog menu".split())
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies discussion disqus footer form gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
ARTICLE = ("article", "main")
SUBTREES = frozenset("div section ul ol dl table center figure details header fieldset address".split()) | AROUND
#: Start tags that end an open element of the same kind: (elements they end, elements that stop the search).
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
PARSED = "blocks array<struct<text: string, around: boolean, within: array<long>>>, content long"


def hashed(*parts: str) -> str:
    return blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


class Element:
    __slots__ = ("article", "hash", "hidden", "label", "links", "name", "around", "parts", "size")

    def __init__(self, name: str, attrs: list[tuple[str, str | None]], within: Element | None) -> None:
        said = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(said.values())).lower())
        self.name, self.label = name, " ".join([name, *words])
        in_article = within is not None and within.article is not None
        self.article = (name if name in ARTICLE else None) or (within.article if within else None)
        header = name == "header" and not in_article  # an article's own header has its title
        self.around = name not in INLINE and name not in ("html", "body") and (name in AROUND or header or not AROUND_WORDS.isdisjoint(words))
        self.hidden = name in HIDDEN or (within is not None and within.hidden)
        self.parts: list[tuple[str, str]] = []  # hashes with text and without
        self.size = self.links = 0
        self.hash = None

    def close(self) -> tuple[str, str]:
        """Its hashes with text and, alike neighbours taken together, without."""
        names = [x for k, (_, x) in enumerate(self.parts) if x and (k == 0 or self.parts[k - 1][1] != x)]
        both = hashed(self.label, *[x for x, _ in self.parts]), hashed(self.label, *names)
        menu = self.article is None and self.size and self.links * 2 > self.size
        self.hash = int.from_bytes(bytes.fromhex(both[menu]), "big", signed=True)
        return both


class Page(HTMLParser):
    """Cuts a page into blocks of text, each with the elements that it is in."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.words, self.blocks = [Element("", [], None)], [], []
        self.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html))  # a tag cut off at the end is no text
        self.close()
        while self.open:
            self.leave()

    def handle_starttag(self, name: str, attrs: list) -> None:
        if name in VOID:
            self.handle_void(name)
            return
        if name not in INLINE:
            self.end_block()
            if name in ENDS:
                self.end_open(*ENDS[name])
            self.end_open({"p"}, SUBTREES)
        if len(self.open) < DEEPEST:
            self.open.append(Element(name, attrs, self.open[-1]))

    def handle_startendtag(self, name: str, attrs: list) -> None:
        self.handle_starttag(name, attrs)

    def handle_void(self, name: str) -> None:
        if name == "hr":
            self.end_block()
        elif name == "br":
            self.words.append(" ")

    def end_open(self, names: set[str], stops: set[str]) -> None:
        """End the innermost open element of these names, if nothing that contains blocks lies between."""
        for k in range(len(self.open) - 1, 0, -1):
            name = self.open[k].name
            if name in names:
                while len(self.open) > k:
                    self.leave()
                return
            if name in stops or name in ARTICLE:
                return

    def handle_endtag(self, name: str) -> None:
        if name not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].name == name:
                while len(self.open) > k:
                    self.leave()
                return
            if name in INLINE and self.open[k].name not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.words.append(data)
            if any(x.name == "a" for x in self.open[-3:]):
                self.open[-1].links += len(data.strip())

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            holder = next(x for x in reversed(self.open) if x.name not in INLINE)
            holder.parts.append((text, ""))
            holder.size += len(text)
            self.blocks.append((text, tuple(x for x in self.open if x.name not in INLINE)))

    def leave(self) -> None:
        if self.open[-1].name not in INLINE:
            self.end_block()
        done = self.open.pop()
        if self.open:
            up = self.open[-1]
            up.size, up.links = up.size + done.size, up.links + done.links
            if done.name in INLINE:
                up.parts += done.parts
            elif done.parts:
                up.parts.append(done.close())


def read_page(html: str) -> tuple[list[dict], int]:
    """Blocks of a page, and a hash that tells its content from that of other pages.

    An element that holds the article, or without one most of the text, is not
    around it, whatever its name: some sites wrap all of a page in a form."""
    page = Page(html)
    found = [x for x in page.blocks if any(e.name in ARTICLE for e in x[1])]
    clear = [x for x in found if not any(e.around for e in x[1])]
    total = sum(len(x[0]) for x in page.blocks)
    holds = {e for _, inside in clear or found for e in inside[: next(k for k, e in enumerate(inside) if e.name in ARTICLE) + 1]}
    if not found:
        holds = {e for _, inside in page.blocks for e in inside if e.size * 2 > total}
    blocks = []
    for text, inside in page.blocks:
        rest = [e for e in inside if e not in holds]
        within = {e.hash for e in rest if e.name in SUBTREES and e.hash is not None}
        blocks.append({"text": text, "around": any(e.around for e in rest), "within": sorted(within)})
    content = hashed(*[x["text"] for x in blocks if not x["around"]])
    return blocks, int.from_bytes(bytes.fromhex(content), "big", signed=True)


def parsed(pages: DataFrame) -> DataFrame:
    """page_id, url, host, blocks and content of each page."""
    kinds = pages.select("page_id", "url")
    schema = ", ".join(f"{x} {kinds.schema[x].dataType.simpleString()}" for x in kinds.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.struct([("text", pa.string()), ("around", pa.bool_()), ("within", pa.list_(pa.int64()))])
        for batch in batches:
            for k in range(0, batch.num_rows, 100):
                part = batch.slice(k, 100)
                blocks, content = zip(*[read_page(x.as_py() or "") for x in part["html"]], strict=True)
                columns = [part["page_id"], part["url"], pa.array(blocks, pa.list_(block)), pa.array(content, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "blocks", "content"])

    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1))
    return pages.select("page_id", "url", "html").mapInArrow(run, f"{schema}, {PARSED}").withColumn("host", F.nullif(host, F.lit("")))


def site_templates(pages: DataFrame) -> DataFrame:
    """Per host the hashes of subtrees that recur on many of its pages.

    A subtree counts once for pages with the same content, or the lists of an
    article that a site has many copies of would be taken for its template. As
    each is on a share of the host's pages, a host has few of them."""
    known = pages.where("host is not null")
    seen = known.select("host", "content", F.explode(F.array_distinct(F.flatten("blocks.within"))).alias("subtree")).distinct()
    counts = seen.groupBy("host", "subtree").agg(F.count("*").alias("n"))
    sizes = known.select("host", "content").distinct().groupBy("host").agg(F.greatest(F.lit(MANY_PAGES), F.count("*") * MANY_SHARE).alias("many"))
    return counts.join(sizes, "host").where("n >= many").groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: its blocks in order, joined by newlines.

    pages has page_id, url and html; other columns are ignored. Returns page_id,
    url, text and template_chars, the length of what went as part of the site's
    template. Markup, scripts, menus, adverts and the like are left out, character
    references decoded, and white space in a block is one space. A null or
    empty page has an empty text; pages without a host in their url share no
    template. Each row counts and is returned, repeated ones too.
    """
    pages = materialize(parsed(pages), "parsed")
    templates = materialize(site_templates(pages), "templates")
    found = pages.join(templates, "host", "left")
    recurs = lambda x: F.coalesce(F.arrays_overlap(x["within"], F.col("template")), F.lit(False))
    kept = F.filter("blocks", lambda x: ~x["around"] & ~recurs(x))
    removed = F.aggregate(F.filter("blocks", recurs), F.lit(0).cast("long"), lambda n, x: n + F.length(x["text"]))
    return found.select("page_id", "url", F.array_join(F.transform(kept, lambda x: x["text"]), "\n").alias("text"), removed.alias("template_chars"))
