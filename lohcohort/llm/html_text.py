"""Main text of web pages, from the container that the pages of a host agree on.

Each page finds the container that holds its whole article outside menus, notices, adverts
and the like, and votes for it, named by its path of tags and classes without digits. Spark
adds up the votes by host. Pages are then read again with their host's winning path, which
leaves out what only single pages have around their article; a page where that path does
not hold nearly all of the article uses its own.

Menus and the like are known by their tag, role or class. Such a mark can also stand on a
wrapper around the whole page ("has-sidebar"), so marks are judged once the page is read:
one that hides the page's article is ignored. On pages without an article or main element,
containers are scored by how much of their text is links; those that are mostly links go.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.llm.storage import keep

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
SKIPPED_TAGS = frozenset("head script style template noscript button select textarea iframe object svg math dialog menu".split())
#: Elements that hold none unless the page's article is inside; a header also may be that of an article.
MARKED_TAGS = frozenset("nav footer aside header".split())
ARTICLES = ("article", "main")
SKIPPED_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert form menu".split())
#: Words in a class or id that mark menus, notices, adverts and reader comments.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent gdpr notice popup modal overlay nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar widget footer masthead comment comments disqus respond share sharing social related recommended newsletter "
    "subscribe subscription login signup pagination pager legal copyright colophon".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li "
    "main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
CONTAINERS = frozenset("article body div main section table".split())
#: A starting element on the left ends an open one on the right, up to its container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS_OPEN = CONTAINERS | {"ul", "ol", "dl", "td", "th", "blockquote"}
#: Articles with this share of a page's text are all of its main text; so is a marked container with it.
SHARE = 0.8
#: A host's path counts on pages where it holds this share of the article.
NEARLY_ALL = 0.95

#: A container with this share of its text in links is a list of links.
LINKED = 0.5

#: The open elements around a text that are marked or articles: number, tag, whether marked.
Around = tuple[tuple[int, str, bool], ...]


def _words(value: str | None) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value or "").lower())


class Page(HTMLParser):
    """Text blocks of a page in order, each with the path of its containers."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str | None, bool, Around]] = []  # tag, name as a container, skipped, around
        self.read: list[tuple[tuple[str, ...], list[tuple[Around, str, bool]]]] = []
        self.text: list[tuple[Around, str, bool]] = []  # around, text, whether in a link
        self.links = 0
        self.elements = 0
        self.feed(html)
        self.close()
        self._end_block()
        held: Counter[Around] = Counter()
        for _, parts in self.read:
            for around, text, _ in parts:
                held[around] += len(text.strip())
        ignored = self._ignored_marks(held)
        shown = {around for around in held if all(number in ignored for number, _, marked in around if marked)}
        join = lambda texts: " ".join("".join(texts).split())
        texts = ((path, join([text for around, text, _ in parts if around in shown])) for path, parts in self.read)
        self.blocks = [(path, text) for path, text in texts if text]
        if not any(name.split(".")[0] in ARTICLES for path in {path for path, _ in self.blocks} for name in path):
            linked = ((path, join([text for around, text, linked in parts if linked and around in shown])) for path, parts in self.read)
            self.blocks = self._without_link_lists(self.blocks, [(path, text) for path, text in linked if text])

    def _end_block(self) -> None:
        if self.text:
            self.read.append((tuple(name for _, name, _, _ in self.open if name), self.text))
        self.text = []

    @staticmethod
    def _without_link_lists(blocks: list[tuple[tuple[str, ...], str]], links: list[tuple[tuple[str, ...], str]]) -> list[tuple[tuple[str, ...], str]]:
        """The blocks outside containers whose text is mostly ``links``; all of them if none is left."""
        numbers: dict[tuple[int, str], int] = {}

        def containers(path: tuple[str, ...]) -> list[int]:
            around = [-1]
            for name in path:
                around.append(numbers.setdefault((around[-1], name), len(numbers)))
            return around[1:]

        size, linked = Counter(), Counter()
        for counts, texts in ((size, blocks), (linked, links)):
            for path, text in texts:
                for number in containers(path):
                    counts[number] += len(text)
        lists = {number for number, n in linked.items() if n >= LINKED * size[number]}
        return [block for block in blocks if lists.isdisjoint(containers(block[0]))] or blocks

    @staticmethod
    def _ignored_marks(held: Counter[Around]) -> set[int]:
        """Marked elements that hide the page's article: a main element, or more text than is unmarked."""
        unmarked = {around: n for around, n in held.items() if n and not any(marked for _, _, marked in around)}
        plain = sum(unmarked.values())
        inside = lambda around, tags: max((i for i, (_, tag, _) in enumerate(around) if tag in tags), default=-1)
        marks = lambda around: {number for number, _, marked in around if marked}
        hidden = [(n, around[: inside(around, ARTICLES) + 1]) for around, n in held.items() if n and marks(around[: inside(around, ARTICLES) + 1])]
        if hidden:
            n, around = max(hidden)
            if n > plain or inside(around, ("main",)) >= 0:
                return marks(around)
        # Without a hidden article, a mark within the article (or page) that leaves next to nothing of it.
        scope = next((tag for tag in ARTICLES if any(inside(around, (tag,)) >= 0 for around in unmarked)), None)
        within = [
            (n, around) for around, n in held.items()
            if marks(around) and not any(tag in MARKED_TAGS for _, tag, _ in around) and (scope is None or inside(around, (scope,)) >= 0)
        ]
        n, around = max(within, default=(0, ()))
        return marks(around) if n and n >= SHARE * (n + plain) else set()

    def _marked(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in ("html", "body", *ARTICLES):
            return False
        if tag in MARKED_TAGS and not (tag == "header" and any(open_tag in ARTICLES for open_tag, *_ in self.open)):
            return True
        if not attributes:
            return tag == "form"
        names = SKIPPED_NAMES.intersection(_words(attributes.get("class")) + _words(attributes.get("id")))
        return tag == "form" or bool(names) or attributes.get("role") in SKIPPED_ROLES

    def _close(self, depth: int) -> None:
        if any(x[0] in BLOCKS for x in self.open[depth:]):
            self._end_block()
        self.links -= sum(x[0] == "a" for x in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")
        ended = {"p"} if tag in BLOCKS else ENDS.get(tag, set())
        ended = ended | ENDS.get(tag, set())
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in ended:
                self._close(depth)
                break
            if self.open[depth][0] in KEEPS_OPEN and self.open[depth][0] not in ended:
                break
        if tag in VOID:
            return
        attributes = dict(attrs)
        _, _, skipped, around = self.open[-1] if self.open else ("", None, False, ())
        skipped = skipped or tag in SKIPPED_TAGS or "hidden" in attributes and tag not in ("html", "body", *ARTICLES)
        marked = self._marked(tag, attributes)
        if marked or tag in ARTICLES:
            self.elements += 1
            around = (*around, (self.elements, tag, marked))
        name = None
        if tag in CONTAINERS:
            name = ".".join([tag, *sorted(set(re.sub(r"\d+", "", attributes.get("class") or "").split()))])
        self.links += tag == "a"
        self.open.append((tag, name, skipped, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append((self.open[-1][3] if self.open else (), data, self.links > 0))


def best_path(page: Page) -> tuple[str, ...]:
    """The container path that holds the page's whole article; empty without text or container.

    That is the outermost article or main element, or what holds all of several, if most of
    the page's text is in them, and else the container of all text.
    """
    total = sum(len(text) for _, text in page.blocks)
    found: Counter[tuple[str, ...]] = Counter()
    for path, text in page.blocks:
        depth = next((i for i, name in enumerate(path, 1) if name.split(".")[0] in ARTICLES), None)
        if depth:
            found[path[:depth]] += len(text)
    paths = list(found) if found and found.total() >= SHARE * total else [path for path, _ in page.blocks]
    return tuple(os.path.commonprefix(paths))


def main_text(page: Page, host_path: str | None) -> str:
    """The blocks below the host's path, or below the page's own where that misses some of the article."""
    below = lambda path: [text for own, text in page.blocks if own[: len(path)] == path]
    own, of_host = below(best_path(page)), below(tuple((host_path or "").split(" ")))
    return "\n\n".join(of_host if sum(map(len, of_host)) >= NEARLY_ALL * sum(map(len, own)) else own)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``path``, the container path most of its pages vote for."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: Counter[tuple[str | None, str]] = Counter()
            for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path := best_path(Page(html or "")):
                    votes[host, " ".join(path)] += 1
            hosts, paths = zip(*votes, strict=True) if votes else ((), ())
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.int64())], names=["host", "path", "n"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, n long")
    totals = votes.groupBy("host", "path").agg(F.sum("n").alias("n"))
    return totals.groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("path"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page (``page_id``, ``url``, ``html``).

    Null or empty pages give an empty text; pages without a url vote together; repeated
    rows are read each; an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), "html")
    winners = keep(host_paths(hosted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(Page(html or ""), path) for html, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    return hosted.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extract(spark.read.parquet(f"{tables}/pages.parquet"))
