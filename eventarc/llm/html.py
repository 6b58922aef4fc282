"""Main text of web pages, found by what the pages of a host have in common.

Each page is cut into blocks of text. A block's container is named by its
generalised path: tags and classes from the root down, digits replaced. Every
page votes for the container that holds most of its text outside links, Spark
counts the votes of each host, and each page is then extracted by the path
that its host agreed on.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventarc.llm.urls import url_host

_SKIPPED = r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)\b[^>]*+>.*?(?:</\1\s*>|$)"
_OTHER = r"<[!?/][^>]*+>"
_markup = re.compile(_SKIPPED + r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|" + _OTHER, re.S | re.I)
# For pages with a quote that never ends: the next > ends a tag, wherever it is.
_broken_markup = re.compile(_SKIPPED + r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|" + _OTHER, re.S | re.I)
_names = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)

#: Tags inside a line of text. All others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data dfn del em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that never hold article text.
LEFT_OUT = frozenset("nav header footer aside form head menu dialog".split())
#: Words in a class, id or role that mark what is no part of the article.
LEFT_OUT_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|nav\w*|menu\w*|breadcrumbs?"
    r"|header|masthead|footer|sidebar|aside|widget|related|share|social|comments?|replies|disqus|search|login|complementary|contentinfo)(?:$|[\s_-])", re.I)
#: A new element of these closes an open one of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that a self-closing one does not reach out of.
CONTAINERS = frozenset("div article section main ul ol dl table body blockquote td th".split())
#: A block start of these ends an open paragraph.
ENDS_PARAGRAPH = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 pre hr form header footer nav aside figure".split())
#: The article as its author marked it: never narrowed to a container inside.
ARTICLE = frozenset(("article", "main"))
#: Paths of up to this size in all are sent to every task.
MAX_BROADCAST_BYTES = 64 << 20
#: Tasks among which the pages of one host are spread if there are more paths.
HOST_PARTS = 64


def _marks(page: str) -> Iterator[re.Match]:
    """Tags, comments and elements without article text, in page order. At most one of them is looked for in vain up to the page's end."""
    markup, at = _markup, 0
    while (start := page.find("<", at)) >= 0:
        mark = markup.match(page, start)
        if mark:
            yield mark
            at = mark.end()
        elif not re.match(r"[a-zA-Z!?/]", page[start + 1:start + 2]):
            at = start + 1
        elif markup is _markup:
            markup = _broken_markup
        else:
            return


class PageBlocks:
    """The blocks of text of a page outside menus, forms and the like, in page order.

    Containers are numbered from 0, the page itself, each after the one around
    it. So the work grows with the length of the page, however deep its tags lie.
    """

    def __init__(self, page: str):
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.steps = [""]
        self.parents = [0]
        self.articles = [-1]  # the outermost article around a container, or -1
        self._inside: dict[tuple[int, str], int] = {}
        self._read(page)

    def _container(self, parent: int, step: str) -> int:
        found = self._inside.setdefault((parent, step), len(self.steps))
        if found == len(self.steps):
            self.steps.append(step)
            self.parents.append(parent)
            around = self.articles[parent]
            self.articles.append(found if around < 0 and step.partition(".")[0] in ARTICLE else around)
        return found

    def _read(self, page: str) -> None:
        open_tags: list[tuple[str, int, bool, int]] = [("", 0, False, -1)]  # tag, its container, left out, the last of CONTAINERS
        places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open
        texts: list[str] = []
        linked = at = 0

        def flush() -> None:
            nonlocal linked
            if texts:
                _, container, left_out, _ = open_tags[-1]
                text = "" if left_out else " ".join(html.unescape("".join(texts)).split())
                if text:
                    self.blocks.append((container, text, linked))
                texts.clear()
            linked = 0

        def close(last: int) -> None:
            if any(tag not in INLINE for tag, *_ in open_tags[last:]):
                flush()
            for tag, *_ in open_tags[last:]:
                places[tag].pop()
            del open_tags[last:]

        def add(text: str) -> None:
            nonlocal linked
            texts.append(text)
            if places["a"]:
                linked += len(text)

        for mark in _marks(page):
            if mark.start() > at:
                add(page[at:mark.start()])
            at = mark.end()
            if not mark[3]:
                continue
            tag = mark[3].lower()
            if mark[2]:
                if places[tag]:
                    close(places[tag][-1])
                continue
            if tag not in INLINE:
                flush()
                closes = SELF_CLOSING.get(tag, frozenset()) | ({"p"} if tag in ENDS_PARAGRAPH else frozenset())
                last = max((places[own][-1] for own in closes if places[own]), default=-1)
                if last >= max(0, open_tags[-1][3]):
                    close(last)
            elif tag == "br":
                add(" ")
            if tag not in VOID and not mark[4].endswith("/"):
                names = " ".join(a or b or c for a, b, c in _names.findall(mark[4])) if mark[4] else ""
                step = ".".join([tag, *sorted(set(re.sub(r"\d+", "0", names.lower()).split()))]).replace("/", "|") if names else tag
                _, container, left_out, holder = open_tags[-1]
                left_out = left_out or tag in LEFT_OUT or bool(names and tag not in ("html", "body") and LEFT_OUT_WORDS.search(names))
                places[tag].append(len(open_tags))
                open_tags.append((tag, container if tag in INLINE or tag == "p" else self._container(container, step), left_out,
                                  len(open_tags) if tag in CONTAINERS else holder))
        if at < len(page):
            add(page[at:])
        flush()

    def best(self) -> int | None:
        """The container whose own blocks hold most text outside links, the first of equal ones; parts of an article count for the article."""
        weights: Counter = Counter()
        for container, text, linked in self.blocks:
            article = self.articles[container]
            weights[container if article < 0 else article] += max(0, len(text) - 2 * linked) + 1
        return min(weights, key=lambda container: (-weights[container], container)) if weights else None

    def path(self, container: int | None) -> str | None:
        """The steps from the page down to a container."""
        if container is None:
            return None
        steps = []
        while container:
            steps.append(self.steps[container])
            container = self.parents[container]
        return "/".join(reversed(steps))

    def at_path(self, path: str | None) -> int | None:
        """The container at a path, None if the page has none there."""
        container: int | None = 0 if path else None
        for step in path.split("/") if path else ():
            container = self._inside.get((container, step))
            if container is None:
                break
        return container

    def text(self, top: int | None) -> str:
        """The blocks of a container and of all inside it, joined by one space. Of the page itself, only those in no container."""
        if top is None:
            return ""
        inside = [False] * len(self.steps)
        inside[top] = True
        for container in range(top + 1, len(inside) if top else 0):
            inside[container] = inside[self.parents[container]]
        return " ".join(text for container, text, _ in self.blocks if inside[container])


def main_text(page: str, path: str | None) -> str:
    """The text under ``path``, or under the page's own best container if that is empty."""
    blocks = PageBlocks(page)
    return blocks.text(blocks.at_path(path)) or blocks.text(blocks.best())


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` with ``text``: the main text, empty if there is none.

    A page without its host's container is extracted by its own best one. Null
    pages have no text; pages without a host form one site. A column of that
    name is replaced.
    """
    host = F.coalesce(url_host(F.col(url_col)), F.lit(""))
    page = F.coalesce(F.col(html_col), F.lit(""))

    @F.pandas_udf("string")
    def vote(batch: pd.Series) -> pd.Series:
        return pd.Series([blocks.path(blocks.best()) for blocks in map(PageBlocks, batch)], dtype=object)

    @F.pandas_udf("string")
    def extract(batch: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(*pair) for pair in zip(batch, paths)], dtype=object)

    votes = pages.select(host.alias("host"), vote(page).alias("path")).where("path is not null").groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")).checkpoint()
    # Only the paths travel to the pages. Too many for that: each host's pages are spread over several tasks.
    size = winners.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 32)).first()[0] or 0
    n_parts = 1 if size <= MAX_BROADCAST_BYTES else HOST_PARTS
    part = F.pmod(F.xxhash64(page), F.lit(n_parts))
    found = winners.select("host", "path", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1).cast("long"))).alias("part")).select(
        F.struct("host", "part").alias("site"), "path")
    rows = pages.select(F.struct("*").alias("page"), page.alias("html"), F.struct(host.alias("host"), part.alias("part")).alias("own_site"))
    joined = rows.join(F.broadcast(found) if n_parts == 1 else found, F.col("own_site") == F.col("site"), "left")
    kept = [F.col("page")[name].alias(name) for name in pages.columns if name != "text"]
    return joined.select(*kept, extract("html", "path").alias("text"))
