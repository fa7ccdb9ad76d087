"""Main text of web pages by a site style tree.

The distinct pages of a host are merged into one tree.  A node is a path of elements, each with its tag and class.
An inner node matters if its children vary between pages (presentation), and a node with text if
pages don't repeat the text (content); both are entropies to the base of the node's number of pages.
A branch's importance is the mean over its nodes, lower nodes counting less.  Branches in which
everything has low importance are cut from each page, and so are elements whose tag or class names a
part that is never main text.
(L. Yi, B. Liu and X. Li, Eliminating Noisy Information in Web Pages, 2003.)
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltide.llm.text import text_bytes
from voltide.session import stored

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements without an end tag.
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
_RAW = set("script style textarea title noscript iframe template svg".split())
#: Elements that begin and end a block of text.
_BLOCKS = set("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: An open element of the second kind ends where one of the first begins.
_CLOSES = {**dict.fromkeys(_BLOCKS - {"li", "td", "th", "tr", "dt", "dd"}, {"p"}), "li": {"li", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}
#: Elements that such an implied end never passes.
_SCOPES = set("article aside body div dl form main nav ol section table ul".split())
#: Elements that are never main text; header only outside an article.
_NEVER = set("aside button dialog footer head header menu nav select".split()) | _RAW
#: Elements that hold one text: within an article, one that every page repeats, such as a heading, belongs to it.
_SINGLE = set("caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
#: Elements deeper than this stand beside each other, as in browsers.
_DEEPEST = 512
#: Names in a class, id or role of what is never main text, however long it is.
_OTHERS = set("ad ads advert adverts advertisement advertisements advertising comment comments cookie cookies disqus newsletter popup promo promoted "
              "promotion promotions related share sharing social sponsor sponsored sponsors subscribe".split())
#: Names of parts around the text.  They and forms only mark an element: whole pages stand in wrappers with such names.
_AROUND = set("banner breadcrumb breadcrumbs contentinfo footer masthead menu modal nav navbar navigation notice search sidebar toolbar widget".split())
#: What may stand beside these in a name such as comment-list; share-price or job-search name something else.
_NEUTRAL = set("area articles bar block bottom box button buttons consent container count div feed form header icons inner item items left link links list "
               "main module outer panel post posts primary right row secondary section site slot stories thread top unit wrap wrapper zone".split())


@lru_cache(10_000)
def _named(names: str) -> set[str]:
    """The names of other parts than main text among an element's names."""
    found = set()
    for name in names.lower().split():
        parts = {p for p in re.split(r"[_-]+", name) if not p.isdigit()}
        if parts <= _OTHERS | _AROUND | _NEUTRAL:
            found |= parts - _NEUTRAL
    return found


#: Depth by depth, how much less a lower node counts.
_LESS = 0.9


class Page:
    """Text blocks of a page with the nodes that they stand under."""

    def __init__(self, source: str):
        #: Each node's path hash, its ancestors' with itself last, and its children's tags.
        self.nodes: dict[int, tuple[list[int], list[str]]] = {}
        #: Text, path hashes from the root, whether in an article, whether under an element that is never main text,
        #: and the numbers of the marked elements around it: those outside its article, and the others.
        self.blocks: list[tuple[str, list[int], bool, bool, tuple[int, ...], tuple[int, ...]]] = []
        self._stack: list[tuple[str, int, bool, bool, tuple[int, ...], tuple[int, ...]]] = [("", 0, False, False, (), ())]
        self._marks = 0
        self._single: set[int] = set()
        self._text: list[str] = []
        at = 0
        while match := _TOKEN.search(source, at):
            if match.start() > at:
                self._text.append(source[at:match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if match[1]:
                self._close(tag)
            elif tag in _RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            else:
                self._open(tag, match[3])
        self._text.append(source[at:])
        self._flush()

    def _flush(self) -> None:
        if self._text:
            if text := " ".join(html.unescape("".join(self._text)).split()):
                self.blocks.append((text, [s[1] for s in self._stack[1:]], *self._stack[-1][2:]))
            self._text = []

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._flush()
        elif tag == "br":
            self._text.append(" ")
        if ends := _CLOSES.get(tag):
            for i in range(len(self._stack) - 1, 0, -1):
                if self._stack[i][0] in ends:
                    del self._stack[i:]
                    break
                if self._stack[i][0] in _SCOPES:
                    break
        if tag in _EMPTY:
            return
        if len(self._stack) > _DEEPEST:
            self._stack.pop()
        names = " ".join(a or b or c for a, b, c in _CLASS.findall(attributes)) if attributes else ""
        _, above, article, never, outside, marks = self._stack[-1]
        parts = _named(names) if names and tag not in ("html", "body") else ()
        noise = bool(parts)
        if tag in ("article", "main"):
            article = True
            if tag == "main" or not noise:
                outside, marks = outside + marks, ()
        elif tag == "form" or noise:
            self._marks += 1
            marks += (self._marks,)
        never = never or not _OTHERS.isdisjoint(parts) or tag in _NEVER and not (tag == "header" and article)
        node = xxhash.xxh64_intdigest(f"{above}/{tag}.{names}") >> 1
        if above not in self.nodes:
            self.nodes[above] = [s[1] for s in self._stack], []
        self.nodes[above][1].append(tag)
        self._stack.append((tag, node, article, never, outside, marks))
        if node not in self.nodes:
            self.nodes[node] = [s[1] for s in self._stack], []
        if tag in _SINGLE:
            self._single.add(node)

    def _close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._flush()
        for i in range(len(self._stack) - 1, 0, -1):
            if self._stack[i][0] == tag:
                del self._stack[i:]
                return

    def _unmarked(self) -> list[tuple[str, list[int], bool]]:
        """Text, path and whether in an article, of the blocks that no tag or name takes out.

        An article or main element clears the marks around it, unless another one has none: then it is a
        comment or a teaser.  Without such another one, a mark on most of the page's text doesn't count either.
        """
        blocks = [(text, path, article, outside, marks) for text, path, article, never, outside, marks in self.blocks if not never]
        if any(article and not outside and not marks for _, _, article, outside, marks in blocks):
            return [b[:3] for b in blocks if not b[3] and not b[4]]
        sizes = Counter()
        for text, _, _, outside, marks in blocks:
            sizes.update(dict.fromkeys(outside + marks, len(text)))
        half = sum(len(b[0]) for b in blocks) / 2
        return [b[:3] for b in blocks if all(sizes[m] > half for m in b[4])]

    def main_text(self, cut: set[int]) -> str:
        """The blocks that stand under no cut node.

        Within an article, only branches that may hold several texts are cut.  One of which nothing would be left stays whole.
        """
        blocks = [(text, [n for n in path if n not in self._single] if article else path, article) for text, path, article in self._unmarked()]
        whole = not any(article and cut.isdisjoint(path) for _, path, article in blocks)
        return "\n\n".join(text for text, path, article in blocks if article and whole or cut.isdisjoint(path))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host's nodes, their children (presentation) and texts (content), counted by page."""
    for batch in batches:
        counts, paths = Counter(), {}
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page, texts = Page(source.decode(errors="replace")), {}
            for text, path, *_ in page.blocks:
                texts.setdefault(path[-1] if path else 0, []).append(text)
            for node, (path, children) in page.nodes.items():
                if found := texts.get(node):
                    counts.update((host, node, True, xxhash.xxh64_intdigest(t) >> 1) for t in set(found))
                else:
                    counts[host, node, False, xxhash.xxh64_intdigest(" ".join(children)) >> 1] += 1
                paths[host, node] = path
        rows = [(*k, n, paths[k[:2]]) for k, n in counts.items()]
        if rows:
            kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["host", "node", "content", "feature", "n", "path"])


def unimportant_nodes(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Each host's branches below the importance threshold: (host, cut), from pages (host, html)."""
    # Copies of a page say nothing about what a site repeats.
    distinct = pages.select("host", text_bytes("html").alias("html")).withColumn("page", F.xxhash64("html")).dropDuplicates(["host", "page"])
    features = (distinct.select("host", "html")
                .mapInArrow(_features, "host string, node long, content boolean, feature long, n long, path array<long>")
                .groupBy("host", "node", "content", "feature", "path").agg(F.sum("n").alias("n")))
    # With n of m occurrences, a text adds n/m times 1 - log n / log m, and a row of children n/m times log(m/n) / log m.
    nodes = (features.groupBy("host", "node", "path").agg(F.sum("n").alias("m"), F.sum(F.expr("n * ln(n)")).alias("spread"))
             .withColumn("importance", F.expr("if(m > 1, 1 - spread / (m * ln(m)), 1.0)")))
    branches = nodes.select("host", "m", "importance", F.size("path").alias("depth"), F.posexplode("path").alias("at", "branch")) \
        .withColumn("weight", F.col("m") * F.pow(F.lit(_LESS), F.col("depth") - 1 - F.col("at")))
    importance = branches.groupBy("host", "branch").agg((F.sum(F.expr("weight * importance")) / F.sum("weight")).alias("importance"))
    # A branch is only cut as a whole if nothing in it is important.
    most = (nodes.select("host", "path", F.col("node").alias("branch")).join(importance, ["host", "branch"])
            .select("host", "importance", F.explode("path").alias("branch"))
            .groupBy("host", "branch").agg(F.max("importance").alias("most")))
    return most.filter(F.col("most") < threshold).groupBy("host").agg(F.collect_list("branch").alias("cut"))


def host_of(url: str | Column) -> Column:
    """The host of a URL, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.try_parse_url(F.col(url) if isinstance(url, str) else url, F.lit("HOST"))), F.lit(""))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """The main text of every page: (key, url, text, n_chars).

    White space in a block becomes one space, and blocks are joined by an empty line; NULL pages and
    pages without main text give an empty text.  The join leaves the pages where they are
    while the list of cut branches is small enough to broadcast, which Spark decides by its size.
    """
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(source).alias("html"), host_of(url).alias("host"))
    cut = stored(unimportant_nodes(pages), "cut-branches")

    @F.pandas_udf("string")
    def main_text(sources: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([Page(s.decode(errors="replace")).main_text(set() if c is None else set(c)) for s, c in zip(sources, cuts)], dtype=object)

    return (pages.join(cut, "host", "left").select(F.col("key").alias(key), F.col("url").alias(url), main_text(text_bytes("html"), "cut").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
