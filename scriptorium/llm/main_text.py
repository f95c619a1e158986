"""Extracting a page's main text with wrappers induced from the pages of its host.

Each page becomes a small tree in which repeated siblings share one node.  The trees of a host's pages
are aligned with the host's most common tree by simple tree matching.  A node whose text is the
same on all pages is part of the host's template; nodes whose text varies are slots for content.  In an
article or main element only headings and labels stay although all pages have them.  Menus, adverts and the like vary too, so page furniture is also
recognised by its markup.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.tables import join_groups, stored
from scriptorium.llm.wordhash import slices

#: A node counts as template text when it says the same on at least so many different pages of a host.
TEMPLATE_PAGES = 5

#: Elements that never hold main text.
UNSEEN = "script style template noscript svg iframe object title select button textarea"
#: Elements and class, id or role words that mark page furniture.
FURNITURE_TAGS = set("nav footer aside dialog menu".split())
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "popup promo recommended related reply replies respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Words that say where or how something stands; a name of these and of words for furniture only means furniture.
NEUTRAL_WORDS = set(
    "area bar block bottom box buttons container form icons inner item items left links list main middle outer page post posts "
    "primary right row secondary section signup site slot top unit wrap wrapper".split())
#: With these words a header is that of an article, with its title.
ARTICLE_WORDS = {"post", "entry", "article", "content", "story"}
#: Inline elements with these words are adverts within a line.
ADVERT_WORDS = set("ad ads advert adverts advertisement promo sponsor sponsored".split())
#: Words for readers' comments.
REPLY_WORDS = set("comment comments disqus replies respond".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that name what follows, as "Ingredients" does in every recipe; in an article they are never template.
LABELS = HEADINGS | set("caption dt figcaption legend summary th".split())
#: Words for articles beside the main one.  On an article, others tell of its layout, as in "post with-sidebar".
SIDE_ARTICLE_WORDS = set("ad advert advertisement comment promo recommended related reply sponsored".split())
#: Elements that are part of a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr br input".split())
#: An opening tag ends these open elements.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
VOID = set("area base col embed hr link meta param source track".split())

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?![^\s/>])(?>=\s*\"[^\"]*\"|=\s*'[^']*'|/(?!>)|[^/>])*+/>"
    r"|<(?P<unseen>" + UNSEEN.replace(" ", "|") + r")(?![^\s/>])[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>", re.S | re.I)
_MARKS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def furniture_words(names: str) -> set[str]:
    """Words for page furniture in names that mean nothing else, as "site-header" but not "share-price"."""
    found = set()
    for name in names.split():
        words = {word.lower() for word in _WORDS.findall(name)}
        if words <= FURNITURE_WORDS | NEUTRAL_WORDS and not ("header" in words and words & ARTICLE_WORDS):
            found |= words & FURNITURE_WORDS
    return found


class _Node:
    __slots__ = ("article", "children", "furniture", "label", "main", "named", "number", "tag")

    def __init__(self, number: int, tag: str, label: str, furniture: bool = False, named: int = 0, main: bool = False,
                 article: bool = False):
        self.number, self.tag, self.label = number, tag, label
        self.furniture, self.named = furniture, named  # by its element; by a word or as a form (2: for side articles)
        self.main, self.article = main, article  # in an article or main element; in an article
        self.children: list[_Node] = []

    def shape(self) -> list:
        return [self.label, *(child.shape() for child in self.children)]


def read_page(source: str) -> tuple[_Node, list[tuple[_Node, str]]]:
    """The tree of a page and its blocks of text in page order, each with its node.

    What is in furniture is furniture too.  A wrapper that holds an article or main element is none, whatever its class
    says.  Comments and teasers do not count for this: articles inside an article or, after the first, in a list of such.
    """
    root = _Node(0, "", "")
    nodes, blocks, stack, text, position, found = 1, [], [root], [], 0, False
    advert, inside = "", 0  # the inline element that holds an advert, and how many of its kind are open

    def flush() -> None:
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                blocks.append((stack[-1], block))
            text.clear()

    for token in _TOKENS.finditer(source):
        if token.start() > position and not inside:
            text.append(source[position:token.start()])
        position = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif inside:
                inside += (tag == advert) * (-1 if token["close"] else 1)
            elif token["attributes"] and tag not in ("img", "wbr", "input"):
                names = " ".join("".join(value) for _, *value in _MARKS.findall(token["attributes"]))
                if furniture_words(names) & ADVERT_WORDS:
                    advert, inside = tag, 1
            continue
        inside = 0
        flush()
        if token["close"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in VOID:
            continue
        ends = ENDS.get(tag, {"p"})
        while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in ends):
            stack.pop()
        parent = stack[-1]
        named_by = [(name.lower(), "".join(value)) for name, *value in _MARKS.findall(token["attributes"])]
        marks = " ".join(value for _, value in named_by if value)
        label = f"{tag} {re.sub(r'[0-9]+', '', marks)}".strip()
        if parent.children and parent.children[-1].label == label:
            stack.append(parent.children[-1])
            continue
        if tag in HEADINGS or tag in ("html", "body", "main"):
            words = set()
        else:
            words = furniture_words(" ".join(value for name, value in named_by if name != "id" or tag != "section"))
            if tag == "section":  # its id is a target for links, and often a word of its heading
                words |= furniture_words(" ".join(value for name, value in named_by if name == "id")) & REPLY_WORDS
        if tag == "article":
            words &= SIDE_ARTICLE_WORDS
        elif parent.main:
            words.discard("header")  # that of the article, with its title
        named = 2 if words & SIDE_ARTICLE_WORDS else int(tag == "form" or bool(words & FURNITURE_WORDS))
        own = tag == "article" and not (named or parent.article or any(above.furniture or found and above.named == 2 for above in stack))
        if own or tag == "main":
            found |= own
            for above in stack:
                above.named = 0
        node = _Node(nodes, tag, label, tag in FURNITURE_TAGS or tag == "header" and not parent.main, named,
                     parent.main or tag in ("article", "main"), parent.article or tag == "article")
        nodes += 1
        parent.children.append(node)
        stack.append(node)
    text.append(source[position:])
    flush()
    stack = [root]
    while stack:
        node = stack.pop()
        node.furniture |= node.named > 0
        for child in node.children:
            child.furniture |= node.furniture and child.tag != "main"
            stack.append(child)
    return root, blocks


def main_blocks(blocks: list[tuple[_Node, str]]) -> list[tuple[_Node, str]]:
    """Blocks outside page furniture; if some are in an article or main element, only those."""
    candidates = [(node, block) for node, block in blocks if not node.furniture]
    return [(node, block) for node, block in candidates if node.main] or candidates


def match_trees(page: list, reference: list) -> dict[int, int]:
    """Simple tree matching: pairs of nodes, numbered in the order in which they open.

    Matched nodes have equal labels and matched parents and keep their order; the number of pairs is maximal.
    """
    def size(tree: list) -> int:
        return 1 + sum(map(size, tree[1:]))

    def match(a: list, b: list, at_a: int, at_b: int) -> list[tuple[int, int]]:
        if a[0] != b[0]:
            return []
        starts_a = np.cumsum([at_a + 1, *map(size, a[1:])]).tolist()
        starts_b = np.cumsum([at_b + 1, *map(size, b[1:])]).tolist()
        above: list[list[tuple[int, int]]] = [[] for _ in range(len(b))]
        for child_a, start_a in zip(a[1:], starts_a):
            row = [[]]
            for place, (child_b, start_b) in enumerate(zip(b[1:], starts_b)):
                both = match(child_a, child_b, start_a, start_b)
                row.append(max(above[place] + both, above[place + 1], row[place], key=len) if both
                           else max(above[place + 1], row[place], key=len))
            above = row
        return [(at_a, at_b), *above[-1]]

    return dict(match(page, reference, 0, 0))


@lru_cache(maxsize=20_000)
def _aligned(page: str, reference: str) -> dict[int, int]:
    return match_trees(json.loads(page), json.loads(reference))


def _preorder(root: _Node) -> dict[int, int]:
    """Node numbers in the order of the finished tree."""
    order, stack = {}, [root]
    while stack:
        node = stack.pop()
        order[node.number] = len(order)
        stack.extend(reversed(node.children))
    return order


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page with text outside page furniture: its tree, the nodes with text, their texts."""
    for batch in slices(batches, "html"):
        rows = []
        for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            root, blocks = read_page(source or "")
            kept = main_blocks(blocks)
            if not kept:
                continue
            order, said = _preorder(root), {}
            for node, block in kept:
                said.setdefault(order[node.number], []).append(block)
            rows.append((host, json.dumps(root.shape()), list(said), ["\n".join(texts) for texts in said.values()]))
        hosts, shapes, slots, values = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(shapes, pa.string()), pa.array(slots, pa.list_(pa.int32())),
                                          pa.array(values, pa.list_(pa.string()))], names=["host", "shape", "slots", "values"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page tree's node by the reference tree's; unmatched nodes go."""
    for batch in batches:
        slots = [_aligned(shape, reference).get(slot) for shape, reference, slot in
                 zip(*(batch.column(name).to_pylist() for name in ("shape", "reference", "slot")))]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("reference"), pa.array(slots, pa.int32()),
                                          *(batch.column(name) for name in ("low", "high", "pages"))],
                                         names=["host", "reference", "slot", "low", "high", "pages"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Template nodes of every host that has any: ``host, reference`` (its tree) and ``template`` (node numbers).

    ``pages`` has columns ``host`` and ``html``.  A host's reference is the tree that most of its pages have.  Pages
    with the same text count once.  Nodes count as template only beside others that vary.
    """
    spark = pages.sparkSession
    said = pages.mapInArrow(_survey, "host string, shape string, slots array<int>, values array<string>").select(
        "host", F.xxhash64("values").alias("content"), "shape",
        F.arrays_zip("slots", F.transform("values", lambda value: F.xxhash64(value)).alias("hashes")).alias("nodes"))
    different = said.groupBy("host", "content").agg(F.min(F.struct("shape", "nodes")).alias("page"))
    nodes = different.select("host", "page.shape", F.inline("page.nodes").alias("slot", "value"))
    seen = stored(spark, nodes.groupBy("host", "shape", "slot").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("pages")), "page_trees")
    common = F.max(F.struct("pages", "shape"))["shape"].alias("reference")
    aligned = (join_groups(seen, ["host"], [common], F.concat("shape", "slot"))
               .select("host", "reference", "shape", "slot", "low", "high", "pages")
               .mapInArrow(_align, "host string, reference string, slot int, low long, high long, pages long")
               .filter("slot is not null").groupBy("host", "reference", "slot")
               .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("pages").alias("pages")))
    constant = (F.col("low") == F.col("high")) & (F.col("pages") >= TEMPLATE_PAGES)
    return stored(spark, aligned.groupBy("host", "reference")
                  .agg(F.collect_set(F.when(constant, F.col("slot"))).alias("template"), F.max((F.col("low") != F.col("high"))).alias("varies"))
                  .filter((F.size("template") > 0) & F.col("varies")).drop("varies"), "host_wrappers")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = []
        for source, reference, template in zip(*(batch.column(name).to_pylist() for name in ("html", "reference", "template"))):
            root, blocks = read_page(source or "")
            kept = main_blocks(blocks)
            if template and kept:
                order, pairs, gone = _preorder(root), _aligned(json.dumps(root.shape()), reference), set(template)
                kept = [(node, block) for node, block in kept
                        if node.main and node.tag in LABELS or pairs.get(order[node.number]) not in gone]
            texts.append("\n".join(block for _, block in kept))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by a newline in page order.  Null, empty and text-free pages give an empty text, an empty table an empty table; pages
    without a readable url form one host; repeated rows give one row each.  ``pages`` is read twice.
    """
    chosen = pages.select(F.col(f"`{id_column}`").alias("page_id"), F.col(f"`{url_column}`").alias("url"),
                          F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url_column}`"), F.lit("")), r"^\w+://([^/?#:]*)", 1)).alias("host"),
                          F.col(f"`{html_column}`").alias("html"))
    wrapped = chosen.join(induce_wrappers(chosen.select("host", "html")), "host", "left")
    return wrapped.select("page_id", "url", "html", "reference", "template").mapInArrow(
        _extract, T.StructType([chosen.schema["page_id"], chosen.schema["url"], T.StructField("text", T.StringType())]))
