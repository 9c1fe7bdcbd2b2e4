"""Main text of web pages.

A page is read as a flat run of text blocks.  Each block is described by its
word count and link density, those of its neighbours, and whether it is a
paragraph, in an article or in page furniture; a decision tree trained on a small labelled
table tells main text from the rest (after Kohlschütter et al., 2010).
"""

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.labelled_pages import LABELLED_PAGES

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                 r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+[^>]*)(?:>|\Z)", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: The words of a name such as top-menu, cookie_notice or shareButtons.
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)

#: Elements whose content is not text of the page.
UNREAD = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas",
          "select", "button", "textarea", "title"}
#: Of these, the ones that hold no tags.
RAW = {"script", "style", "textarea", "title", "iframe"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "br", "img"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog"}
ARTICLE = {"article", "main"}
PARAGRAPH = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption"}
#: Class, id and role names that mark page furniture, alone or with words for a place or part of the page.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "sponsor", "sponsored", "promo", "nav", "navbar",
    "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "sidebar", "aside", "complementary", "notice",
    "cookie", "cookies", "consent", "popup", "modal", "newsletter", "subscribe", "share", "social", "related",
    "comment", "comments", "reply", "replies", "disqus", "login", "search", "widget", "toolbar", "contentinfo",
}
PART_NAMES = {
    "top", "bottom", "left", "right", "main", "site", "page", "global", "primary", "secondary", "wrapper", "container", "inner",
    "outer", "box", "bar", "area", "section", "block", "list", "item", "items", "link", "links", "button", "buttons", "form",
    "icons", "posts", "stories", "articles", "slot", "unit", "text", "message", "overlay", "header", "mobile", "desktop",
}
FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "furniture", "paragraph", "article")


def _is_furniture(tag, attributes, in_article):
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    for names in NAMED.findall(attributes):
        for name in "".join(names).split():
            words = {w.lower() for w in NAME_WORD.findall(name)}
            if not words.isdisjoint(FURNITURE_NAMES) and words <= FURNITURE_NAMES | PART_NAMES:
                return True
    return False


def text_blocks(page):
    """(text, words, link density, furniture, paragraph, article) of each block with text, in page order.

    Character references are decoded and white space becomes single spaces.
    """
    blocks, parts, open_tags, counts = [], [], [], {}
    at, furniture, paragraph, article, link, unread = 0, False, False, False, False, False

    def end_block():
        text = " ".join("".join(t for t, _ in parts).split())
        if text:
            words = text.count(" ") + 1
            linked = sum(len(t.split()) for t, in_link in parts if in_link)
            blocks.append((text, words, min(1.0, linked / words), furniture, paragraph, article))
        parts.clear()

    def close(tag):
        while open_tags:
            name, *state = open_tags.pop()
            counts[name] -= 1
            if name == tag:
                return state

    while at < len(page):
        found = TAG.search(page, at)
        if not unread:
            parts.append((html.unescape(page[at:found.start() if found else len(page)]), link))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            parts.append((" ", link))
        if found[1]:
            if counts.get(tag):
                furniture, paragraph, article, link, unread = close(tag)
        elif tag not in EMPTY:
            if tag not in INLINE and counts.get("p"):
                furniture, paragraph, article, link, unread = close("p")
            open_tags.append((tag, furniture, paragraph, article, link, unread))
            counts[tag] = counts.get(tag, 0) + 1
            own = _is_furniture(tag, found[3], article)
            unread = unread or tag in UNREAD or bool(HIDDEN.search(found[3])) or own and tag in INLINE
            furniture, paragraph = furniture or own, paragraph or tag in PARAGRAPH
            article, link = article or tag in ARTICLE, link or tag == "a"
            if tag in RAW:
                ending = re.compile(rf"</{tag}", re.I).search(page, at)
                at = ending.start() if ending else len(page)
    end_block()
    return blocks


def block_features(blocks):
    """One row of ``FEATURES`` per block; beyond the page's ends lie blocks without words.

    The article feature is 1 inside an article, -1 outside on a page that has one, and 0 on pages without.
    """
    own = np.array([b[1:3] for b in blocks], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    flags = np.array([b[3:6] for b in blocks], dtype=float).reshape(-1, 3)
    if (flags[:, 2] > flags[:, 0]).any():
        flags[:, 2] = flags[:, 2] * 2 - 1
    return np.hstack([own, np.vstack([none, own])[:-1], np.vstack([own, none])[1:], flags])


def train_tree(features, labels, depth=9):
    """A binary decision tree that splits where the Gini impurity falls most.

    Inner nodes are (feature, threshold, tree for values up to it, tree for
    larger ones), leaves are True for main text.
    """
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share > 0.5)
    best = None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = features[:, feature] <= threshold
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, threshold, low
    if best is None:
        return bool(share > 0.5)
    _, feature, threshold, low = best
    return (feature, threshold, train_tree(features[low], labels[low], depth - 1),
            train_tree(features[~low], labels[~low], depth - 1))


def train_on_pages(labelled=LABELLED_PAGES):
    """Train on rows of (page, one 0 or 1 per text block)."""
    blocks = [text_blocks(page) for page, _ in labelled]
    for found, (page, labels) in zip(blocks, labelled):
        if len(found) != len(labels):
            raise ValueError(f"{len(labels)} labels for {len(found)} blocks in {page[:80]!r}")
    return train_tree(np.vstack([block_features(b) for b in blocks]),
                      np.array([int(x) for _, labels in labelled for x in labels], dtype=float))


def is_main(tree, features):
    """The tree's verdict for each row of features."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    feature, threshold, low, high = tree
    below = features[:, feature] <= threshold
    out = np.empty(len(features), bool)
    out[below], out[~below] = is_main(low, features[below]), is_main(high, features[~below])
    return out


def main_text(page, tree):
    """The page's main blocks joined by line breaks; a null page has none."""
    blocks = text_blocks(page or "")
    return "\n".join(b[0] for b, main in zip(blocks, is_main(tree, block_features(blocks))) if main)


def with_main_text(pages: DataFrame, page: str = "html", into: str = "text", labelled=LABELLED_PAGES) -> DataFrame:
    """Add the main text of an HTML column; an empty text where there is none or the page is null.

    The tree is trained where the query is built, on the rows of ``labelled``,
    a table of some dozens of blocks whose size doesn't depend on the pages.
    """
    tree = train_on_pages(labelled)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda p: main_text(p, tree)).astype(object)

    return pages.withColumn(into, extract(pages[page]))
