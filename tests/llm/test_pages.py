"""Main text of pages; all pages here are made up for the tests."""

import re

import numpy as np

from freightlens.llm.labelled_pages import LABELLED_PAGES
from freightlens.llm.pages import block_features, is_main, main_text, text_blocks, train_on_pages, with_main_text

TEXT = "A long paragraph about nothing much, with enough words in it to look like a story that somebody wrote."

HELD_OUT = (
    (f"<body><div id=top-menu><a href=/>Start</a> | <a href=/n>New</a></div><article><h1>One</h1><p>{TEXT}"
     f"<div class='ad banner'>{TEXT}</div><p>Two &amp; <b>th</b>ree.</article><div class=comments><p>{TEXT}</div>",
     ["One", TEXT, "Two & three."]),
    (f"<header>{TEXT}</header><main><header><h1>Title</h1></header><p>{TEXT}</p></main><aside>{TEXT}</aside>",
     ["Title", TEXT]),
    (f"<div><a href=1>x</a></div><div><p>{TEXT}</p><p>{TEXT}</p></div><footer>{TEXT}</footer>", [TEXT, TEXT]),
    (f"<article><p>Yes.</p></article><form>{TEXT}<input value='>'></form>", ["Yes."]),
)


def test_held_out_pages_are_classified_right():
    tree = train_on_pages()
    for page, main in HELD_OUT:
        assert main_text(page, tree) == "\n".join(main)


def test_article_text_stays_whatever_is_next_to_it():
    tree = train_on_pages()
    around = ["", "<nav><a href=/>Up</a></nav>", f"<footer>{TEXT}</footer>", "<aside><a href=/>All our stories</a></aside>"]
    for before in around:
        for after in around:
            for text in ("Yes.", "Yes, but no.", TEXT, "word " * 400 + "end"):
                for more in ("", "<p>So.", f"<p>{TEXT}"):
                    found = main_text(f"{before}<article><p>{text}{more}</article>{after}", tree)
                    assert found == text + more.replace("<p>", "\n")


def test_names_that_only_contain_a_word_for_furniture_are_no_furniture():
    tree = train_on_pages()
    for name in ("share-price", "search-for-survivors", "comment_on_law", "adBlue socialHistory"):
        assert main_text(f"<article><p class='{name}'>Yes.</p><p>{TEXT}</p></article>", tree) == f"Yes.\n{TEXT}"
    for name in ("share", "top-menu", "cookie_notice", "shareButtons", "wide ad", "comments-list"):
        assert main_text(f"<article><p class='{name}'>Yes.</p><p>{TEXT}</p></article>", tree) == TEXT


def test_text_is_found_without_article_tags(spark, small):
    """At least nine in ten blocks of whole pages, when their article tags are plain divisions."""
    tree, wanted, found = train_on_pages(), 0, 0
    for row in spark.read.parquet(f"{small}/pages.parquet").select("html").collect():
        page = row.html or ""
        blocks = main_text(page, tree).split("\n")
        bare = set(main_text(re.sub(r"<(/?)(?:article|main)\b", r"<\1div", page), tree).split("\n"))
        wanted += len(blocks)
        found += sum(b in bare for b in blocks)
    assert wanted and found >= 0.9 * wanted


def test_an_article_is_main_text_whatever_its_blocks_are_like():
    """Marked articles stay whole; furniture and what lies outside them goes."""
    rows = np.random.default_rng(5).integers(0, [60, 2, 60, 2, 60, 2, 2, 2, 2], (5000, 9)).astype(float)
    tree, furniture = train_on_pages(), rows[:, 6] == 1
    for article, main in ((1, ~furniture), (-1, np.zeros(len(rows), bool))):
        rows[:, 8] = article
        assert (is_main(tree, rows) == main).all()


def test_neighbours_decide_where_nothing_is_marked():
    page = f"<div><a href=/>Up</a></div><div>{{0}}</div><div><a href=/n>New</a></div><div>{TEXT}</div><div>{{0}}</div><div>{TEXT}</div>"
    tree = train_on_pages()
    for text in ("Yes.", "Yes, but no.", "This is neither long nor short."):
        assert main_text(page.format(text), tree) == f"{TEXT}\n{text}\n{TEXT}"


def test_accuracy_on_each_labelled_page_without_training_on_it():
    """Leave-one-page-out accuracy over all blocks."""
    right = total = 0
    for i, (page, labels) in enumerate(LABELLED_PAGES):
        tree = train_on_pages(LABELLED_PAGES[:i] + LABELLED_PAGES[i + 1:])
        verdict = is_main(tree, block_features(text_blocks(page)))
        right += sum(bool(v) == (x == "1") for v, x in zip(verdict, labels))
        total += len(labels)
    assert right / total >= 0.8


def test_markup_is_not_text():
    page = ("<article><!-- <p>no</p> --><script>var a='<p>no</p>'</script><style>p{}</style>"
            "<p>a&nbsp;b\n  c &lt;i&gt; 1 < 2<br>d<p hidden>no</p><svg><text>no</text></svg></article>")
    assert main_text(page, train_on_pages()) == "a b c <i> 1 < 2 d"


def test_every_row_has_a_text(spark):
    rows = [(1, None, "old"), (2, "", "old"), (2, "", "old"), (3, "<article>" + "<p>w x" * 50_000, "old"),
            (4, "<p", "old"), (5, "</p></div><article>ok", "old")]
    found = with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [r.text for r in found] == ["", "", "", "\n".join(["w x"] * 50_000), "", "ok"]
    empty = spark.createDataFrame([], "page_id long, html string")
    assert with_main_text(empty).collect() == []
