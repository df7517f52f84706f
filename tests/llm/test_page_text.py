"""Main text of web pages that are odd or malformed; all pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from chartsmith.llm import jobs
from chartsmith.llm.main_text import main_text

STORY = "It was the best of times and it was the worst of times, as they say in the book of the city."


def test_class_names_count_as_a_whole():
    page = f"""<article><header class="entry-header"><h1>Old towns</h1></header><div class="header"><h2>Part one</h2></div>
        <section class="social-history"><p>{STORY}</p></section><p class="related-work">{STORY}</p><p class="notice">{STORY}</p>
        <div class="related-posts"><p>{STORY}</p></div><div class="share-buttons">Tell a friend</div></article>
        <div class="cookie-notice"><p>{STORY}</p></div><div class="notice"><p>{STORY}</p></div>"""
    assert main_text(page) == f"Old towns\nPart one\n{STORY}\n{STORY}\n{STORY}"


def test_a_teaser_in_an_article_is_not_the_main_text():
    story = f"<div>{f'<p>{STORY}</p>' * 9}</div>"
    assert main_text(f"<article><p>{STORY}</p></article>{story}").count(STORY) == 10
    assert main_text(f"<article><p>Read on.</p></article>{story}").count(STORY) == 9


@pytest.mark.parametrize("page, text", [
    (f"<article><p title='a > b' data-x=\"<b>c</b>\">{STORY}</article>", STORY),
    (f"<article><p>1 < 2 <3 <</p><p>{STORY}</p>", f"1 < 2 <3 <\n{STORY}"),
    (f"<article><p>{STORY}<!-- never closed <p>{STORY}", STORY),
    (f"<article><p>{STORY}<script>never closed <p>{STORY}", STORY),
    (f"<article><p class=\">{STORY}</p>", STORY),
    (f"<article><p>{STORY}<![CDATA[ <p>x</p> ]]> &amp;</p>", f"{STORY} &"),
    (f"<article><p>{STORY}<SCRIPT src=x></Script > End</p><?php echo ?>", f"{STORY} End"),
])
def test_malformed_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("unit", ["<a ", "<script ", "<script>", "<![CDATA[", "<!--", "<!", "<", "<a \"", "<a '\">", "<div>", "<nav>x",
                                  "<nav>x</nav>", "<p>x", "</p>", "<div></p>", "<p class='a b' id=\"", "&", "<article>a", "<li><a>b</a>"])
def test_no_page_takes_long(unit):
    start = time.process_time()
    main_text(unit * (1_000_000 // len(unit)))
    assert time.process_time() - start < 10


def test_query_over_stored_pages(spark, scratch):
    rows = [(1, "u", f"<article><p>{STORY}\n ü</p></article>", 0), (1, "u", None, 0), (None, None, "", 0)]
    spark.createDataFrame(rows, "page_id long, url string, html string, text int").write.parquet(f"{scratch}/pages.parquet")
    found = sorted(map(tuple, jobs.page_texts(spark, scratch).collect()), key=str)
    assert found == sorted([(1, "u", f"{STORY} ü", len(STORY) + 2), (1, "u", "", 0), (None, None, "", 0)], key=str)
    assert jobs.extract_main_text(spark.read.parquet(f"{scratch}/pages.parquet").limit(0)).count() == 0
