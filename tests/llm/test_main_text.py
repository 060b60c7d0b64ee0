"""Main text of made-up pages that tell their article in unusual ways."""

import time

import pytest

from parcelscope.llm.html_extract import extract_main_text

STORY = "<h1>Title {0}</h1><p>Story {0} begins.</p><p>And ends {0}.</p>"
TEXT = "Title {0}\n\nStory {0} begins.\n\nAnd ends {0}."
AROUND = "<div class=cookie-notice>We use cookies</div>{}<div class=footer-links>Tags 1</div>"


def _texts(spark, pages):
    rows = [(i, f"http://{host}.example/{i}", html) for i, (host, html) in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)).collect()
    return [r["text"] for r in sorted(got)]


@pytest.mark.parametrize("article", [
    "<form action=/all><article>{}</article><input name=q><button>Go</button></form>",
    "<article class='post comments-open'>{}</article>",
    "<div class='page no-ads has-sidebar'><article>{}</article></div>",
    "<article class='post sponsored'>{}</article>",
    "<main>{}<form><p>Your mail address</p></form></main>",
    "<div class=layout><article>{}</article><ol class=comments><li><article class=comment-body>Nice {{0}}</article></ol></div>",
    "<article>{}<div class=ad>Buy {{0}}</div></article>",
])
@pytest.mark.parametrize("count", [1, 2, 5])
def test_only_the_article_stays(spark, article, count):
    html = AROUND.format(article.format(STORY).replace("{{0}}", "{0}"))
    assert _texts(spark, [("a", html.format(i)) for i in range(count)]) == [TEXT.format(i) for i in range(count)]


def test_copies_of_a_page_count_once(spark):
    with_article, without = AROUND.format(f"<article>{STORY}</article>"), AROUND.format(f"<div>{STORY}</div>")
    assert _texts(spark, [("a", with_article.format(7))] * 5) == [TEXT.format(7)] * 5
    assert _texts(spark, [("a", without.format(7))] * 5) == [TEXT.format(7)] * 5


def test_a_form_around_a_page_without_an_article(spark):
    html = f"<form><div>{STORY}</div><p>Sign in here</p></form>"
    assert _texts(spark, [("a", html.format(i)) for i in range(6)]) == [TEXT.format(i) for i in range(6)]


def test_repeated_rows_and_pages_without_main_text(spark):
    rows = [(1, None, "<p>same</p>")] * 3 + [(None, "x", None), (2, "", ""), (3, "http://b.example", "<nav>menu</nav>")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert sorted(r["text"] for r in got) == ["", "", "", "same", "same", "same"]


def test_deeply_nested_pages_take_time_in_proportion(spark):
    def seconds(depth):
        start = time.time()
        assert _texts(spark, [("a", "<div class=deep>" * depth + "text" + "</section></div>" * depth)]) == ["text"]
        return time.time() - start

    seconds(10)
    assert seconds(100_000) < 20
