"""All pages are synthetic test data, and some are intentionally malformed."""

import html
import re

from cdcmart.llm.main_text import extract_main_text, page_texts
from tests.llm.support import generate_text, table, with_conflicting_columns

CASES = {
    None: "",
    "": "",
    "no  markup\n at all": "no markup at all",
    "<p>a &amp;amp; b&#233; &lt;i&gt; 1 < 2</p>": "a &amp; bé <i> 1 < 2",
    f"&#{'0' * 5000}65; &#{'1' * 5000}; &#{'0' * 5000}; &#0001114109;": "A \ufffd \ufffd \U0010fffd",
    "a<!-->b<!--->c<!-- closed oddly --!>d<!-- never closed": "abcd",
    "<nav>menu" * 30_000 + "</nav>" * 30_000 + "<b></b><aside></aside>after": "after",
    "<p>in<b>li</b>ne<br>break<p><b>open<li>one<li>two": "inline break open one two",
    "<TITLE>t</TITLE><script>var p = '</p>';</script><style>p{}</style>text": "text",
    "<!-- <p>comment</p> --><p title='a>b'>text</p>": "text",
    "<header>h</header><nav>n</nav><p>body</p><aside>s</aside><form>f</form><footer>f</footer>": "body",
    "<p>outside</p><article><header><h1>head</h1></header>body</article>": "head body",
    "<article>one<div class='ad-slot'>advert</div>two</article>": "one two",
    "<main><p>story</p><section id=userComments><article>reply</article></section><p hidden>no</p></main>": "story",
    "<article><h1>story</h1><article>reply</article></article><article><h2>teaser</h2></article>": "story",
    "<p>outside</p><article class='comments-open'><h1>story</h1></article>": "story",
    "<form><div class='sidebar-layout'><main>wrapped</main></div></form>": "wrapped",
    "<div class='has-sidebar'><h2 id='social-life'>title</h2></div>": "title",
    "<p><a>a</a> | <a>b</a></p><p>see <a>c</a></p>": "see c",
    "</div>stray<a href='never closed": "stray",
    "<div>" * 5000 + "deep": "deep",
    "<p>word</p>" * 20_000: " ".join(["word"] * 20_000),
}


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [(page_id, *page, "old") for page_id, page in enumerate(pages)]
    pages_df = table(spark, "page_id long, url string, html string, text string", rows)
    return [
        row.text
        for row in sorted(
            extract_main_text(with_conflicting_columns(pages_df)).collect()
        )
    ]


def test_extracts_main_text_from_markup_when_host_is_missing(spark):
    assert extract_texts(spark, [(None, markup) for markup in CASES]) == list(
        CASES.values()
    )


def test_removes_per_host_boilerplate_and_preserves_articles(spark):
    articles = [generate_text(seed, 20) for seed in range(8)]
    quote = "a quoted line"

    def make_non_semantic_html(article: str) -> str:
        return f"<div class=a1><span>Our site</span></div><div class=a2><p>{article}</p></div><p>All rights reserved</p>"

    def make_semantic_html(article: str) -> str:
        return f"<article><p>{quote}</p><div>Follow us</div><p>{article}</p></article>"

    cases = [
        *(
            (
                f"https://Big.example.com:80/{n}",
                make_non_semantic_html(article),
                article,
            )
            for n, article in enumerate(articles)
        ),
        *[
            (
                "http://big.example.com/copy",
                make_non_semantic_html(articles[0]),
                articles[0],
            )
        ]
        * 9,
        (
            "http://small.example.com/",
            make_non_semantic_html(articles[0]),
            f"Our site {articles[0]} All rights reserved",
        ),
        *(
            ("//news.example.com", make_semantic_html(article), f"{quote} {article}")
            for article in articles
        ),
    ]
    assert extract_texts(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    expected = []
    for page in spark.read.parquet(f"{source_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(page_texts(spark, source_dir).collect()) == sorted(expected)
