import html
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.llm import site_templates
from holdfast.llm.jobs import page_texts
from holdfast.llm.markup import Page
from holdfast.llm.site_templates import extract_main_text, learn_templates
from holdfast.operators import skew
from holdfast.sources.inputs import open_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, generate_text

ARTICLE_HTML = (
    "<h1>Title</h1><p>The first and by far the longest paragraph.</p><p>The second.</p>"
)
ARTICLE_TEXT = "Title\nThe first and by far the longest paragraph.\nThe second."


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("just text", "just text"),
        ("<p>a &amp;\n\t b&nbsp;&#233;&#x1F600; &lt;p&gt;</p>", "a & b é😀 <p>"),
        (
            "<p>un<b>broken</b> <a href='a>b'>word</a>, and 1 < 2</p>",
            "unbroken word, and 1 < 2",
        ),
        ("<P><b>a<br><p>b</div></i><ul><li>c<li>d</ul>e", "a\nb\nc\nd\ne"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->kept',
            "kept",
        ),
        ("<p>kept</p><script>never closed", "kept"),
        ('<p>kept</p><div class="cut off', "kept"),
        ("<p>a <span hidden>b</span><button>c</button>d<svg/></p><p>e</p>", "a d\ne"),
        ("<ul><li class=ad>buy<li>kept</ul>", "kept"),
        ("&#" + "9" * 5000 + ";", "�"),
        (
            f"<header><h1>Site</h1></header><nav>m</nav>{ARTICLE_HTML}<aside>s</aside><footer>f",
            ARTICLE_TEXT,
        ),
        (
            f'<div id="cookieNotice">n</div>{ARTICLE_HTML}<div class="user-comments"><p>c</p></div>',
            ARTICLE_TEXT,
        ),
        (
            f'<body class="sidebar"><form><div class="has-sidebar">{ARTICLE_HTML}</div></form>',
            ARTICLE_TEXT,
        ),
        (
            f"<nav>{'menu ' * 50}</nav><article class='post comments-open'>{ARTICLE_HTML}",
            ARTICLE_TEXT,
        ),
        (
            f"<div>stray</div><article>{ARTICLE_HTML}</article><article>teaser</article>",
            ARTICLE_TEXT,
        ),
        ("<article><header><h1>Title</h1></header>text<footer>tags", "Title\ntext"),
        (
            f"<div><a href=/>Home</a> | <a href=/x>About</a></div><main>{ARTICLE_HTML}</main>after",
            ARTICLE_TEXT,
        ),
        (
            f"<div><div>{ARTICLE_HTML}</div><div>A reader wrote this</div></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div>{ARTICLE_HTML}</div><div>{'A reader wrote more. ' * 4}</div>",
            ARTICLE_TEXT,
        ),
        ("<main><header><h1>Title</h1></header><a name=top>text", "Title\ntext"),
        ("<div class=post-header><h1>Title</h1></div><div>text</div>", "Title\ntext"),
        (
            "<pre><code>x = 1 <span class='token comment'># why</span></code></pre>",
            "x = 1 # why",
        ),
        (
            f"<article>{ARTICLE_HTML}<h2 id=side-effects>Side effects</h2>",
            f"{ARTICLE_TEXT}\nSide effects",
        ),
        (
            "<main><section id=social_life><h2>Social life</h2><p>text",
            "Social life\ntext",
        ),
        (
            f"<article>{ARTICLE_HTML}<div id=social-links><h2>Follow us</h2><p>text",
            ARTICLE_TEXT,
        ),
        (
            f"<article>{ARTICLE_HTML}<div id=reader-comments><h2>Reader comments</h2><p>text",
            ARTICLE_TEXT,
        ),
        (
            f"<article>{ARTICLE_HTML}<div id=side-note class=ad><h2>Side note</h2><p>text",
            ARTICLE_TEXT,
        ),
        (
            "<p>a <x-term>b</x-term> <math><mi>c</mi></math> <svg><text>x</text></svg>d",
            "a b c d",
        ),
        ("<x-card>a</x-card><x-card><p>b</x-card>c", "a\nb\nc"),
        ("<p>a<svg><path><p>b", "a\nb"),
        ("<p style='DISPLAY : None'>a<p style='visibility:hidden'>b<p>kept", "kept"),
        ("<object>a</object><noembed>b</noembed><noframes>c</noframes>kept", "kept"),
        (f"\ufeff<!DOCTYPE html>{ARTICLE_HTML}", ARTICLE_TEXT),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).main_text() == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "<a ", "<!--", "</p>", '<a b="', "<p><i>", "<"]
)
def test_parses_long_malformed_html_in_linear_time(piece):
    assert Page("<p>kept</p>" + piece * 100_000).main_text().startswith("kept")


def test_boilerplate_removal_is_scoped_to_host(spark):
    rng = random.Random(1)
    slogan = "<div><p>The best news in town</p></div>"
    stories = [generate_text(rng, 30) for _ in range(12)]
    cases = [
        (f"https://A.example:80/{n}", f"{slogan}<p>{s}</p>", s)
        for n, s in enumerate(stories)
    ]
    cases += [
        ("http://a.example/bare", slogan, ""),
        ("http://a.example/null", None, ""),
    ]
    cases += [
        (f"http://b.example/{n}", f"<p>{s}</p>", s) for n, s in enumerate(stories)
    ]
    for url in ("http://b.example/quote", "not a url", None):
        cases += [
            (url, f"{slogan}<p>{s}</p>", f"The best news in town\n{s}")
            for s in stories[:3]
        ]
    cases += [
        ("//c.example", f"<article><p>{s}</p>{slogan}</article>", s) for s in stories
    ]
    cases += [
        ("//copies.example", f"<p class=ad>{n}</p>{ARTICLE_HTML}", ARTICLE_TEXT)
        for n in range(20)
    ] * 2
    cases += [
        ("//near.example", f"<article>{ARTICLE_HTML}<p>{s}", f"{ARTICLE_TEXT}\n{s}")
        for s in stories
    ]
    pages = extract_main_text(make_df(spark, cases, "url html expected"))
    assert_rows_equal(
        pages.select("url", "text"), [(url, text) for url, _, text in cases]
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_removes_all_host_templates_and_preserves_articles(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    # The slogans and the notice are synthetic test data.
    rng = random.Random(2)
    notice = "<p>This story may not be republished.</p>"
    cases = []
    for slogan in (
        "All about sport",
        "The best recipes in town",
        "Money matters every day",
    ):
        for story in (generate_text(rng, 40) for _ in range(10)):
            cases.append((f"<div><p>{slogan}</p></div><p>{story}</p>", story))
    for title, story in (
        (generate_text(rng, 4), generate_text(rng, 60)) for _ in range(10)
    ):
        markup = (
            f"<article><h1>{title}</h1>{notice}<h2>Summary</h2><p>{story}</p></article>"
        )
        cases.append((markup, f"{title}\nSummary\n{story}"))
    lead = generate_text(rng, 15)
    body = generate_text(rng, 100)
    for n in range(20):
        revision = f"<h1>Take {n}</h1><p>{lead}</p><p>{body} {n}</p>"
        tag = ("div", "article")[n % 2]
        cases.append((f"<{tag}>{revision}</{tag}>", f"Take {n}\n{lead}\n{body} {n}"))
    rows = [(f"//a.example/{n}", *case) for n, case in enumerate(cases)]
    rows += [rows[0], ("//b.example", cases[0][0], f"All about sport\n{cases[0][1]}")]
    pages = extract_main_text(make_df(spark, rows, "url html expected"))
    assert_rows_equal(
        pages.select("url", "text"), [(url, text) for url, _, text in rows]
    )


def test_line_equally_frequent_across_hosts_is_not_boilerplate(spark):
    # The quotation and the notice are synthetic test data.
    quote = "A saying that all authors like."
    notice = "Ask us for a reprint."
    rng, rows = random.Random(3), []
    for host in range(4):
        for line in [quote] * 10 + [notice] * (1 if host else 20) + [""] * 20:
            story = generate_text(rng, 60)
            expected = f"{story}\n{line}".strip() if host or line != notice else story
            rows.append(
                (
                    f"//{host}.example",
                    f"<article><p>{story}<p>{line}</article>",
                    expected,
                )
            )
    pages = extract_main_text(make_df(spark, rows, "url html expected"))
    assert_rows_equal(
        pages.select("url", "text"), [(url, text) for url, _, text in rows]
    )


def test_learn_templates_has_bounded_shuffle_bytes_per_subtree(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def build_html(page: int) -> str:
        return "<div>The best news in town</div>" + "".join(
            f"<p>{page} {n}" for n in range(100)
        )

    rows = [(f"//a.example/{page}", build_html(page)) for page in range(3000)]
    existing_files = list_shuffle_files()
    templates = learn_templates(make_df(spark, rows, "url html"))
    outline_a, outline_b = (Page(page).outline() for _, page in rows[:2])
    assert_rows_equal(
        templates, [("a.example", subtree) for subtree, *_ in outline_a & outline_b]
    )
    shuffle_bytes = sum(
        path.stat().st_size for path in list_shuffle_files() - existing_files
    )
    assert shuffle_bytes / (len(rows) * len(outline_a)) < 40


@pytest.mark.parametrize("dominant", ["false", "article % 2 = 0", "true"])
def test_duplicate_articles_count_once_with_or_without_hot_keys(
    spark, monkeypatch, dominant
):
    monkeypatch.setattr(site_templates, "frequent_keys", lambda *_: F.expr(dominant))
    rng = random.Random(4)
    slogan = "<div><p>The best news in town</p></div>"
    stories = [generate_text(rng, 60) for _ in range(30)]
    cases = [
        (f"{slogan}<h2>Summary</h2><p>{s}</p>", f"Summary\n{s}") for s in stories[:8]
    ]
    cases += [(f"<p>{s}</p>", s) for s in stories[8:]]
    cases += [(f"<p class=ad>{n}</p>{ARTICLE_HTML}", ARTICLE_TEXT) for n in range(40)]
    rows = [("//a.example", *case) for case in cases]
    pages = extract_main_text(make_df(spark, rows, "url html expected"))
    assert_rows_equal(pages.select("text"), [(text,) for _, text in cases])


def test_job_extracts_article_from_every_page(spark, source):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.S)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = open_table(spark, source, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert_rows_equal(page_texts(spark, source), expected)
