"""Test main-text extraction on synthetic sites with known article content."""

import html
import re

import pytest

from playledger.llm import jobs
from playledger.llm.outlines import Outline
from playledger.llm.site_trees import SiteStyleConfig, extract_main_text
from playledger.llm.tables import read_table
from tests.llm.support import assert_rows, random_text, with_conflicting_columns
from tests.support import make_df

PAGES = "page_id bigint, url string, html string"
BOILERPLATE_LINE = "Thanks for reading."


def article(seed):
    return [
        random_text(seed, 4),
        *(random_text(seed * 10 + n, 30) for n in range(1 + seed % 4)),
        BOILERPLATE_LINE,
    ]


def unmarked_page(seed, extra=""):
    """Build a page with no tags or attributes that identify its boilerplate."""
    title, *paragraphs = article(seed)
    return f"""<body><div><p>Welcome to our site<p>Visitor number {seed}</div>
        <div><h1 class="k2">{title}</h1>{"".join(f"<p>{text}</p>" for text in paragraphs)}{extra}
          <p class="k3">Like it? Tell your friends.</p></div>
        <div><div>{random_text(1000, 400)}</div><ul><li>Imprint<li>Terms</ul></div>"""


def assert_extracted_blocks(
    spark, pages, url="https://a.example", settings=SiteStyleConfig()
):
    """Assert that the extracted text matches for each (markup, expected blocks) pair."""
    pages_df = make_df(
        spark, PAGES, [(i, url, markup) for i, (markup, _) in enumerate(pages)]
    )
    actual = extract_main_text(pages_df, settings).orderBy("page_id").collect()
    mismatches = sum(
        row.text != "\n\n".join(page[1])
        for row, page in zip(actual, pages, strict=True)
    )
    assert not mismatches, f"{mismatches} of {len(pages)} texts are wrong"


def content_blocks(markup):
    outline = Outline("host", markup)
    return [text for leaf, text in outline.blocks if not outline.nodes[leaf].furniture]


@pytest.mark.parametrize("trust_markup", [True, False])
def test_site_tree_removes_boilerplate_without_markup_hints(wide_spark, trust_markup):
    rows, expected = [], []

    def add_page(url, markup, blocks):
        expected.append((len(rows), url, "\n\n".join(blocks)))
        rows.append((len(rows), url, markup))

    for seed in range(20):
        add_page(
            f"https://{'aA'[seed % 2]}.example:8{seed}/{seed}",
            unmarked_page(seed),
            article(seed),
        )
    for seed in range(10):
        add_page(
            "https://a.example/copy",
            unmarked_page(3, "<ol><li>Step</ol>"),
            [*article(3), "Step"],
        )
        for url, page_seed in [
            ("https://alike.example/", 1),
            (None, seed),
            (f"//{seed}.example", seed),
        ]:
            add_page(
                url, unmarked_page(page_seed), content_blocks(unmarked_page(page_seed))
            )
    pages_df = make_df(wide_spark, PAGES, rows)
    assert_rows(
        extract_main_text(pages_df, SiteStyleConfig(trust_markup=trust_markup)),
        expected,
    )


def test_removes_unmarked_side_panels_with_varying_text(spark):
    rows, expected = [], []
    for seed in range(40):
        title, *paragraphs = (
            article(seed) if seed else ["Title", "Shorter than its comments."]
        )
        markup = f"""<div class="a"><h1>{title}</h1></div>
            <div class="b"><p>{"<p>".join(paragraphs)}<p class="e">{random_text(seed % 4, 9)}</div>
            <div class="c"><div>{random_text(seed + 2000, 8)}</div><div>{random_text(seed + 3000, 8)}"""
        rows.append((seed, "https://a.example", markup))
        expected.append((seed, "https://a.example", "\n\n".join([title, *paragraphs])))
    assert_rows(extract_main_text(make_df(spark, PAGES, rows)), expected)


@pytest.mark.parametrize("trust_markup", [True, False])
def test_keeps_articles_when_every_page_is_duplicated(spark, trust_markup):
    pages = []
    for seed in range(1000):
        blocks = [random_text(seed, 30), *[random_text(seed + 1000, 5)] * (seed % 2)]
        pages += [
            (f"<div>Welcome</div><article><p>{'<ul><li>'.join(blocks)}", blocks)
        ] * 16
    assert_extracted_blocks(
        spark, pages, settings=SiteStyleConfig(trust_markup=trust_markup)
    )


def test_duplicates_dominating_a_host_are_not_boilerplate(wide_spark):
    pages = []
    for seed in range(50):
        blocks = [random_text(seed, 30)] if seed < 20 else [random_text(99, 30), "Step"]
        boilerplate = f'<div>Visitor number {seed}</div><div class="ad">{random_text(seed + 100, 5)}</div>'
        pages.append((f"{boilerplate}<article><p>{'<ol><li>'.join(blocks)}", blocks))
    assert_extracted_blocks(wide_spark, pages)


def test_keeps_text_repeated_on_small_fraction_of_pages(spark):
    texts = [
        [random_text(seed, 6), random_text(1000 + seed // 16, 30)]
        for seed in range(800)
    ]
    assert_extracted_blocks(
        spark, [(f'<h1 class="k">{a}</h1><div>{b}</div>', [a, b]) for a, b in texts]
    )


@pytest.mark.parametrize("url", ["https://a.example", None])
def test_keeps_main_text_when_teasers_use_article_tags(spark, url):
    teasers = [random_text(seed, 60) for seed in range(100, 103)]
    teaser_markup = "".join(f"<article>{teaser}</article>" for teaser in teasers)
    stories = [random_text(seed, 430) for seed in range(20)]
    expected_teasers = [] if url else teasers
    assert_extracted_blocks(
        spark,
        [
            (f"<div>{text}</div>{teaser_markup}", [text, *expected_teasers])
            for text in stories
        ],
        url,
    )


def test_site_tree_classifies_blocks_outside_article_tag(spark):
    rows = []
    for seed in range(12):
        long_text = random_text(seed, 100)
        short_text = random_text(seed + 100, 50)
        shared_text = random_text(200, 100)
        sites = {
            "stock": (f"<div>ad</div>Welcome<article>{long_text}", [long_text]),
            "displaced": (
                f"<div>{random_text(seed + 300, 9)}</div><article>{long_text}",
                [long_text],
            ),
            "wrapped": (
                f'<div class="a">{long_text}</div><div><article>{short_text}',
                [long_text, short_text],
            ),
            "reprinted": (
                f"<div>{short_text}</div><article>{shared_text}",
                [short_text, shared_text],
            ),
        }
        rows += [
            (seed, f"//{site}", page, "\n\n".join(b))
            for site, (page, b) in sites.items()
        ]
    actual_df = extract_main_text(make_df(spark, f"{PAGES}, text string", rows))
    assert_rows(actual_df, [(i, url, text) for i, url, _, text in rows])


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e&nbsp;&amp;lt; &#233;<p> <p>1 < 2",
            ["a bc d e &lt; é", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><STYLE>p{}</STYLE><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<p title=\"a>b\">a<img alt='<p>'><svg/>b<svg><text>x</text></svg></p></div>",
            ["ab"],
        ),
        (
            "<nav>n</nav><header>h</header>a<aside>s</aside><form>f</form><footer>f</footer>",
            ["a"],
        ),
        (
            '<div id="cookieBar">c</div><div class="has-sidebar shadow">a</div><p hidden>h',
            ["a"],
        ),
        ('<p>a<span class="ad">x<span>y</span>z</span>b<button>go<p>c', ["ab", "c"]),
        (
            "<div>ad</div><article><header><h1>T</h1></header>"
            '<p>a<div class="comments"><p>c</div>b',
            ["ad", "T", "a", "b"],
        ),
        (
            '<div><a href="/">Home</a> <a href="/x">More</a></div><p>See <a href="/">it</a>',
            ["See it"],
        ),
        (
            '<form>search<div class="sidebar-layout"><main>a</main><aside>s</aside></div>',
            ["a"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"], id="long references"
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_html_parsing_matches_browser_behaviour(markup, blocks):
    assert content_blocks(markup) == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "</p>", "<", "<p class=x ", "<svg>"]
)
def test_parses_malformed_html_in_linear_time(piece):
    assert len(content_blocks(piece * 50_000)) <= 1


def test_handles_edge_case_rows(spark):
    paragraphs = [random_text(seed, 20) for seed in range(5000)]
    rows = [
        (1, None, None, ""),
        (2, "https://a.example", "", ""),
        (None, "no url", "plain 😀 text", "plain 😀 text"),
        (
            3,
            "https://b.example",
            "<p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
        (4, "https://b.example", "<div>" * 3000 + "deep", "deep"),
        *[(5, "https://c.example", "<nav>menu</nav><p>same</p>", "same")] * 6,
    ]
    pages_df = with_conflicting_columns(make_df(spark, f"{PAGES}, text string", rows))
    assert_rows(
        extract_main_text(pages_df), [(i, url, text) for i, url, _, text in rows]
    )
    assert extract_main_text(make_df(spark, PAGES, [])).isEmpty()


def test_job_extracts_article_from_each_page(spark, sample_data):
    expected = []
    for page_id, url, markup in read_table(spark, sample_data, "pages").collect():
        article_markup = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = [
            re.sub("<br?>", " ", block)
            for block in re.split("</?(?:p|h1)>", article_markup)
        ]
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.extracted_articles(spark, sample_data), expected)
