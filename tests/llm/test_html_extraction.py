"""Test article extraction on synthetic pages with and without semantic markup."""

import pytest

from rosterflow.llm.html_blocks import parse_page
from rosterflow.llm.html_extraction import extract_main_text
from rosterflow.llm.html_templates import Template, extract_article_text
from rosterflow.llm.tables import TABLE_SCHEMAS
from tests.llm.support import generate_text
from tests.support import to_multiset

SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>a="</p>"</script></head>
<body class="has-sidebar"><header><h1>Logo</h1></header><nav><a href=/>Home</a></nav><!-- <p>old</p> -->
<div id="cookie-notice">We use cookies</div><main><article><header><h1>A &amp; B</h1></header>
<p title="a > b">One <b>bo</b>ld\n\t word<br>more<span class="ad">Buy <span>it</span> now</span>.
<div class="ad-slot">Buy</div><ul><li>x<li>y</ul><p hidden>secret<p>caf&eacute; &#x1F600; 1 < 2</p>
<form><label>Mail</label></form><footer>Tags</footer></article>
<section class="comments"><article><p>A very long comment, far longer than the article that it is about.</article>
</section></main><aside>More</aside><footer>Imprint"""


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (SEMANTIC_HTML, "A & B\n\nOne bold word more.\n\nx\n\ny\n\ncafé 😀 1 < 2"),
        (None, ""),
        ("<nav>only a menu</nav>", ""),
        ("no markup  at all", "no markup at all"),
        (
            "<div>short</div><div>a good deal longer</div>",
            "short\n\na good deal longer",
        ),
        (
            "<form><div><h1>Title</h1><p>All within one form.</div></form>",
            "Title\n\nAll within one form.",
        ),
        ("<p>cut short <a href='x", "cut short"),
        ("<div>" * 20_000 + "deep" + "<!--" * 20_000, "deep"),
        (
            f"<p>&#{'0' * 5000}65; &#{'7' * 5000}; &#000000066;",
            "A \N{REPLACEMENT CHARACTER} B",
        ),
        (
            "<header>Logo</header><div class=post><header><h1>Title</h1></header><p>Body</div>",
            "Title\n\nBody",
        ),
        (
            "<header class=site>Logo</header><header class=entry-header><h1>Title</h1></header><p>Body",
            "Title\n\nBody",
        ),
        (
            "<div class=sidebar-left><div role=main><header><h2>Title</h2></header><p>Body</div></div>",
            "Title\n\nBody",
        ),
        (
            "<div class=hasSidebar><p>Body<p id=cookieBar>OK<p CLASS=side-bar>More<p class=GDPRBox>OK</div>",
            "Body",
        ),
        (
            "<p>Watch <video src=a>No player</video>this<canvas>No</canvas><p style='DISPLAY:NONE'>x",
            "Watch this",
        ),
    ],
    ids=range(14),
)
def test_extracts_article_without_site_template(markup, text):
    assert extract_article_text(parse_page(markup), Template()) == text


def make_non_semantic_page(page_id: int, article: list[str]) -> str:
    """Build a page with no semantic tags or class names to distinguish the article from boilerplate."""
    title, *paragraphs = article
    comments = "".join(
        f"<div class=k><p>{generate_text(page_id * 9 + n, 25)}</p></div>"
        for n in range(page_id % 5)
    )
    return (
        f"<div class=a><a href=/>{generate_text(page_id, 3)}</a></div><div class=b>By staying you accept our terms.</div>"
        f"<div class=w><div class=c><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<p>Tell a friend about this!</div>"
        f"<div class=d>{generate_text(-page_id, 12)}</div><div class=e>{comments}</div></div><div class=f>{generate_text(0, 300)}</div>"
    )


def test_site_template_extracts_articles_from_non_semantic_pages(spark, as_at_scale):
    quotation = "A line that many articles quote."
    articles = [
        [
            generate_text(100 + n, 4),
            generate_text(200 + n, 3 if n == 4 else 120),
            *[quotation] * (n % 2),
        ]
        for n in range(20)
    ]
    rows = [
        (n, f"https://News.example:80/{n}", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    result = extract_main_text(spark.createDataFrame(rows, TABLE_SCHEMAS["pages"]))
    assert to_multiset(result.select("page_id", "text")) == to_multiset(
        enumerate(map("\n\n".join, articles))
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(1, 100_000)
    mirrored_rows = [
        (n, "//mirror.example", f"<p>{n}</p><article><h1>Same</h1><p>story</article>")
        for n in range(8)
    ]
    edge_case_rows = [
        (None, None, "<p>a"),
        (8, "no url", None),
        (9, "//b", f"<p>{long_text}"),
        (10, "//b", ""),
        (10, "//b", ""),
    ]
    pages = spark.createDataFrame(
        mirrored_rows + edge_case_rows, TABLE_SCHEMAS["pages"]
    )
    pages = pages.selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS template", "4 AS `page.html`"
    )
    result = extract_main_text(pages)
    expected = [
        *((n, "Same\n\nstory") for n in range(8)),
        (None, "a"),
        (8, ""),
        (9, long_text),
        (10, ""),
        (10, ""),
    ]
    assert to_multiset(
        result.select("page_id", "text", "host", "template")
    ) == to_multiset((*row, 2, 3) for row in expected)
    assert extract_main_text(pages.limit(0)).count() == 0
