import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverloom.llm.jobs import page_main_text
from coverloom.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    sort_rows,
    generate_text,
    make_text_table,
)

PARAGRAPHS = [
    generate_text(1, 70),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 50),
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
START, END = (
    "".join(f"<p>{p}" for p in half) for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_text(i, 3)}</a>" for i in range(12))
    + "</ul>"
)
# Synthetic reader comments.
COMMENTS = "".join(
    f"<div><a href='/u'>user</a><p>{generate_text(-i, 80)}</p></div>"
    for i in range(1, 9)
)

LAYOUTS = {
    "marked": f"<nav>{LINKS}</nav><article><header><h1>Title</h1></header>{BODY}<footer>Tags</footer></article>",
    "no hints": f"<div>{LINKS}</div><div><h1>Title</h1>{BODY}</div><div>{generate_text(4, 12)}</div><div>{LINKS}</div>",
    "title outside": f"<div>{LINKS}</div><div><h1>Title</h1><div>{BODY}</div></div><div>{generate_text(4, 20)}</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>{generate_text(4, 8)}</table>",
    "in two parts": f"<div>{LINKS}</div><h1>Title</h1><div>{START}</div><div>{LINKS}</div><div>{END}</div>",
    "long comments": f"<div class='post'><h1>Title</h1>{BODY}</div><div id='commentList'>{COMMENTS}</div>",
    "unnamed comments": f"<div>{LINKS}</div><div><h1>Title</h1>{BODY}</div><div>{COMMENTS}</div>",
    "wrapped": f"<form><div class='sidebar-left'><div><h1>Title</h1>{BODY}</div><aside>{generate_text(4, 60)}</aside></form>",
    "interrupted": f"<main><h1>Title</h1>{START}<div class=ad-slot>Buy</div>{LINKS}<p hidden>No{END}</main>",
    "title in a box": f"<div>{LINKS}</div><div><div><h1>Title</h1></div><div>{BODY}</div></div>",
    "uneven parts": f"<div><h1>Title</h1>{''.join(f'<div><p>{p}</div>' for p in PARAGRAPHS)}</div><div>{LINKS}</div>",
    "nested comments": f"<article class=comments-on><h1 id=ad>Title</h1>{BODY}<article>{COMMENTS}</article></article>",
    "loose text": f"<div>{LINKS}</div><div><h1>Title</h1>{'<br><br>'.join(PARAGRAPHS)}</div><div>{generate_text(4, 9)}</div>",
}


def test_composite_density_matches_formula():
    base = math.log(200 / 150 * 50 + 0.3 * 200 + math.e)
    assert composite_density(200, 50, 8, 2, 0.3) == pytest.approx(
        25 * math.log(16) / math.log(base)
    )
    assert (
        composite_density(40, 40, 4, 4, 0.3) == composite_density(0, 0, 3, 0, 0.3) == 0
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "intro",
    [
        "<div class=intro><p>{}<p>{}</div>",
        "<div><div><p>{}</div><div><p>{}</div></div>",
        "<div><p>{}</p><div><p>{}</div></div>",
        "<p>{}</p><p>{}</p>",
    ],
)
def test_keeps_small_section_that_meets_threshold(intro):
    intro_paragraphs = [generate_text(5, 40), generate_text(6, 45)]
    page = f"<div>{LINKS}</div><h1>Title</h1>{intro.format(*intro_paragraphs)}<div class=content>{BODY * 3}</div><div>Since 2031"
    assert extract_page_text(page).split("\n") == [
        "Title",
        *intro_paragraphs,
        *PARAGRAPHS * 3,
    ]


def test_keeps_dense_containers_in_sibling_and_drops_comment_feed():
    intro = f"<div><h1>Title</h1><div class=first>{END}</div><div class=second>{END}</div></div>"
    page = f"<div>{LINKS}</div>{intro}<div class=content>{BODY}</div><div><div>{COMMENTS}</div></div>"
    assert extract_page_text(page).split("\n") == [
        "Title",
        *PARAGRAPHS[2:] * 2,
        *PARAGRAPHS,
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600;\n\t c<b>d</b> <a href=x>e</a></p>",
            "a &lt; b \U0001f600 cd e",
        ),
        (
            "<title>No</title><script>var a='</p><p>no'</script><style>p{}</style><!-- no -->a < b",
            "a < b",
        ),
        ("<nav><a href=x>Home</a></nav><footer>Imprint</footer>", ""),
        ("<![odd[x]]><p>a&#" + "9" * 5000 + ";b&#000000000065;", "a�bA"),
        ("<form><div><p>All in a form.</div></form>", "All in a form."),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<div>Welcome</div><div><h1>Brief</h1><p>A short note.</div><div>Since 2031</div>",
            "Brief\nA short note.",
        ),
        (
            "<div id=header>Site</div><div class=post-header><h1>Brief</h1></div><p>One.<p>Two.",
            "Brief\nOne.\nTwo.",
        ),
    ],
    ids=range(8),
)
def test_converts_markup_to_plain_text(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/&#;!-[= "x',
                "<a href>",
                *"<p> </p> <li> <td> </div> <div> <h1>".split(),
            ]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert sort_rows(page_main_text(spark, data_dir).collect()) == sort_rows(expected)


def test_returns_one_row_per_edge_case_page(spark):
    rows = [(1, None), (None, ""), (2, "<p>x"), (2, "<p>x"), (3, "<p>long" * 50_000)]
    result = extract_main_text(
        spark.createDataFrame(make_text_table(rows, "page_id", "html"))
    ).collect()
    assert [row.text for row in result] == [
        "",
        "",
        "x",
        "x",
        "\n".join(["long"] * 50_000),
    ]
    assert_extra_columns_preserved(result)
