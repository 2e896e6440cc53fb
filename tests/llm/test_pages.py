"""Tests for wrapper inference and main-text extraction. All pages are synthetic."""

import html
import random
import re
from functools import reduce

import pytest

from shelftally.llm import queries
from shelftally.llm.pages.content import extract_article_text
from shelftally.llm.pages.extraction import extract_main_text, infer_wrappers
from shelftally.llm.pages.markup import parse
from shelftally.llm.pages.wrappers import Node, merge
from tests.llm.corpus import collect_by_id, prose
from tests.support import make_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in ["Home", "News", "Contact"]
)
LEGAL_TEXT = (
    "Everything on this site is provided as it is and without any warranty. " * 9
)

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav><ul>{menu}</ul></nav><main><article>"
    "<header><h1>{title}</h1></header>{body}<div class='share-box'>{aside}</div></article>"
    "<section id=comments>{comments}</section></main><aside>{aside}</aside>"
    "<footer>{legal}</footer>",
    "named": "<div id=top><ul class=menu>{menu}</ul></div><div class=cookieNotice>{legal}</div>"
    "<div class='page with-sidebar'><div class=post><h1>{title}</h1><div class=text>{body}</div>"
    "<div class=comments>{comments}</div></div><div class=sidebar><p>{aside}</div></div>",
    "meaningless names": "<div class=q><ul>{menu}</ul></div><div class=w><div class=e><h1>{title}"
    "</h1>{body}<div class=z>Tell your friends about us</div><ul>{menu}</ul></div><div class=r>"
    "{comments}</div></div><div class=t><p>{legal}</p></div>",
    "comments beside the text": "<div class=e><h1>{title}</h1><div class=f>{body}</div>"
    "<div class=r><h3>Readers say</h3>{comments}</div></div><div class=t>{legal}</div>",
    "no names": "<div><ul>{menu}</ul></div><div><h1>{title}</h1></div><div>{body}</div>"
    "<div><p>{legal}</p></div>",
    "numbered names": "<div class=col-2><p>{legal}</div><div class=col-8><h1>{title}</h1>{body}"
    "</div><div class=col-3><p>{aside}</div>",
    "flat": "<ul>{menu}</ul><h1>{title}</h1>{body}<div>{legal}</div>",
    "table in a form": "<form><table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}"
    "<tr><td colspan=2>{legal}</table></form>",
}


def make_site_page(layout, seed):
    """Return a generated page's HTML and its expected article text."""
    rng = random.Random(seed)
    lines = [prose((seed, i), 12) for i in range(12)]
    title, *paragraphs = lines[: rng.randint(3, 7)]
    comments = "".join(
        f"<div class=c><div class=a>reader {rng.random()}</div><p>{line}</p></div>"
        for line in lines[7 : rng.randint(7, 12)]
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    fields = {
        "menu": MENU_HTML,
        "legal": LEGAL_TEXT,
        "aside": prose(-seed, 9),
        "comments": comments,
    }
    page = LAYOUTS[layout].format(title=title, body=body, **fields)
    return f"<html><head><title>x</title></head><body>{page}", "\n".join(
        [title, *paragraphs]
    )


def induce_wrapper(*pages):
    return reduce(merge, (parse(page).tree for page in pages))


def test_merge_infers_optional_groups_repeated_groups_and_slots():
    wrapper = induce_wrapper(
        "<h2>Books</h2><h3>Ann</h3><ul><li>One</ul>",
        "<h2>Books</h2><h3>Bob</h3><p>New!</p><ul><li>Two<li>Three</ul>",
    )
    assert str(wrapper) == "html(h2(#text) h3(#text) p(#text)? ul((li(#text))+))"
    assert [node.slot.is_template for node in wrapper.walk() if node.slot][:2] == [
        True,
        False,
    ]
    repeated_div_wrapper = induce_wrapper(
        "<div>a</div><h2>End</h2>", "<div>b</div><div>c</div><h2>End</h2>"
    )
    assert str(repeated_div_wrapper) == "html((div(#text))+ h2(#text))"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_host_wrapper_extracts_articles(layout):
    pages, articles = zip(*(make_site_page(layout, seed) for seed in range(12)))
    wrapper = induce_wrapper(*pages)
    assert (
        tuple(extract_article_text(parse(page), wrapper) for page in pages) == articles
    )


def test_occasional_notice_is_inferred_as_optional_not_repeated():
    article_template = "<div><p>{0} one<p>{0} two</div>"
    wrapper = induce_wrapper(
        article_template.format("a"),
        "<div><p>notice</div>" + article_template.format("b"),
    )
    assert str(wrapper) == "html(div(p(#text))? div((p(#text))+))"


def test_preserves_headings_and_table_headers_shared_by_all_articles():
    page_template = (
        "<div><section><h2>Facts</h2><table><tr><th>Size<td>{}</table></section></div>"
    )
    pages = [page_template.format(i) for i in range(9)]
    assert (
        extract_article_text(parse(pages[3]), induce_wrapper(*pages))
        == "Facts\nSize\n3"
    )


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_single_page_extraction_uses_markup_heuristics(layout):
    for page, article in (make_site_page(layout, seed) for seed in range(12)):
        assert extract_article_text(parse(page), induce_wrapper(page)) == article


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#x21; &eacute;\n\t c&nbsp;d</p>", "a &lt; b! é c d"),
        ("<p>un<b>bro</b>ken <a href='x>y'>link</a>", "unbroken link"),
        ("<p>first<br>next<p><i>open", "first\nnext\nopen"),
        (
            "<script>a='</p><p>no'</script><!-- <p>no --><STYLE>p{}</STYLE><p>1 < 2",
            "1 < 2",
        ),
        (
            "<article><p>a<h2>b</h2><ul><li>c<li>d</ul><p>a</article>junk",
            "a\nb\nc\nd\na",
        ),
        (
            "<p>a <span class=ad>buy <span>it</span> now</span><button>go</button> b",
            "a b",
        ),
        (
            "<div class=post-header><h1>a</h1><p>by me</div><div><p>the body</div>",
            "a\nthe body",
        ),
        ("<header><h1>site</h1></header><div><p>the body</div>", "the body"),
        pytest.param(
            f"<p>a&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}", id="huge reference"
        ),
        (
            "<div class=x><div>first</div><div>and second</div></div>",
            "first\nand second",
        ),
        (
            "<article><h1>a</h1><p>body</article><article><p>a reader</article>",
            "a\nbody",
        ),
        ("plain text", "plain text"),
        ("<p>cut <a href=", "cut"),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(
            "<div>line</div>" * 20_000, "\n".join(["line"] * 20_000), id="wide"
        ),
    ],
)
def test_decodes_entities_and_tolerates_malformed_html(page, text):
    assert extract_article_text(parse(page), induce_wrapper(page)) == text


def test_random_markup_merges_and_yields_subsequence_of_page_blocks():
    rng = random.Random(0)
    tags = "div p li ul td tr h1 article nav section".split()
    fragments = [
        *(f"<{t}>" for t in tags),
        *(f"</{t}>" for t in tags),
        "<div class=k>",
        *"abcdefgh",
    ]
    for _ in range(150):
        pages = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(5)]
        wrapper = induce_wrapper(*pages)
        for page in map(parse, pages):
            remaining_blocks = iter(page.blocks)
            assert all(
                line in remaining_blocks
                for line in extract_article_text(page, wrapper).splitlines()
            )


def test_infers_wrappers_per_host_without_treating_duplicates_as_boilerplate(spark):
    site_pages = [
        (h, *make_site_page(layout, n))
        for h, layout in enumerate(LAYOUTS)
        for n in range(12)
    ]
    site_pages += site_pages[-1:] * 50
    rows = [
        (i, f"https://Host{h}.example/{i}", page)
        for i, (h, page, _) in enumerate(site_pages)
    ]
    edge_case_rows = [
        (900, None, "<p>no url"),
        (901, "::", None),
        (None, "http://lone.example", ""),
    ]
    pages_df = make_df(spark, rows + edge_case_rows, PAGE_SCHEMA)
    expected = [(i, text, len(text)) for i, (_, _, text) in enumerate(site_pages)]
    actual = collect_sorted_rows(
        extract_main_text(pages_df.repartition(3)), "page_id", "text", "n_chars"
    )
    assert actual == [(None, "", 0), *expected, (900, "no url", 6), (901, "", 0)]
    assert collect_sorted_rows(
        infer_wrappers(pages_df.repartition(7))
    ) == collect_sorted_rows(infer_wrappers(pages_df))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(queries.page_main_text(spark, sample_dir), "page_id")
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert actual[page.page_id]["text"] == "\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    "control",
    [
        "<button><svg>icon</button>",
        "<span class=ad><span>Buy</span> now</span>",
        "<button><i>Press" * 20_000 + "</button>" * 20_000,
    ],
    ids=["unclosed icon", "nested", "deeply nested"],
)
def test_preserves_text_after_skipped_inline_element(control):
    assert (
        extract_article_text(parse(f"<p>Before {control} after</p>"), Node("html"))
        == "Before after"
    )
