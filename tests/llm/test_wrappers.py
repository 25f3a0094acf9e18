"""Test wrapper induction on synthetic sites with known main text."""

import random

import pytest
from pyspark.sql.functions import lit

from shelfrank.llm.dom import UNMATCHED, Page, align_layout
from shelfrank.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.texts import prose
from tests.support import collect_rows

SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], SCHEMA
    )
    pages_df = pages_df.withColumns({"host": lit("mine"), "text": lit("mine")})
    rows = collect_rows(
        extract_main_text(pages_df, induce_wrappers(pages_df)),
        "page_id",
        "text",
        "host",
    )
    assert all(host == "mine" for *_, host in rows)
    return [text for _, text, _ in rows]


def make_non_semantic_page(n: int) -> tuple[str, str]:
    """Return the HTML and expected main text of a page without semantic markup hints."""
    title = prose(4, n)
    lines = [prose(3 if n == 1 else 60, 100 * n + k) for k in range(1 + n % 4)]
    ad_html = f"<table><tr><td>{prose(8, n + 1)}</table>" if n % 3 == 0 else ""
    html = (
        f"<div><h1>Daily</h1><a href=/>Home</a> <a href=/{n}>{prose(30, n + 2)}</a></div>{ad_html}"
        f"<div><h1>{title}</h1><div>{''.join(f'<p>{line}' for line in lines)}"
        f"<p>Thanks for reading.</div><div><ul><li>{prose(15, n + 3)}</ul></div></div>"
        f"<div>Page built in {n} ms</div>"
    )
    return html, "\n".join([title, *lines])


def test_drops_constant_nodes_and_extracts_largest_variable_slot(spark):
    pages = [make_non_semantic_page(n) for n in range(30)]
    pages += [pages[0]] * 200
    actual = extract_texts(
        spark, [("https://Daily.example/a", html) for html, _ in pages]
    )
    assert actual == [text for _, text in pages]


def test_template_applies_only_to_its_own_host(spark):
    def make_page(host, n, ending):
        return (
            f"http://{host}/{n}",
            f"<article><p>{prose(9, n)}</p><p>{ending}</p></article>",
        )

    constant_pages = [make_page("a.example", n, "Motto.") for n in range(5)]
    varying_pages = [
        make_page("b.example", n, "Motto." if n < 3 else "") for n in range(5)
    ]
    small_host_pages = [make_page("c.example", n, "Motto.") for n in range(2)]
    has_ending = [
        text.endswith("Motto.")
        for text in extract_texts(
            spark, constant_pages + varying_pages + small_host_pages
        )
    ]
    assert has_ending == [False] * 5 + [True] * 3 + [False] * 2 + [True] * 2


def test_handles_edge_case_pages_and_single_page_hosts(spark):
    html_with_boilerplate = (
        "<!doctype html><title>a<b</title><script>x='<p>no'</script><header>Site</header>"
        "<div id=cookie-bar>Accept</div><div class='page has-sidebar'><article><header>"
        "<h1>Fish &amp; chips</h1>by me</header><p title='a>b'>One<b>  bold\n</b> 1 < 2&#33;<br>Two"
        "<!-- <p>no --><span hidden>no</span><div class='ad-slot'>Buy</div><ul><li>a<li>b</ul>"
        "<form>Mail <button>Go</button></form><section class=comments><article><p>First!"
        "</article></section></article><aside>More</aside></div><footer>Legal"
    )
    long_page_lines = [f"line {n}" for n in range(30_000)]
    pages = [
        ("http://one.example", html_with_boilerplate),
        (None, None),
        ("no scheme", ""),
        ("http://two.example", "just text"),
        ("http://deep.example", "<div>" * 5000 + "deep"),
        (
            "http://long.example",
            "".join(f"<div>{line}</div>" for line in long_page_lines),
        ),
    ]
    assert extract_texts(spark, pages) == [
        "Fish & chips\nOne bold 1 < 2!\nTwo\na\nb",
        *["", "", "just text", "deep"],
        "\n".join(long_page_lines),
    ]
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    "name", ["page-with-sidebar", "post--has-comments", "layout_no_ads"]
)
def test_keeps_text_when_boilerplate_keyword_is_only_a_class_modifier(name):
    page = Page(
        f"<div class={name}><p>Story</p><div class=sidebar-with-ads>Buy</div></div>"
    )
    assert [block.text for block in page.blocks] == ["Story"]


def test_stored_wrappers_apply_to_new_pages_and_unknown_hosts(spark):
    training_pages = [
        (n, "http://daily.example/", make_non_semantic_page(n)[0]) for n in range(10)
    ]
    html, text = make_non_semantic_page(77)
    unseen_pages = [
        (0, "http://daily.example/new", html),
        (1, "http://other.example/", "<p>Hello"),
    ]
    wrappers = induce_wrappers(spark.createDataFrame(training_pages, SCHEMA))
    result_df = extract_main_text(spark.createDataFrame(unseen_pages, SCHEMA), wrappers)
    assert collect_rows(result_df, "page_id", "text") == [(0, text), (1, "Hello")]


def test_tree_matching_prefers_the_larger_subtree_and_keeps_order():
    template = Page("<div><h2></h2><p></p></div><ul></ul>").layout
    page = Page("<ul></ul><div></div><div><h2></h2><pre></pre><p></p></div>").layout
    assert align_layout(page, template) == [0, UNMATCHED, UNMATCHED, 1, 2, UNMATCHED, 3]


@pytest.mark.parametrize("hints", [True, False])
def test_parses_random_malformed_html(hints):
    rng = random.Random(0)
    fragments = '<p> </p> <div> </div> <li> <td> <tr> <a> </a> <nav> <main> </b> < > =" <!-- x &'
    fragments = fragments.split()
    for _ in range(2000):
        page = Page("".join(rng.choices(fragments, k=30)), hints)
        assert align_layout(page.layout, page.layout) == list(range(len(page.layout)))
        assert all(
            block.text and block.node < len(page.layout) for block in page.blocks
        )
