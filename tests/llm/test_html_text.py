import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.html_text import cluster_threshold, main_text, smooth
from tests.llm.support import random_text

ONE, TWO, NOISE = (random_text(random.Random(seed), 60) for seed in range(3))
LINKS = "<ul>" + '<li><a href="/">Link</a></li>' * 6 + "</ul>"
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p><p>End.</p>"
ARTICLE = f"Title\n\n{ONE}\n\nYes.\n\n{TWO}\n\nEnd."


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{BODY}</main><footer>{NOISE}",
        f"<div>Site</div>{LINKS}<div>{BODY}</div>{LINKS}<div>© Site</div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}<tr><td>© Site</table>",
        f'<div class="cookieNotice">{NOISE}</div><div>{BODY}</div><div id="comments"><p>{NOISE}',
        f"<article>{BODY}<aside>{NOISE}</aside><article><p>{NOISE}</p></article></article>",
        f"<article>{BODY}<form><label>Name</label><textarea><p>{NOISE}</textarea></form></article>",
        f"<article>{BODY}</article><article><h2>A teaser</h2></article>",
        f'<div class="has-sidebar"><div>{BODY}</div><div class="sidebar">{NOISE}</div></div>',
        f"<form><nav>{LINKS}</nav><article>{BODY}</article><footer>{NOISE}</footer></form>",
        f'<title>{NOISE}</title><script>"<p>{NOISE}"</script>{BODY}<div hidden>{NOISE}</div>',
        f"<![if x]><!-- <p>{NOISE}</p> --></div></p>{BODY}<a href='cut",
        BODY.replace("<p>Yes", f'<div class="ad-slot"><p>{NOISE}</p></div><p>Yes'),
        "<article>" + BODY.replace("<h1>Title</h1>", "<header><h1>Title</h1></header>"),
        "<main>" + BODY.replace("<h1>Title</h1>", "<header><h1>Title</h1></header>"),
        "<div>"
        + BODY.replace(
            "<h1>Title</h1>", '<div class="post-header"><h1>Title</h1></div>'
        ),
        f'<form><div class="menu">{LINKS}</div><div>{BODY}</div></form><footer>{NOISE}</footer>',
        f'Site<div class="content-sidebar-wrap"><article>{BODY}</article><aside>{NOISE}</aside>',
        f'<p>Site</p><article class="post comments-open">{BODY}</article><footer>{NOISE}</footer>',
        f'<div>{BODY}</div><div id="comments"><article><h1>Re</h1><p>{NOISE}<p>{NOISE}<p>{NOISE}',
        f'<main>{BODY}<ol class="commentlist"><li><p>{NOISE}</p></li></ol></main>',
        f'<main>{BODY}<div itemprop="comment"><p>{NOISE}</p></div></main>',
        f'<main>{BODY}<section aria-label="Comments"><p>{NOISE}</p></section></main>',
        f'<main><section aria-label="Why ads fail">{BODY}</section></main>',
    ],
    ids=lambda page: page.replace(BODY, "…")
    .replace(NOISE, "…")
    .replace(LINKS, "…")[:50],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE


def test_decodes_entities_and_collapses_whitespace_in_blocks():
    page = (
        "<article><p> a&amp;b\n\t&#233;<b>c<br>d<p>un<i>broken</i> <a href=x>link</a> &lt;p&gt;"
        "<ul><li>one<li>two<ul><li>inner</ul></ul><pre>x\n  y</pre>tail"
    )
    blocks = ["a&b éc d", "unbroken link <p>", "one", "two", "inner", "x y", "tail"]
    assert main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize(
    "page", ["", " ", "<p></p>", LINKS, f"<nav>a</nav><footer>{NOISE}"]
)
def test_page_without_content_returns_empty_text(page):
    assert main_text(page) == ""


def test_boilerplate_with_heading_is_excluded():
    assert main_text("<form><h1>Log in</h1><p>Your name</p></form>") == ""
    assert main_text(f"<header><h1>Site</h1><p>{ONE}</p><p>{TWO}</p></header>") == ""


def test_decodes_numeric_character_references_of_any_length():
    assert main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


def test_handles_deeply_nested_html():
    assert main_text("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*'<>/!&[-?= "#;', "p", "li", "td", "a", "<p>", "<script>"])
    )
)
def test_handles_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_smoothing_preserves_constant_input_and_clustering_keeps_uniform_page():
    assert smooth(np.full(2, 3.0), 2.0) == pytest.approx([3, 3])
    assert cluster_threshold(np.array([5.0, 5.5, 6.0])) < 5
    assert 1 < cluster_threshold(np.array([0.2, 1.0, 5.0, 6.0])) < 5
