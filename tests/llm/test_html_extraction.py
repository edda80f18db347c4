"""Test main text extraction on hand-written layouts not seen during training. All sites and texts are synthetic."""

from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    TextGenerator,
    assert_adds_columns,
    table,
    with_conflicting_columns,
)
from unspent.llm.dom import Page
from unspent.llm.dom_features import extract_node_features
from unspent.llm.html_extraction import (
    decode_hierarchy,
    extract_main_text,
    fit_extractor,
)

# In these templates, {title} and {main} are article content; {other} and {label} are boilerplate.
LINKS = "<ul>" + '<li><a href="/x">{label}</a></li>' * 6 + "</ul>"
BODY = "<h1>{title}</h1><p>{main}</p><p>{main}</p><h2>{title}</h2><p>{main}</p>"
COMMENT = '<div class="NAME"><span>{label}</span><p>{other} {other}</p><a href="#">{label}</a></div>'
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>{{label}}</title><style>p {{{{}}}}</style></head><body>
        <header><a href="/">{{label}}</a><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <aside><h3>{{label}}</h3><p>{{other}}</p></aside></main><footer><p>{{other}}</p></footer></body></html>""",
    "named divisions": f"""<div id="cookieBanner"><p>{{other}}</p><button>{{label}}</button></div>
        <div id="top-menu">{LINKS}</div><div class="wrap with-sidebar"><div class="entry-content">{BODY}
        <div class="ad-slot">{{other}}</div><p>{{main}}</p></div><div class="sidebar"><p>{{other}}</p>{LINKS}</div>
        </div><div id="comments">{COMMENT.replace("NAME", "comment") * 9}</div><div id="footer">{{other}}</div>""",
    "meaningless names": f"""<a name=top><div class="c1">{LINKS}</div><div class="c2"><div class="c3">{BODY}</div>
        <div class="c4"><h3>{{label}}</h3>{LINKS}</div><div class="c5">{COMMENT.replace("NAME", "c6") * 4}</div></div>
        <div class="c7">{{other}} <a href="/">{{label}}</a></div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>{{label}}</a><tr><td>{LINKS}<td><h1>{{title}}</h1>{{main}}<br><br>
        {{main}}<br><br>{{main}}<tr><td colspan=2><small>{{label}}</small></table>""",
    "clutter within": f"""<nav>{LINKS}</nav><article><header><h1>{{title}}</h1></header><p>{{main}}<p>{{main}}
        <aside>{{other}}</aside><ul><li>{{title}}<li>{{title}}</ul><blockquote>{{main}}</blockquote>
        <form><label>{{label}}</label><input></form><div style="display: none">{{other}}</div><p>{{main}}</p>
        <section class="comments">{COMMENT.replace("NAME", "item") * 2}</section>
        <footer>{{label}}</footer></article>""",
    "misleading and run-together names": f"""<form><div id=mainnav>{LINKS}</div><div class="content-with-sidebar">
        <div class="story no-ads"><h2>{{title}}</h2><section><div><p>{{main}}</div></section><div class=adbox>{{other}}
        </div><section><div><p>{{main}}</div></section></div><div class=usercomments><p>{{other}}<p>{{other}}</div>
        </div><div id=pagefooter>{{other}}</div></form>""",
    "bare": "<p>{main}</p>",
}


class TemplateFiller(dict):
    """Generate text for each template placeholder and record the expected article content."""

    def __init__(self, seed):
        self.writer = TextGenerator(seed)
        self.article = []

    def __missing__(self, name):
        min_words, max_words = {
            "title": (3, 9),
            "main": (15, 90),
            "other": (8, 30),
            "label": (1, 2),
        }[name]
        text = self.writer.text(self.writer.randint(min_words, max_words)) + "." * (
            max_words > 10
        )
        self.article += [text] * (name in ("title", "main"))
        return text


def pages(spark, htmls):
    return table(
        spark, page_id=(range(len(htmls)), pa.int64()), html=(htmls, pa.string())
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(pages(spark, []))


@pytest.fixture
def extract(spark, model):
    return lambda htmls: [
        row.text
        for row in extract_main_text(pages(spark, htmls), model)
        .sort("page_id")
        .collect()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(extract, layout):
    fillers = [TemplateFiller(seed) for seed in range(40)]
    texts = extract([LAYOUTS[layout].format_map(filler) for filler in fillers])
    assert (
        sum(text == " ".join(filler.article) for text, filler in zip(texts, fillers))
        >= 38
    )


def test_handles_html_entities_whitespace_and_inline_markup(extract):
    html = """<article><h1> Caf&eacute;\n&amp; bar </h1><p>One<b>word</b> <i>and</i>\t&#x1F642; 1 &lt; 2.<br>Next
        <script>var end = "</p>";</script><!-- <p>note</p> --> line, <a href="x>y">linked</a> here.<p>Last.</article>"""
    assert extract([html]) == [
        "Café & bar Oneword and 🙂 1 < 2. Next line, linked here. Last."
    ]


def test_handles_null_empty_malformed_deeply_nested_and_long_pages(
    spark, model, extract
):
    sentence = TextGenerator(0).text(40) + "."
    htmls = [
        None,
        "",
        "<html></html>",
        f"<p>{sentence}<![odd]></div></b><a href='cut",
        "<div>" * 5000 + sentence,
    ]
    htmls += ["<article>" + f"<p>{sentence}</p>" * 5000] * 2
    assert extract(htmls) == [
        "",
        "",
        "",
        sentence,
        sentence,
        *[" ".join([sentence] * 5000)] * 2,
    ]
    input_df = with_conflicting_columns(pages(spark, htmls[:4])).selectExpr(
        "*", "'theirs' AS text"
    )
    assert_adds_columns(extract_main_text(input_df, model), input_df, "text")
    assert extract([]) == []


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<p> </p> <li> <td> </tr> <a> </a> <svg> <![ <!-- & < x".split(),
                "<a hidden>",
            ]
        )
    )
)
def test_malformed_html_parses_to_valid_tree_with_finite_features(fragments):
    page = Page("".join(fragments))
    assert all(
        parent < node < page.ends[parent]
        for node, parent in enumerate(page.parents)
        if node
    )
    assert abs(extract_node_features([page, page])).max() < 1e6


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decoding_maximizes_score_under_hierarchy_constraint(nodes):
    parents = [raw_parent % max(1, node) for node, (raw_parent, _) in enumerate(nodes)]
    margins = [margin for _, margin in nodes]
    candidate_masks = [
        (True, *rest) for rest in product((False, True), repeat=len(nodes) - 1)
    ]
    scores = {
        mask: sum(margin * keep for margin, keep in zip(margins, mask))
        for mask in candidate_masks
        if all(mask[parent] for parent, keep in zip(parents, mask) if keep)
    }
    assert scores[tuple(decode_hierarchy(parents, margins))] == max(scores.values())
