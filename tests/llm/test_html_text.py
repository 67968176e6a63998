import math
import random
import time
from itertools import count

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm.html_text import extract_main_text
from rainledger.llm.kernels.density import (
    HINT_DISCOUNT,
    PageDensity,
    composite_density,
    extract_page_text,
)
from tests.llm.corpus import PAGES_SCHEMA, generate_text, sorted_rows, table

LINES = [
    " ".join(generate_text(seed, n_words).split())
    for seed, n_words in enumerate([60, 2, 90, 45, 1, 70])
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))
ASIDE = " ".join(generate_text(50, 25).split())
LONG_ASIDE = "".join(f"<p>{generate_text(seed, 80)}</p>" for seed in range(60, 68))
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <nav> <header> <h1> <h2> comments <![x <!-- &# < x <form>".split()
HTML_FRAGMENTS += [
    '<div class="ad-slot">',
    "<article>",
    "<script>",
    "<b>",
    '="',
    "&#99999999999",
    "word " * 30,
]


def render_posts(template):
    return "".join(
        template.format(name=f"Reader {n}", text=generate_text(n, 200))
        for n in range(30)
    )


# Synthetic page layouts, each containing the same headline and article.
LAYOUTS = {
    "semantic tags": f"""
        <html><head><title>No</title><style>p {{}}</style><script>var t = "</p>";</script></head><body>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><!-- note -->
        <main><article><header><h1>Headline</h1><p>By someone</p></header>{BODY}
        <footer>{ASIDE}</footer></article></main><aside>{LONG_ASIDE}</aside><footer>{ASIDE}</footer>""",
    "class names": f"""
        <div class="cookieBanner">{ASIDE}</div><div id="top-menu"><ul>{LINKS}</ul></div>
        <div class="post"><h1>Headline</h1><div class="ad">{ASIDE}</div>{BODY}
        <form><label>{ASIDE}</label><button>Send</button></form></div><div id="comments">{LONG_ASIDE}</div>""",
    "no hints": f"""
        <div class="x1"><ul>{LINKS}</ul></div><div class="x2">{ASIDE}</div>
        <div class="x3"><h2>Headline</h2>{BODY}<ul>{LINKS}</ul></div><div class="x4"><p>{ASIDE}</p></div>""",
    "layout table": f"""
        <table><tr><td><ul>{LINKS}</ul><td><h2>Headline</h2>{BODY}<tr><td>{ASIDE}</table>""",
    "split into parts": f"""
        <ul>{LINKS}</ul><div><h2>Headline</h2><div class="part"><p>{'<p>'.join(LINES[:5])}</div>
        <div class="x">{ASIDE}</div><div class="part"><p>{LINES[5]}</p></div></div>""",
    "wrapped in a form": f"""
        <form><div class="with-sidebar"><div><h1>Headline</h1>{BODY}<p hidden>{ASIDE}</p></div>
        <div class="sidebar">{ASIDE}</div></div></form>""",
    "comments inside the article": f"""
        <article><h1>Headline</h1>{BODY}<section><h2>Comments (8)</h2><article>{LONG_ASIDE}</article></section>""",
    "comments without a class": f"""
        <main><div><h1>Headline</h1>{BODY}</div><div><h3>8 <b>Kommentare</b></h3><h4>Ann</h4>{LONG_ASIDE}</div>""",
    "headline deep in a header": f"""
        <article><div class="entry-header"><div><h1>Headline</h1></div><p>By someone</p>
        <div class="share"><h3>Share</h3></div></div><div class="entry-content">{BODY}</div></article>""",
    "header beside the body": f"""
        <div><header><h1>Site</h1></header>
        <div class="post"><header><h1>Headline</h1></header><div>{BODY}</div></div></div>""",
    "headings named like furniture": f"""
        <article><h1 id="social-work">Headline</h1><p>{LINES[0]}<h2 class="section-header">{LINES[1]}</h2>
        <p>{'<p>'.join(LINES[2:])}</article>""",
    "topics as classes": f"""
        <h1>Site</h1><article class="tag-social category-ads has-comments"><h2>Headline</h2>{BODY}</article>""",
    "hidden by style": f"""
        <article><h1>Headline</h1><div style="DISPLAY: none">{ASIDE}</div>{BODY}
        <p style="visibility:hidden">{ASIDE}</p><ins class="adsbygoogle">{ASIDE}</ins></article>""",
    "table of long cells": f"""
        <ul>{LINKS}</ul><div><h1>Headline</h1><table><tr><td><p>{'<p>'.join(LINES[:5])}</table>
        <p>{LINES[5]}</p></div>""",
    "section among other text": f"""
        <ul>{LINKS}</ul><main><h1>Headline</h1><section><p>{'<p>'.join(LINES[:4])}</section>
        <ul><li>{LINES[4]}</ul><blockquote>{LINES[5]}</blockquote><ul>{LINKS}</ul></main>""",
    "misnested inline tag": f"""
        <span><article><h1>Headline</span></h1>{BODY}</article><div>{ASIDE}</div>""",
    "wrapper named after the sidebar": f"""
        <h1>Site</h1><div class="content-sidebar-wrap"><article><h2>Headline</h2>{BODY}</article>
        <div class="sidebar-primary">{LONG_ASIDE}</div></div>""",
    "article open for comments": f'<h1>Site</h1><article class="comments-open"><h1>Headline</h1>{BODY}</article>',
    "everything in widgets": f"""
        <div class="site-top-menu">{ASIDE}</div><div><div class="part builder-widget builder-widget-heading">
        <div class="builder-widget-container"><h1>Headline</h1></div></div><div class="part builder-widget">
        <div class="builder-widget-container">{BODY}</div></div><div class="ad-slot">{ASIDE}</div></div>""",
    "body in a widget": f'<div><h1>Headline</h1><div class="builder-widget-container">{BODY}</div></div>',
    "sections with telling ids": f"""
        <article><h1>Headline</h1><section id="related-work"><p>{LINES[0]}</section><section id="social-impact">
        <h2>{LINES[1]}</h2><p>{LINES[2]}</section><div class="ad-slot">{ASIDE}</div><p>{'<p>'.join(LINES[3:])}
        <div id="related-posts"><h3>Related posts</h3><ul>{LINKS}</ul></div></article>""",
    "thread under a foreign heading": f"""
        <div><h1>Headline</h1>{BODY}</div><div><h2>Commenti</h2>{render_posts("<p>{text}</p>")}</div>""",
    "thread beside the story": f"""
        <main><article><h1>Headline</h1>{BODY}</article><section><h2>Commenti</h2>{render_posts("<p>{text}</p>")}""",
    "unsigned posts beside the paragraphs": f"""
        <h1>Headline</h1>{BODY}<div><h3>Commenti</h3>{render_posts("<div><p>{text}</p></div>")}</div>""",
    "signed posts without a heading": f"""
        <article><h2>Headline</h2>{BODY}<div id="x">{render_posts("<div><b>{name}</b> {text}</div>")}</div></article>""",
    "signed posts in a list": f"""
        <main><h1>Headline</h1>{BODY}<h3>Opinie</h3><ol>{render_posts("<li><div><cite>{name}</cite><p>{text}</div>")}</ol>""",
    "one long comment as an article": f"""
        <div><h1>Headline</h1>{BODY}</div><div id="comments"><article>{LONG_ASIDE}</article></div>""",
    "embedded thread": f'<article><h1>Headline</h1>{BODY}<div id="disqus_thread">{LONG_ASIDE}</div></article>',
    "unclosed tags": f"<nav>{LINKS}</nav><article><h1>Headline</h2><p><b>{'<br><p><b>'.join(LINES)}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == ["Headline", *LINES]


def test_normalizes_entities_whitespace_and_inline_markup():
    html = "<article><p> a &amp;\n\t b &lt;i&gt; &#x1F327; un<b>bro</b>ken <a href=x>link</a> </p>c<ul><li>d<li>e"
    assert extract_page_text(html) == "a & b <i> \U0001f327 unbroken link\nc\nd\ne"


def test_second_section_no_longer_than_first_is_not_treated_as_comment_thread():
    page = f"<div><h1>Headline</h1>{BODY}</div><div><h2>More</h2>{BODY}</div>"
    assert extract_page_text(page).split("\n") == ["Headline", *LINES, "More", *LINES]


def test_boilerplate_hint_on_sole_text_block_is_ignored_only_inside_article():
    assert (
        extract_page_text(
            '<article><h1>A long headline</h1><div class="text-widget"><p>Brief.'
        )
        == "A long headline\nBrief."
    )
    assert (
        extract_page_text('<div class="ad-slot">Buy now</div><article></article>') == ""
    )


def test_keeps_article_section_titled_comments():
    html = "<article><h1>Syntax</h1><h2>Comments</h2><p>Use a hash.</p><h2>Strings</h2><p>Use quotes.</p>"
    assert (
        extract_page_text(html) == "Syntax\nComments\nUse a hash.\nStrings\nUse quotes."
    )


@pytest.mark.parametrize(
    "part, text",
    [
        (
            '<p>It closed at <span class="share-price">41.20</span> <b class="ad">today</b>',
            "It closed at 41.20 today",
        ),
        (
            "<header><p>By someone</p><p>The <i>lead</i> stays.</p></header>",
            "The lead stays.",
        ),
        (
            '<div class="related-work"><h2>2 Related Work</h2><p>Others tried.</div>',
            "2 Related Work\nOthers tried.",
        ),
        ('<table><tr class="header"><th>Year<tr><td>1999</table>', "Year\n1999"),
        (
            f"<h2>Steps</h2><ol>{'<li><b>Stir</b> it' * 3}</ol>",
            "Steps" + "\nStir it" * 3,
        ),
        (
            f"<div><h2>FAQ</h2>{'<div><h3>Why?</h3><p>Because.</div>' * 3}</div>",
            "FAQ" + "\nWhy?\nBecause." * 3,
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};", "\ufffd A \ufffd"),
        (
            '<p title="a > b">1 < 2<svg/> <a href=/x/>too</a><p class="cut off',
            "1 < 2 too",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_keeps_content_that_resembles_boilerplate_or_markup(part, text):
    assert extract_page_text(f"<article><h1>Headline</h1>{BODY}{part}") == "\n".join(
        ["Headline", *LINES, text]
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<a ",
        '<a b="',
        "<!--",
        "<![",
        "&#1",
        "<div>x<div>y</div>",
        "<h2>x<b>",
        "<li><ul>",
    ],
)
def test_runs_in_linear_time_on_malformed_html(unit):
    def measure_cpu_seconds(repeats):
        start_time = time.process_time()
        extract_page_text(f"<h1>Headline</h1>{BODY}{unit * repeats}")
        return time.process_time() - start_time

    assert measure_cpu_seconds(20_000) < 30 * measure_cpu_seconds(2000) + 0.5


@pytest.mark.parametrize("seed", range(4))
def test_densest_subtree_matches_naive_recursion(seed):
    rng, node_ids = random.Random(seed), count()

    def generate_tree(tag, depth):
        """Return a random node as (tag, unique class, hint class, direct text length, children)."""
        hint_class = (
            rng.choice(["", "", "", "sidebar", "ad-slot"]) if tag == "div" else ""
        )
        child_tags = {"p": ["a", "i"], "a": [], "i": []}.get(
            tag, ["div", "div", "p", "p", "a"]
        ) * (depth < 5)
        children = [
            generate_tree(rng.choice(child_tags), depth + 1)
            for _ in range(rng.randrange(5) if child_tags else 0)
        ]
        return (
            tag,
            f"n{next(node_ids)}" * (tag != "body"),
            hint_class,
            rng.choice([0, 9, rng.randrange(400)]),
            children,
        )

    def render_html(node):
        tag, unique_class, hint_class, chars, children = node
        return f'<{tag} class="{unique_class} {hint_class}">{"x" * chars}{"".join(map(render_html, children))}</{tag}>'

    def flatten(node, is_link=False):
        is_link = is_link or node[0] == "a" or node[2] == "sidebar"
        return [
            (node, is_link),
            *(pair for child in node[4] for pair in flatten(child, is_link)),
        ]

    def compute_density(node, link_ratio):
        nodes = flatten(node)
        chars = sum(n[3] for n, _ in nodes)
        link_chars = sum(n[3] * is_link for n, is_link in nodes)
        return composite_density(
            chars,
            len(nodes) - 1,
            link_chars,
            sum(n[0] == "a" for n, _ in nodes[1:]),
            link_ratio,
        )

    def count_weighted_chars(node, weight):
        weight = HINT_DISCOUNT if node[2] == "ad-slot" else weight
        return weight * node[3] + sum(
            count_weighted_chars(child, weight) for child in node[4]
        )

    def iter_density_sums(node, link_ratio, weight=1):
        weight = HINT_DISCOUNT if node[2] == "ad-slot" else weight
        children = [
            child
            for child in node[4]
            if child[2] != "sidebar" and count_weighted_chars(child, 1)
        ]
        discounted = (
            compute_density(child, link_ratio)
            * count_weighted_chars(child, weight)
            / sum(n[3] for n, _ in flatten(child))
            for child in children
        )
        yield sum(
            discounted, weight * composite_density(node[3], 1, 0, 0, link_ratio)
        ), node[1]
        yield from (
            pair
            for child in children
            if child[0] == "div"
            for pair in iter_density_sums(child, link_ratio, weight)
        )

    for body in (generate_tree("body", 0) for _ in range(100)):
        link_ratio = sum(n[3] * is_link for n, is_link in flatten(body)) / max(
            sum(n[3] for n, _ in flatten(body)), 1
        )
        assert (
            PageDensity(render_html(body)).densest().first_class
            == max(iter_density_sums(body, link_ratio), key=lambda pair: pair[0])[1]
        )


def test_composite_density_matches_formula():
    base = math.log(200 / 160 * 40 + 0.25 * 200 + math.e)
    assert composite_density(200, 8, 40, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 4) / math.log(base)
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == line.strip() for line in text.splitlines())


def test_edge_case_rows(spark):
    long_text = " ".join(generate_text(9, 200_000).split())
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", "bare text", "bare text"),
        (2, "u", "bare text", "bare text"),
        (3, "u", f"<nav>{LINKS}</nav><article></article><footer>{ASIDE}</footer>", ""),
        (4, "u", f"{'<div>' * 20_000}deep", "deep"),
        (
            5,
            "u",
            f"<article><p>{long_text}</p><p>end</p></article>",
            f"{long_text}\nend",
        ),
    ]
    pages_df = table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    assert sorted_rows(extract_main_text(pages_df)) == sorted_rows(
        (*case[:2], case[3]) for case in cases
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
