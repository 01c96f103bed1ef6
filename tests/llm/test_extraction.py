"""Test main text extraction on the sample pages and on small synthetic sites."""

import html
import random
import re

import pytest

from fleetledger.llm.extraction import _PageOutline, extract_text
from fleetledger.llm.markup import Page
from fleetledger.llm.queries import page_texts
from fleetledger.llm.steps import BROADCAST_ROWS_CONF
from tests.llm.corpus import prose, sample_rows
from tests.support import create_df, rows_of

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def texts_of(spark, pages):
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [text for _, text in rows_of(extract_text(pages_df), "page_id", "text")]


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in sample_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        rows_of(page_texts(spark, medium_dir), "page_id", "url", "text", "n_chars")
        == expected
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<P>a\n <B>b</B>c<p>d<br/>e</div>f", ["a bc", "d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#x41;&nbsp;&eacute; 1 < 2", ["<p> &amp; A é 1 < 2"]),
        (
            '<script>x="</p><p>"</script ><!-- <p>c --><style>p{}</style><title>t</title>a',
            ["a"],
        ),
        ("<a title='x > y' href=z>a</a><img alt=\">\">b", ["ab"]),
        (
            "a<span hidden><span>b</span>c</span>d<svg><text>e</text></svg><svg/>f",
            ["adf"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless numbers"
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ('a<p class="cut off', ["a"]),
    ],
)
def test_parses_malformed_html_into_blocks(source, blocks):
    assert Page(source).blocks == blocks


def test_parser_handles_fuzzed_html():
    rng = random.Random(3)
    tags = "a article div h1 header li main nav p script span svg table td".split()
    fragments = [
        *"<>/=\"'& x",
        "<!--",
        "-->",
        "<div class=ad>",
        "<b hidden>",
        "&#x110000;",
        "&#55296;",
    ]
    fragments += [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    for _ in range(5000):
        outline = _PageOutline("".join(rng.choices(fragments, k=rng.randint(0, 40))))
        template = {subtree for subtree, *_ in outline.subtrees() if rng.random() < 0.3}
        text, _ = outline.main_text(template)
        assert all(
            line and line == " ".join(line.split()) for line in text.splitlines()
        )


@pytest.mark.parametrize("broadcast_rows", ["0", "1000000"])
def test_removes_unmarked_boilerplate_by_per_host_frequency(
    spark, settings, broadcast_rows
):
    settings({BROADCAST_ROWS_CONF: broadcast_rows})
    rng = random.Random(1)
    bodies = [[prose(rng, 20), prose(rng, 20)] for _ in range(30)]
    for body in bodies[:9]:
        body.append("A saying that some articles quote.")
    bodies += [bodies[-1]] * 9

    def render_page(index, body):
        header = f"<div class=x{index}>Welcome</div><div><p>Offer {index % 5}</p></div>"
        return f"{header}<div><p>{'<p>'.join(body)}<p>Thanks for reading</div>"

    pages = [
        (f"http://One.example/{i}", render_page(i, body))
        for i, body in enumerate(bodies)
    ]
    texts = texts_of(spark, [*pages, ("http://two.example/", pages[20][1])])
    assert texts[:-1] == ["\n".join(body) for body in bodies]
    assert texts[-1] == "\n".join(
        ["Welcome", "Offer 0", *bodies[20], "Thanks for reading"]
    )


def test_removes_in_article_boilerplate_but_keeps_duplicate_articles(spark):
    rng = random.Random(2)
    boilerplate = "<p>Tell a friend"
    bodies = [prose(rng, 30) for _ in range(6)]
    pages = [
        ("http://one.example/", f"<article><p>{body}{boilerplate}") for body in bodies
    ]
    pages += [
        ("http://two.example/", f"<article><p>{bodies[0]}<p>{i}") for i in range(6)
    ]
    pages += [("http://three.example/", f"<div>{bodies[0]}</div>")] * 6
    expected = [*bodies, *(f"{bodies[0]}\n{i}" for i in range(6)), *[bodies[0]] * 6]
    assert texts_of(spark, pages) == expected


@pytest.mark.parametrize("broadcast_rows", ["0", "1000000"])
def test_removes_notice_repeated_within_url_directory_or_language(
    spark, settings, broadcast_rows
):
    settings({BROADCAST_ROWS_CONF: broadcast_rows})
    rng, pages, bodies = random.Random(4), [], []
    sites = {
        "one": ("shop/", "en"),
        "two": ("a/b/shop/", "en"),
        "three": ("a/b/", "de"),
    }
    for host, notice_scope in sites.items():
        for i in range(20):
            directory, language = notice_scope if i < 8 else ("a/b/", "en")
            bodies.append(prose(rng, 30))
            page = (
                f"<html lang={language}><article><p>{bodies[-1]}"
                + "<p>Prices vary" * (i < 8)
            )
            pages.append((f"http://{host}.example/{directory}{i}/", page))
    assert texts_of(spark, pages) == bodies


def test_removes_boilerplate_longer_than_article(spark):
    rng = random.Random(5)
    boilerplate = prose(rng, 200)
    articles = [(prose(rng, 4), prose(rng, 8)) for _ in range(6)]
    pages = [
        ("http://one.example/", f"<article><p>{boilerplate}<h1>{title}</h1><p>{body}")
        for title, body in articles
    ]
    pages += [
        ("http://two.example/", f"<article><p>{title}<p>{body}<p>{boilerplate}")
        for title, body in articles
    ]
    assert texts_of(spark, pages) == ["\n".join(article) for article in articles] * 2


def test_directory_of_duplicates_keeps_article_but_drops_host_boilerplate(spark):
    rng = random.Random(6)
    article = prose(rng, 60)
    texts = [("news", [f"Title {i}", prose(rng, 30)]) for i in range(10)]
    texts += [
        ("print", ["One title", article, f"Printed on day {i}"]) for i in range(6)
    ]
    pages = [
        (
            f"http://one.example/{directory}/x",
            f"<article><h1>{title}</h1><p>{'<p>'.join(body)}<p>Bye",
        )
        for directory, (title, *body) in texts
    ]
    assert texts_of(spark, pages) == ["\n".join(text) for _, text in texts]


def test_extracts_standalone_page_using_markup_heuristics(spark):
    body = "The story, told at such a length that it is most of the page."
    cases = {
        f"""<form class="has-sidebar"><header>Site</header><nav>Home</nav>
            <article><header><h1>Title</h1>By me</header><p>{body}</p>
            <div class="ad-slot">Buy</div><form>Sign up</form><aside>More</aside>
            <section id="comments"><article>First!</article></section></article>
            <article>Teaser</article><footer>Bye</footer></form>""": f"Title\n{body}",
        f"<div>Top</div><main><p>{body}<div role=alert>Cookies</div></main>": body,
        f"<div><a href=a>A</a> | <a href=b>B</a></div><p>{body}": body,
        f"<div><h1>Title</h1><p>{body}</div><div><p>Nice one</div>": f"Title\n{body}",
        f"<section><h1>Title</h1><p>{body}</section><p>End": f"Title\n{body}\nEnd",
        "<div><h1>A long title</h1></div><p>Short": "A long title\nShort",
        "<div>" * 30_000 + "deep": "deep",
        "<p>word " * 30_000: "\n".join(["word"] * 30_000),
        "plain": "plain",
        "": "",
        None: "",
    }
    assert texts_of(spark, [(None, page) for page in cases]) == list(cases.values())
