"""All pages in these tests, including the malformed ones, are synthetic."""

import random
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterwell.llm import scratch
from meterwell.llm.corpus import read_corpus
from meterwell.llm.markup import Text, tokenize
from meterwell.llm.page_templates import (
    infer_templates,
    extract_main_text,
    page_main_texts,
)
from tests.llm.texts import random_text
from tests.rows import values


@pytest.fixture
def extract(spark, cluttered):
    def run(pages: list[tuple]) -> list[str]:
        rows = [(n, *page) for n, page in enumerate(pages)]
        pages_df = cluttered(
            spark.createDataFrame(rows, "page_id long, url string, html string")
        )
        result_df = extract_main_text(pages_df, infer_templates(pages_df))
        assert result_df.columns == [*pages_df.columns, "text"]
        return [text for _, text in values(result_df, "page_id", "text")]

    return run


def _make_html_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_template_locates_articles_without_semantic_markup(
    extract, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    terms_html = _make_html_paragraphs([random_text(rng, 300), random_text(rng, 300)])
    shared_intro = random_text(rng, 8)
    articles = [
        [random_text(rng, 40) for _ in range(rng.randint(1, 5))] for _ in range(24)
    ]
    articles = [
        [shared_intro, *texts] if n % 2 else texts for n, texts in enumerate(articles)
    ]
    articles += [["Short."], [], *[articles[0]] * 12]

    def make_page(texts: list[str]) -> str:
        comments_html = "".join(
            f"<div class=c7>{random_text(rng, 9)}</div>" for _ in range(len(texts) % 3)
        )
        return (
            f"<body><div>Welcome, {random_text(rng, 1)}</div><div><div><p>{random_text(rng, 15)}</div>"
            f"<div>{_make_html_paragraphs(texts)}<div class=k><p>Tell a friend<p>Print</div></div>"
            f"<div>{comments_html}</div></div><div>{terms_html}</div>"
        )

    pages = [
        (f"http://www.a.example/{n}", make_page(texts))
        for n, texts in enumerate(articles)
    ]
    assert extract(pages) == [" ".join(texts) for texts in articles]


def test_extracts_articles_from_pages_that_deviate_from_host_template(extract):
    rng = random.Random(3)
    articles = [
        [random_text(rng, 5), random_text(rng, 50), random_text(rng, 50)]
        for _ in range(30)
    ]

    def make_page(page_id: int, title: str, *texts: str) -> tuple[str, str]:
        article = f"<h1>{title}</h1>{_make_html_paragraphs(texts)}"
        filler = _make_html_paragraphs([random_text(rng, 20)])
        layouts = {
            "one-off-names": f"<div class={'x' * page_id}>{article}</div><div class=k>{filler}</div>",
            "shifting-boxes": f"<div>{filler}</div>" * (1 + (page_id < 9))
            + f"<div>{article}</div>",
            "long-remarks": f"<div>{article}</div><div>{_make_html_paragraphs([random_text(rng, 150)])}</div>",
        }
        host = list(layouts)[page_id % 3]
        return f"http://{host}.example/{page_id}", f"<body>{layouts[host]}"

    pages = [make_page(page_id, *texts) for page_id, texts in enumerate(articles)]
    assert extract(pages) == [" ".join(texts) for texts in articles]


def test_duplicate_articles_are_not_treated_as_boilerplate(extract):
    shared_paragraphs = [random_text(random.Random(n), 30) for n in range(4)]
    duplicates = [
        ("http://a.example/", f"<nav>{n}</nav><div><p>Same.</p></div>")
        for n in range(5)
    ]
    near_duplicates = [
        (
            "http://b.example/",
            f"<div>{_make_html_paragraphs([*shared_paragraphs, str(n)])}</div>",
        )
        for n in range(5)
    ]
    assert extract(duplicates + near_duplicates) == ["Same."] * 5 + [
        " ".join([*shared_paragraphs, str(n)]) for n in range(5)
    ]


def test_standalone_and_malformed_pages_use_per_page_extraction(extract):
    long_text = random_text(random.Random(2), 200_000)
    expected = {
        None: "",
        "": "",
        "just text, 1 < 2": "just text, 1 < 2",
        "<nav>Home</nav><div class='ad'>Buy</div><footer>&copy;</footer>": "",
        "<title>T</title><script>a='</p>'</script><!-- <p>no --><p>A&amp;B&#33;\n c<b>d</b>e": (
            "A&B! cde"
        ),
        "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p><b>One<br>two"
        "<p title='a>b'>Three<span class=ad>Buy</span><ul><li>four<li><a href=x>five</a></ul>"
        "<aside>See</aside><form>Name</form><article>First!</article></article>"
        "<div id=readerComments><p>A reply that is much longer than the article is</div>": (
            "Title One two Three four five"
        ),
        "<form><div class=has-sidebar><h1>Title</h1><p>Text<div class=sidebar>More</div>": (
            "Title Text"
        ),
        "<div><a href=a>Home</a> | <a href=b>News</a></div><p hidden>No<p>Yes<script>cut": "Yes",
        "<div><h1>T</h1><p>Hi</p><div class=box>A quotation of some length</div></div>": (
            "T Hi A quotation of some length"
        ),
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        f"<p>{long_text}": long_text,
    }
    pages = [
        (f"http://{n}.example/" if n % 2 else None, html)
        for n, html in enumerate(expected)
    ]
    assert extract(pages * 2) == list(expected.values()) * 2


def test_extracts_only_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in values(read_corpus(spark, sample_dir, "pages")):
        fragments = re.split(
            "<[^>]*>", re.search("<article>.*</article>", html, re.DOTALL)[0]
        )
        text = " ".join(" ".join(map(unescape, fragments)).split())
        expected.append((page_id, url, text, len(text)))
    assert values(page_main_texts(spark, sample_dir)) == expected


def test_empty_input_produces_no_rows(extract):
    assert extract([]) == []


@given(
    st.lists(
        st.sampled_from("<p> </p> <b> </b> <li> <td> </div> <div> </html> x y".split())
    )
)
def test_tokenize_preserves_text_for_any_tag_order(fragments):
    texts = [
        token.text
        for token in tokenize("".join(fragments), "host")
        if isinstance(token, Text)
    ]
    assert "".join(texts) == "".join(
        fragment for fragment in fragments if fragment in "xy"
    )
