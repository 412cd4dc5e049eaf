"""Test article extraction on synthetic websites."""

import random

import pytest

from orderlake.llm.html_templates import extract_main_text
from orderlake.llm.html_tokens import tokenize
from tests.llm.texts import generate_words
from tests.support import create_df, collect_sorted_rows


def extract_page_texts(
    spark, pages: list[tuple[str | None, str | None]]
) -> list[tuple[str, bool]]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    extracted_df = extract_main_text(
        create_df(spark, "page_id long, url string, html string", rows).repartition(3)
    )
    return [row[2:] for row in collect_sorted_rows(extracted_df)]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<P>&lt;p&gt; &amp;lt; &#233;",
            ["a bc d e", "<p> &lt; é"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes<title>t</title>',
            ["yes"],
        ),
        ("<p title=\"a>b\" class=x>1 < 2<img alt='>'> <svg/>ok", ["1 < 2 ok"]),
        ("</div><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e", list("abcde")),
        ("text<!-- never closed <p>", ["text"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=["inline", "hidden", "attributes", "implied ends", "open comment", "deep"],
)
def test_tokenize_returns_balanced_tags_and_normalized_blocks(html, blocks):
    tokens = tokenize(html)
    assert [token.text for token in tokens if token.text] == blocks
    assert sum(token.kind for token in tokens) == 0


def test_template_extracts_article_without_semantic_markup(spark):
    rng = random.Random(1)

    def make_sentence(n_words: int) -> str:
        return " ".join(generate_words(rng, n_words))

    ads = [make_sentence(60) for _ in range(3)]
    footer = make_sentence(200)
    pages, expected = [], []
    for page_id in range(30):
        title, *paragraphs = [
            make_sentence(5),
            *(make_sentence(3 + 6 * page_id) for _ in range(1 + page_id % 4)),
        ]
        links = "".join(
            f"<li><a href=/>{make_sentence(8)}</a>" for _ in range(rng.randint(2, 9))
        )
        comments = "".join(
            f"<div class=r><p>{make_sentence(25)}</div>"
            for _ in range(rng.randint(1, 12))
        )
        html = f"""<body><div><ul>{links}</ul></div><div><h1>{title}</h1></div>
            <div><p>{"<p>".join(paragraphs)}<div class=k>{rng.choice(ads)}</div>
            <h4>Thanks for reading</h4></div><div>{comments}</div><div>{footer}</div>"""
        pages.append(
            (f"https://{rng.choice(['', 'WWW.'])}Site.example:80/{page_id}", html)
        )
        expected.append(("\n\n".join([title, *paragraphs]), True))
    assert extract_page_texts(spark, pages) == expected


def test_template_excludes_duplicate_articles_and_quotations(spark):
    duplicate_html = "<nav>Home</nav><article><h1>Same</h1><pre>story</pre></article><footer>{}</footer>"
    pages = [("http://copies.example/", duplicate_html.format(n)) for n in range(9)]
    quote_html = "<article><p>Story {}</p>{}</article>"
    pages += [
        ("//quotes.example", quote_html.format(n, "<p>Quote</p>" * (n > 1)))
        for n in range(9)
    ]
    assert [text for text, _ in extract_page_texts(spark, pages)] == [
        *["Same\n\nstory"] * 9,
        *[f"Story {n}" + "\n\nQuote" * (n > 1) for n in range(9)],
    ]


def test_template_excludes_tokens_with_inconsistent_order(spark):
    headings = ["<h2>North</h2>", "<h3>South</h3>"]
    bodies = [
        f"<p>Story {n}</p>" + "".join(headings[:: (-1) ** n]) * (n > 0)
        for n in range(8)
    ]
    texts = extract_page_texts(
        spark, [("http://a.example", f"<main>{body}</main>") for body in bodies]
    )
    assert texts[1:3] == [
        ("Story 1\n\nSouth\n\nNorth", True),
        ("Story 2\n\nNorth\n\nSouth", True),
    ]


def test_falls_back_to_markup_heuristics_without_template(spark):
    html = """<header><h1>Site</h1></header><div class="cookie-notice">We use many cookies</div>
        <div class="page has-sidebar"><article><header><h1>Title</h1>Yesterday</header>
        <section><p>The first part</section><div class=ad_2>Buy</div><p hidden>No
        <section><blockquote>Second</section><form>Name</form></article>
        <div id=comments><article><p>A very long opinion about the article</article></div></div>"""
    pages = [
        (None, html),
        ("no url", html),
        ("http://a.example", None),
        ("", "<p> "),
        (None, "plain"),
    ]
    article = "Title\n\nThe first part\n\nSecond"
    assert extract_page_texts(spark, pages) == [
        (text, False) for text in (article, article, "", "", "plain")
    ]


def get_content_blocks(html: str) -> list[str]:
    return [
        token.text
        for token in tokenize(html)
        if token.text and not token.element.is_furniture
    ]


def test_page_wrapper_does_not_mark_article_as_boilerplate():
    body = " ".join(["made-up words"] * 30)
    page = f"<nav>Home</nav><h1>Title</h1><p>{body}</p><form>Search</form><div class=ad>Buy</div>"
    for wrapper in ("<form id=page>", "<div class='layout sidebar-left'>"):
        assert get_content_blocks(
            f"<body><div id=cookies>Agree?</div>{wrapper}{page}"
        ) == ["Title", body]
    assert get_content_blocks(f"<body><div hidden>{page}") == []
    assert get_content_blocks(f"<body><div class=comments><p>{body}") == []
    assert get_content_blocks("<body><form><h1>Sign in</h1><p>Your name") == []


def test_character_references_of_any_length_are_decoded():
    html = f"<p>&#{'0' * 5000}65; &#{'1' * 5000}; &#{'0' * 5000}; &#x{'0' * 5000}42;"
    assert get_content_blocks(html) == ["A \ufffd \ufffd B"]
