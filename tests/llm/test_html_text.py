import html
import re
from random import Random

import pytest

from tests.llm.corpora import collect_by_id, create_documents_df, read_rows
from tickmend.llm import html_text, queries
from tickmend.llm.html_text import extract_main_text, page_text

LONG_PARAGRAPH = " ".join(["The story goes on at some length."] * 8)
LINK_LIST_HTML = "".join(
    f'<li><a href="/{i}">Another page with a fairly long title</a></li>'
    for i in range(30)
)

CASES = {
    "no hints but the distribution": (
        f"<div><ul>{LINK_LIST_HTML}</ul></div><div>Buy now</div><div><h2>Title</h2><p>{LONG_PARAGRAPH}</p><p>Yes.</p><ul><li>One<li>Two"
        f"</ul><p>{LONG_PARAGRAPH}</p><p>End.</p></div><div><p>All rights reserved</p></div>",
        f"Title\n{LONG_PARAGRAPH}\nYes.\nOne\nTwo\n{LONG_PARAGRAPH}\nEnd.",
    ),
    "two hills": (
        f"<div><p>{LONG_PARAGRAPH}</p></div><div><p>Buy now</p></div><div><p>{LONG_PARAGRAPH}</p><p>End.</p></div>",
        f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}\nEnd.",
    ),
    "a menu right before the text": (
        f"<ul>{LINK_LIST_HTML}</ul><h1>Title</h1><p>{LONG_PARAGRAPH}</p><ul>{LINK_LIST_HTML}</ul>",
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "a table as layout": (
        f"<table><tr><td>Buy now<td><h1>Title</h1><p>{LONG_PARAGRAPH}<td>Imprint</table>",
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "a marked main part": (
        f"<div><p>{LONG_PARAGRAPH}</p></div><main><h1>Title</h1><p>Short.</p></main>",
        "Title\nShort.",
    ),
    "paragraphs as divs": (
        f"<div>Menu</div><div><div>Hi.</div><div>{LONG_PARAGRAPH}<br>Bye.</div></div>",
        f"Hi.\n{LONG_PARAGRAPH}\nBye.",
    ),
    "furniture": (
        f'<body class="has-sidebar"><header>{LONG_PARAGRAPH}</header><div class="cookie-notice">{LONG_PARAGRAPH}</div><article><header>'
        f"<h1>Title</h1></header><p>First.</p><div class='ad'><div>{LONG_PARAGRAPH}</div></div><form><p>Sign up</form>"
        f'<p hidden>No<p>Second.</p><section id="comments"><article><p>{LONG_PARAGRAPH}</p></article></section></article>'
        f"<aside>{LONG_PARAGRAPH}</aside>",
        "Title\nFirst.\nSecond.",
    ),
    "references and white space": (
        "<ARTICLE><P>a &amp;lt; b&#233;\n\t<b>c</b><i>d</i> &lt;p&gt; 1 < 2</P><p> </p><p><a href=x>link</a></ARTICLE>",
        "a &lt; bé cd <p> 1 < 2\nlink",
    ),
    "markup that hides markup": (
        '<title>No</title><script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a > b">yes</p>',
        "yes",
    ),
    "an unclosed menu": ("<nav><a href=/>Home<main><p>Text", "Text"),
    "a form around the whole page": (
        f"<form><nav>{LONG_PARAGRAPH}</nav><div><h1>Title</h1><p>{LONG_PARAGRAPH}</p></div><footer>{LONG_PARAGRAPH}</footer></form>",
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "a layout named like furniture": (
        f'<nav>Home</nav><div class="content-sidebar-wrap"><article><h1>Title</h1><p>Short.</p></article>'
        f'<div class="sidebar">{LONG_PARAGRAPH}</div></div>',
        "Title\nShort.",
    ),
    "a teaser beside the text": (
        f"<div><h1>Title</h1><p>Short.</p></div><aside><article><h1>Teaser</h1><p>{LONG_PARAGRAPH}</article></aside>",
        "Title\nShort.",
    ),
    "a short section after a long one": (
        f"<main><div><p>{LONG_PARAGRAPH * 9}</p></div><div><p>{LONG_PARAGRAPH}</p></div><div><p>Buy now</p></div></main>",
        f"{LONG_PARAGRAPH * 9}\n{LONG_PARAGRAPH}",
    ),
    "an article open to comments": (
        f'<article class="post comments-open"><h2>Title</h2><p>{LONG_PARAGRAPH}</p></article>',
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "a skip link before the layout": (
        f'<a href="#go">Skip</a><div class="site right-sidebar"><h2>Title</h2><p>{LONG_PARAGRAPH}</p></div>',
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "a teaser article beside a story": (
        f"<div><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p></div><article><h2>Teaser</h2><p>Read this too.</p></article>",
        f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}",
    ),
    "labels that only sound like furniture": (
        '<article><section id="related-work"><p>Work.</p></section><h2 id="social-history">History</h2>'
        '<p>x <span class="hljs-comment"># note</span></p><pre><i class="comment">y</i></pre></article>',
        "Work.\nHistory\nx # note\ny",
    ),
    "bare menus and comments in an article": (
        f"<article><p><a href=/>Home</a> | <a href=/a>About</a></p><h1>Title</h1><ul>{LINK_LIST_HTML}</ul><p>{LONG_PARAGRAPH}</p>"
        f'<p>See <a href=/b>this page</a> and <a href=/c>that one</a>.</p><div class="commentlist">{LONG_PARAGRAPH * 50}</div>',
        f"Title\n{LONG_PARAGRAPH}\nSee this page and that one.",
    ),
    "an advert within a story": (
        f'<div><div><h1>Title</h1></div><p>{LONG_PARAGRAPH}</p><div class="ad-slot">{LONG_PARAGRAPH}</div><p>End.</p></div>',
        f"Title\n{LONG_PARAGRAPH}\nEnd.",
    ),
    "an empty article": (
        f'<div class="ad">{LONG_PARAGRAPH}</div><article><h1></h1></article><footer>Imprint</footer>',
        "",
    ),
    "only an advert": (
        '<nav><a href=/>Home</a></nav><div class="ad">Buy now</div>',
        "",
    ),
    "only furniture": (
        f"<nav>Home</nav><form><h1>Sign in</h1><p>{LONG_PARAGRAPH}</form>",
        "",
    ),
    "a notice longer than the text": (
        f"<div><p>Short.</p></div><div><p>&copy; 2024 {LONG_PARAGRAPH}</p></div>",
        "Short.",
    ),
    "cut off in a tag": ("<p>Text</p><a href='x", "Text"),
    "cut off in a script": ("<p>Text</p><script>var a", "Text"),
    "an absurd reference": (f"a&#{'9' * 5000};b", "a\ufffdb"),
    "no markup": ("just text", "just text"),
    "no text": (f"<ul>{LINK_LIST_HTML}</ul>", ""),
    "empty": ("", ""),
    "null": (None, ""),
    "very long and deep": (
        "<article>" + "<div><b>x" * 50_000 + "</i>" * 50_000,
        "\n".join("x" * 50_000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = create_documents_df(
        spark,
        [(name, page) for name, (page, _) in CASES.items()] * 2,
        "name string, html string",
    )
    return collect_by_id(
        pages_df.select("name", extract_main_text().alias("text")), "name"
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name].text == CASES[name][1]


def reference_line_blocks(page, window=3, threshold=100):
    """Run line-block extraction on source lines, replacing each closing wrapper tag with blank lines."""
    lines = re.sub(
        "<[^>]*>", "", page.replace("</p>", "\n").replace("</div>", "\n" * window)
    ).split("\n")
    block_lengths = [len("".join(lines[i : i + window])) for i in range(len(lines))]
    content_lines, start = [], 0
    for end, block_length in enumerate(block_lengths):
        if not block_length:
            content_lines += (
                lines[start:end]
                if max(block_lengths[start : end + 1])
                >= min(threshold, max(block_lengths))
                else []
            )
            start = end
    return "\n".join(filter(None, content_lines))


def test_pages_without_semantic_tags_match_line_block_reference():
    rng = Random(0)
    for _ in range(500):
        page = ""
        for letter in "abcdef"[: rng.randrange(7)]:
            sizes = rng.choices([3, 9, 30, 45, 99, 100, 900], k=rng.randrange(6))
            page += (
                "<div>"
                + "".join(f"<p>{letter * size}</p>" for size in sizes)
                + "</div>"
            )
        assert page_text(page) == reference_line_blocks(page)


def test_density_threshold_removes_boilerplate_from_sample_pages(
    sample_dir, monkeypatch
):
    pages = [page["html"] for page in read_rows(sample_dir, "pages")]
    texts = list(map(page_text, pages))
    monkeypatch.setattr(
        html_text,
        "hills",
        lambda weights, *_: (line for line, weight in enumerate(weights) if weight),
    )
    assert all(len(page_text(page)) > len(text) for page, text in zip(pages, texts))


def test_empty_input_returns_no_rows(spark):
    assert (
        create_documents_df(spark, [], "html string")
        .select(extract_main_text())
        .collect()
        == []
    )


def test_extracts_sample_articles_without_semantic_tags(spark, sample_dir):
    semantic_tag_pattern = (
        r"<(/?)(?:article|aside|div|footer|form|header|main|nav|section)\b[^>]*>"
    )
    stripped_pages = [
        (page["page_id"], re.sub(semantic_tag_pattern, r"<\1div>", page["html"]))
        for page in read_rows(sample_dir, "pages")
    ]
    actual = (
        create_documents_df(spark, stripped_pages, "page_id long, html string")
        .select("page_id", extract_main_text())
        .collect()
    )
    expected = collect_by_id(queries.html_extraction(spark, sample_dir), "page_id")
    assert sum(
        text == expected[page_id].text for page_id, text in actual
    ) >= 0.99 * len(stripped_pages)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(queries.html_extraction(spark, sample_dir), "page_id")
    for page in read_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))
