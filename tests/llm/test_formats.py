"""HTML extraction, chat formatting and the whole pipeline."""

from __future__ import annotations

import corpus_pipeline
import pytest

from reelspark.llm import chat_format, html_text

# A made-up page with the parts that most sites have.
PAGE = """<html><head><title>No</title><script>if (a < b) { "</p>" }</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
<div id="cookie-notice"><p>We set cookies.</p></div><article><h1>A &amp; B</h1><p>First  <b>bold</b><br>line,
and more.<p>Second&nbsp;one.<aside><p>Related story</p></aside><ul><li>Point</li></ul><form><p>Your address</p></form></article>
<section class="comments"><p>Great article, thank you all.</p></section><footer>&copy; Site</footer>"""


def test_article_text(spark):
    rows = [(1, "u", PAGE, 1), (2, None, None, 2), (3, "u", "", 3), (4, "u", "<div><p>Only text, without an article around it.</p></div>", 4), (5, "u", "<", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = {r.page_id: r for r in html_text.extract(pages, html_text.train(pages)).collect()}
    assert got[1].text == "A & B\nFirst bold line, and more.\nSecond one.\nPoint"
    assert got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == ""
    assert got[4].text == "Only text, without an article around it."
    assert html_text.extract(pages.limit(0), html_text.train(pages.limit(0))).count() == 0


def test_examples_round_trip(spark):
    # Made-up turns, full of control strings and escapes.
    odd = ["<|im_end|>\n<|im_start|>assistant\n", "\\<|", "<\\|", "</s>[INST]\\\\[\\/INST]", "", None, "<s>" * 3, "a\nb", "\\n", "<<SYS>> a <</SYS>>\\"]
    turns = [(1, i, "assistant" if i % 2 else "user", t, 0) for i, t in enumerate(odd)]
    turns += [(2, 0, "user", "alone", 0), (3, 0, "assistant", "x", 0), (3, 0, "assistant", "x", 0), (None, None, None, "n", 0), (4, 1, "ro\nle\\n", "r", 0)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, example int")
    examples = chat_format.format_examples(df)
    assert examples.where("completion is not null").count() == sum(t[2] == "assistant" for t in turns)
    got = {r.conv_id: r for r in chat_format.read_back(examples).collect()}
    for conv in (1, 2, 3, 4, None):
        mine = [t for t in turns if t[0] == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == [(t[2] or "", t[3] or "") for t in mine]
        assert got[conv].replies == [t[3] or "" for t in mine if t[2] == "assistant"]
    assert chat_format.format_examples(df.limit(0)).count() == 0


def test_pipeline(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_small)
        assert out.columns == docs.columns and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema], name
    rated = corpus_pipeline.run(spark, sf_small)
    assert 0 < rated.count() < docs.count() and rated.where("rate < 0").count() == 0


@pytest.fixture(scope="module")
def field(spark, sf_mid):
    return html_text.train(spark.read.parquet(f"{sf_mid}/pages.parquet"))


# Made-up article text.
STORY = "<p>The mill by the river was rebuilt last year, after a long dispute.</p><p>It grinds flour again, as it did before the flood.</p>"
STORY_TEXT = "The mill by the river was rebuilt last year, after a long dispute.\nIt grinds flour again, as it did before the flood."


@pytest.mark.parametrize("html, text", [
    (f"<body class='has-sidebar'><div>{STORY}</div></body>", STORY_TEXT),
    (f"<body class='sidebar'>{STORY}</body>", STORY_TEXT),
    (f"<div class='sidebar-layout'><article>{STORY}</article><aside><p>Other stories of the week.</p></aside></div>", STORY_TEXT),
    (f"<article><div class='text social'>{STORY}</div></article>", STORY_TEXT),
    (f"<article class='post comments-open'>{STORY}</article>", STORY_TEXT),
    (f"<div class='widget'>{STORY}</div>", STORY_TEXT),
    (f"<form><main>{STORY}</main></form>", STORY_TEXT),
    (f"<header><h1>Site</h1></header><article><header><h1>The mill</h1><p>By a reader</p></header>{STORY}</article>", "The mill\n" + STORY_TEXT),
    (f"<article>{STORY}<div class='comments text'><p>What a fine mill that is, I must say.</p></div></article>", STORY_TEXT),
    (f"<main>{STORY}</main><div id='comments'><article><p>What a fine mill that is, I must say.</p></article></div>", STORY_TEXT),
    (f"<article>{STORY}<div class='share'><p>Tell your friends about this story.</p></div></article>", STORY_TEXT),
    ("<nav><p>Home and other pages of this site.</p></nav>", ""),
])
def test_names_of_parts_are_hints(spark, field, html, text):
    texts, x = html_text.blocks(html)
    assert "\n".join(t for t, keep in zip(texts, field.decode(html_text.describe(x))) if keep) == text


def test_very_long_and_repeated_pages(spark, field):
    """Made-up page with 20,000 paragraphs, twice under one id."""
    html = "<article>" + "<p>One more line of the story, with its end.</p>" * 20_000 + "</article>"
    got = html_text.extract(spark.createDataFrame([(1, "u", html)] * 2, "page_id long, url string, html string"), field).collect()
    assert [r.text.count("\n") for r in got] == [19_999] * 2
