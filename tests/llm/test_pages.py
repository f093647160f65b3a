"""Page parsing, the recurrent labeller and article extraction on made-up pages."""

import numpy as np
import pytest

from ledgerlens.llm import block_labeller as bl
from ledgerlens.llm.page_blocks import PageBlock, page_blocks

PAGE = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body>
<header class="site-header"><a href=/>Daily</a></header>
<div id="cookie-banner"><p>We use cookies to make this site better for everybody.</p></div>
<ul class="menu"><li><a href=/a>News</a><li><a href=/b>Sport</a></ul>
<div class="content"><h1>A title</h1><p>The first &amp; longest paragraph of   the
text, with <b>bold words.<br><p>Another paragraph of the article stands here.</p></div>
<section id="comments"><p>Bob: I liked this article a lot, thank you.</p></section>
<footer>&copy; 2024</footer></body></html>"""


@pytest.fixture(scope="module")
def labeller(spark):
    body = "<article><h1>Words of a title</h1>" + "".join(
        f"<p>{'Some sentence of words that is long enough. ' * (i % 5 + 1)}</p>" for i in range(20))
    pages = spark.createDataFrame([(i, "u", body) for i in range(5)], "page_id long, url string, html string")
    return bl.fit_labeller(pages)


def test_blocks_have_text_and_path():
    blocks = page_blocks(PAGE)
    assert [b.text for b in blocks[4:7]] == [
        "A title", "The first & longest paragraph of the text, with bold words.",
        "Another paragraph of the article stands here."]
    assert blocks[6].path == ("html", "body", "div", "p") and blocks[6].names == ("content",)
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []
    assert [b.text for b in page_blocks("a <3 b<p it's>c<p x='>'>d")] == ["a <3 b", "c", "d"]


def test_text_after_unclosed_elements_stays():
    for tag in ("object", "svg", "math", "noscript"):
        assert [b.text for b in page_blocks(f"<p>one<{tag} x=1><p>two</p><p>three")] == ["one", "two", "three"]
        assert [b.text for b in page_blocks(f"<p>one<{tag}>not shown</{tag}><p>two")] == ["one", "two"]
    assert [b.text for b in page_blocks("<p>one<script>let a = 1;<p>two")] == ["one"]


def test_all_words_of_a_block_count():
    """Made-up blocks of equal length that differ only in their last words."""
    path, start = ("html", "body", "div"), "some plain words that open both blocks alike " * 10
    ends = ("accept all our cookies.", "walked home in the rain")
    blocks = [PageBlock(start + e.rstrip(".").ljust(23, "s") + ".", path, (), 0) for e in ends]
    assert len(blocks[0].text) == len(blocks[1].text)
    model = bl.BlockLabeller()
    alone = [model.chances([bl.block_inputs([b])])[0] for b in blocks]
    assert alone[0] != alone[1]


def test_gradients_match_differences():
    layouts = bl.Layouts(["one text of words.", "another one"])
    made = [layouts.page() for _ in range(4)]
    pages = [bl.block_inputs([b for b, _ in p]) for p in made]
    labels = np.concatenate([[y for _, y in p] for p in made]).astype(float)
    model = bl.BlockLabeller()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss():
        c = model.chances(pages)
        return -np.mean(labels * np.log(c) + (1 - labels) * np.log(1 - c))

    for name, found in model.gradients(pages, labels).items():
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        weight, was = model.weights[name], model.weights[name][at]
        weight[at] = was + 1e-3
        high = loss()
        weight[at] = was - 1e-3
        low = loss()
        weight[at] = was
        assert found[at] == pytest.approx((high - low) / 2e-3, rel=1e-2, abs=1e-6)


def test_labeller_on_new_layouts(labeller):
    drawn = bl.Layouts(["New words that training has not seen, in a sentence.", "short one"], seed=99)
    made = [drawn.page() for _ in range(200)]
    chances = labeller.chances([bl.block_inputs([b for b, _ in p]) for p in made])
    assert np.mean((chances >= 0.5) == np.concatenate([[y for _, y in p] for p in made])) > 0.97


def test_articles(spark, labeller):
    rows = [(1, "a", PAGE), (1, "a", PAGE), (2, None, None), (None, "b", ""), (3, "c", "<nav>" + "x " * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = bl.extract_articles(pages, labeller).collect()
    assert len(got) == 5
    article = "\n".join(b.text for b in page_blocks(PAGE)[4:7])
    assert [r["text"] for r in got if r["page_id"] == 1] == [article] * 2
    assert [r["text"] for r in got if r["url"] != "a" and r["page_id"] != 3] == ["", ""]
    assert bl.extract_articles(pages.filter("false"), labeller).count() == 0
