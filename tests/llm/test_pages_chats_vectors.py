"""Pages, quotations and vectors on small rows; all texts are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from carecall.llm import near_vectors as near_vectors_module
from carecall.llm.near_vectors import near_vectors
from carecall.llm.page_text import main_text
from carecall.llm.quotations import link_quotations


def test_content_varies_and_template_stays(spark):
    page = '<div class="top">Welcome to our site</div><div class="ad">Buy {0}</div><div><p>Story {0} &amp; more<br>text<p>End {0}</div>'
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(8)]
    rows += [(20, "http://b.example/", "<nav>m</nav><article><header><h1>T</h1></header><p>a  b</p><div class=comments>c</div></article>"),
             (21, None, None), (22, "no url", ""), (23, None, "a < b <script>x</script")]
    found = {r.page_id: r.text for r in main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(8)] == [f"Story {i} & more text\n\nEnd {i}" for i in range(8)]
    assert (found[20], found[21], found[22], found[23]) == ("T\n\na b", "", "", "a < b")


def test_returning_texts_leave_an_article(spark):
    page = "<article><h1><a href=x>Title {0}</a></h1><p>Story {0}</p><p>More {0}</p><p>Get our letter</p><div>Members read on</div></article>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(8)]
    found = main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\n\nStory {i}\n\nMore {i}" for i in range(8)}


def test_names_do_not_hide_the_main_text(spark):
    pages = {
        "<article class='post category-legal'><header class=entry-header><h1>T</h1></header><p>a</p></article>": "T\n\na",
        "<div class=search-page><main class=search-results><p>b</p><div class=comments><article>c</article></div></main></div>": "b",
        "<main><p>d</p></main><div id=comments><article class=comment>e</article></div>": "d",
        "<article><p>So <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> holds</p></article>": "So x=2 holds",
    }
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(pages)]
    found = main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found)] == list(pages.values())


def test_unclosed_deep_and_framed_pages(spark):
    """Paragraphs that a block ends, thousands of nested elements, forms around the page and telling words in section names."""
    pages = {
        "<p>one<ul><li>two</ul>": "one\n\ntwo", "<p>one<div>two</div>": "one\n\ntwo", "<p>one<table><tr><td>two</table>": "one\n\ntwo",
        "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>end": "deep\n\nend", "<div>" * 3000 + "<nav>menu</nav>text": "text",
        "<form><article>a</article></form>": "a", "<form id=aspnet><div>a long story</div><nav>b</nav></form>": "a long story", "<div>a long story</div><form>find</form>": "a long story",
        "<article><section class='social-history'>a</section><div class='legal-analysis'>b</div><div class='ad-banner'>c</div></article>": "a\n\nb",
    }
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(pages)]
    found = main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found)] == list(pages.values())


def test_no_pages(spark):
    assert main_text(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_answers_follow_what_they_quote(spark):
    rows = [(1, "c", 1, "Shall we meet?\nOn Monday?"), (2, "c", 2, "> shall we  meet?\n> On Monday?\nYes."),
            (3, "c", 3, ">> Shall we meet?\n>> On Monday?\n> Yes.\n\nGood."), (4, "c", 4, "> nobody wrote this\nHm"), (5, "d", 5, "> Yes.\nElsewhere"),
            (6, "c", 6, None), (None, "c", 7, "x")]
    found = {r.message_id: r for r in link_quotations(
        spark, spark.createDataFrame(rows, "message_id long, channel string, sent long, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.position) for i, r in found.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, None, 0), 5: (5, None, 0), 6: (6, None, 0)}
    assert [found[i].text for i in (2, 3, 6)] == ["Yes.", "Good.", ""]


def test_parts_and_deeper_quotations_find_their_message(spark):
    """Made-up messages that quote a paragraph, a line, lines between answers, and a message that is missing."""
    rows = [(1, "c", 1, "Dear all,\n\nthe hall is free\nfrom nine.\n\nWho brings chairs?"), (2, "c", 2, "> the hall is free\n> from nine.\nGreat."),
            (3, "c", 3, "> from nine.\nToo early.\n> Who brings chairs?\nI do."), (4, "c", 4, ">> Who brings chairs?\n> I do.\nThanks!"),
            (5, "c", 5, ">> Great.\n> a message that is missing\nIndeed.")]
    found = link_quotations(spark, spark.createDataFrame(rows, "message_id long, channel string, sent long, text string")).collect()
    assert {r["message_id"]: (r["conversation_id"], r["parent_id"]) for r in found} == {1: (1, None), 2: (1, 1), 3: (1, 1), 4: (1, 3), 5: (1, 2)}


@pytest.mark.parametrize("block", [8192, 7])
def test_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors_module, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 24))
    x[30:50] = x[:20] + rng.normal(size=(20, 24)) * 0.25
    x[50:] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(100, None), (101, [0.0] * 24), (102, [float("nan")] * 24), (103, [1.0, None]), (104, [])]
    found = {r.vec_id: r for r in near_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    group = np.arange(60)
    for _ in range(60):
        group = np.array([group[near[i]].min() for i in range(60)])
    assert [(found[i].n_links, found[i].component_id) for i in range(60)] == [(near[i].sum() - 1, group[i]) for i in range(60)]
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_a_long_thread_is_one_conversation(spark):
    """Forty made-up messages, each quoting the one before it, and one that quotes nobody."""
    rows = [(100 - i, "c", i, f"> words {i - 1}\nwords {i}") for i in range(40)] + [(7, "c", 99, "> never said\nalone")]
    found = link_quotations(spark, spark.createDataFrame(rows, "message_id long, channel string, sent long, text string")).collect()
    assert {r["message_id"]: (r["conversation_id"], r["position"]) for r in found} == {
        **{100 - i: (100, i) for i in range(40)}, 7: (7, 0)
    }


def test_blocks_far_apart_never_meet(spark):
    """Vectors on a quarter circle: each block sees its neighbours only, and all links are found."""
    angles = np.linspace(0, np.pi / 2, 400)
    axis, cuts = np.array([1.0, 0.0]), np.cos(angles[300:0:-100])
    batch = pa.RecordBatch.from_pydict({"id": np.arange(400), "copies": np.ones(400, int), "vector": [[np.cos(a), np.sin(a)] for a in angles], "chance": np.zeros(400)})
    dealt = next(near_vectors_module._deal(axis, cuts, 0.999)(iter([batch]))).to_pydict()
    assert {(b, f, l) for b, f, l in zip(dealt["block"], dealt["first"], dealt["last"])} == {(0, 0, 1), (1, 0, 2), (2, 1, 3), (3, 2, 3)}


def test_no_vectors(spark):
    assert near_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
