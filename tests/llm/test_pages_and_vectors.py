"""Page texts and exact vector search against plain versions."""

import numpy as np
import pytest

from tillroll.llm.nearest import Space, nearest_vectors, shelve
from tillroll.llm.pages import extract_text, main_text
from tillroll.llm.steps import send_code

LONG = "It was a long day in the town where many people met and spoke about the new bridge that had just opened."


def test_articles_lose_all_around_them():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav>
    <script>var t="</p>";</script><article><h1>News &amp; more</h1><p>{LONG}<p>Short   <b>one</b>.
    <div class="share-buttons">Tell a friend about this</div></article>
    <div id="comments"><p>{LONG}</div><div class=ad>Buy now</div><form>Your name</form><footer>&copy; us</footer>"""
    assert main_text(page) == f"News & more\n{LONG}\nShort one."
    for broken in ("", "<!-- open", "<p title='", "</div></div>", "<a " * 50_000, '<p "' * 50_000):
        assert main_text(broken) == ""


def test_names_of_frames_do_not_drop_the_article():
    story = f"<h1>The new bridge</h1><p>{LONG}<p>{LONG}"
    text = f"The new bridge\n{LONG}\n{LONG}"
    for page in (
        f'<div class="elementor-widget-container">{story}</div>',
        f'<div class="has-sidebar">{story}<div class="sidebar">Our other pages</div></div>',
        f'<main class="site notice-enabled">{story}</main>',
        f'<div class="has-sidebar"><article class="comments-open">{story}</article></div>',
    ):
        assert main_text(page + f'<div class="comment-list"><article class="comment"><p>{LONG * 9}</article></div>') == text


@pytest.mark.parametrize("words", [10, 59, 60, 150])
@pytest.mark.parametrize("name", ["ad", "newsletter", "sidebar", "notice"])
def test_marked_parts_in_an_article_go_whatever_their_length(name, words):
    text = "The old bridge was built by hand and carried the mail for many years before the flood. " * 20
    page = f"<article><p>{text}</p><div class='{name}'><p>{'buy our soap ' * words}</p></div><p>{text}</p></article>"
    assert main_text(page) == "\n".join([text.strip()] * 2)


def test_self_closed_pictures_and_linked_sentences_stay_in_the_article():
    text = "The old bridge was built by hand and carried the mail for many years before the flood. " * 3
    linked = "See <a href='/r'>the full report of the committee on bridges</a>."
    page = f"<article><p>{text}</p><svg class='i'/><p>{linked}</p><p>{text}</p><svg><text>drawn</text></svg></article>"
    assert main_text(page) == "\n".join([text.strip(), "See the full report of the committee on bridges.", text.strip()])


def test_elements_end_at_any_depth():
    assert main_text(f"<nav>{'<ul><li>Home' * 500}</nav><article><p>{LONG}</article>") == LONG


def test_pages_keep_their_rows(spark):
    send_code(spark)
    rows = [(1, "u", f"<article><p>{LONG}</article>"), (1, None, None), (None, "v", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(x.n_chars for x in extract_text(pages).collect()) == [0, 0, len(LONG)]
    assert extract_text(pages.where("false")).count() == 0


def test_nearest_vectors_are_exact(spark):
    send_code(spark)
    random = np.random.default_rng(1)
    vectors = {k: random.normal(size=8).round(1).tolist() for k in range(1, 150)}
    vectors |= {k: vectors[1] for k in range(100, 130)}  # ties
    odd = [(200, None), (220, [1.0, None]), (240, [float("nan")] * 8), (260, [])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {k: np.floor(64 * np.array(v)) for k, v in vectors.items()}
    expected = set()
    for query in (k for k in whole if k % 20 == 0):
        scores = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)}
    assert {tuple(x) for x in nearest_vectors(frame, k=5).collect()} == expected
    assert nearest_vectors(frame.where("false")).count() == 0


def test_repeated_vectors_count_once(spark):
    send_code(spark)
    rows = [(k, [float(k), 1.0]) for k in range(1, 41)]
    frame = spark.createDataFrame([*rows, *rows[15:25], *rows[15:25]], "vec_id long, embedding array<double>")
    found = sorted(tuple(x)[:3] for x in nearest_vectors(frame, k=5).collect())
    assert found == [
        *((20, rank, 41 - rank) for rank in range(1, 6)),
        *((40, rank, 40 - rank) for rank in range(1, 6)),
    ]


def test_every_vector_gets_a_shelf(spark):
    send_code(spark)
    filed = spark.range(20_000).selectExpr(
        "int(id >= 13000) + int(id >= 16000) AS pivot", "double(id) AS distance", "id AS vec_id", "array(id) AS vector"
    )
    space = Space(20_000**2, 1, np.zeros((0, 1)), np.zeros(0, np.int64))
    shelves = shelve(filed, space).collect()
    assert sorted(x for row in shelves for x in np.frombuffer(row.ids, np.int64)) == list(range(20_000))
    for row in shelves:
        ids = np.frombuffer(row.ids, np.int64)
        assert set((ids >= 13000).astype(int) + (ids >= 16000)) == {row.pivot}
