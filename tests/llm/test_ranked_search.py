"""Ranked search against a plain version, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import ranked_search as module
from tillroll.llm.ranked_search import ranked_search


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _plain(docs, items, n):
    counted = [(key, Counter(_terms(text))) for key, text in docs]
    counted = [(key, c, sum(c.values())) for key, c in counted if c]
    texts, total = len(counted), sum(size for *_, size in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    found = []
    for item, text in dict.fromkeys(items):
        scores = []
        for key, c, size in counted:
            m = 100 - 25 + (25 * size * texts) // total
            score = sum(
                math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t in _terms(text)
            )
            if score > 0:
                scores.append((-score, key is None, key))
        found += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:n], 1)]
    return sorted(found, key=str)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _texts(n, seed):
    random.seed(seed)
    words = ["the", "The", "of", "Übung", "übung", "a1", "1"] * 12 + [f"w{k}" for k in range(300)]
    return [random.choice(["", " ", "-", ", "]).join(random.choices(words, k=random.choice([0, 1, 5, 40, 400]))) for _ in range(n)]


@pytest.mark.parametrize("n", [3, 20])
def test_hits_equal_those_of_a_plain_search(spark, monkeypatch, n):
    monkeypatch.setattr(module, "ITEMS_AT_ONCE", 7)  # several blocks of items
    texts = _texts(900, 1)
    docs = [*enumerate(texts), (None, texts[3]), (5000, texts[3]), (5000, texts[3]), (5001, None), (5002, "?!")]
    items = [*enumerate(_texts(17, 2)), (50, None), (51, "unheard-of"), (0, texts[3]), (52, "w1"), (52, "w1"), (53, "...")]
    table = spark.createDataFrame([(*x, 9) for x in docs], "doc_id int, text string, score int").repartition(4)
    got = ranked_search(table, spark.createDataFrame(items, "item_id int, text string"), n)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert _rows(got) == _plain(docs, [x for x in items if x[1] is not None], n)


def test_nothing_to_search_or_to_ask(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert ranked_search(docs, items).count() == 1


def test_short_vectors_are_left_out_by_their_length():
    import numpy as np

    weights = np.array([100, 100, 100])
    found = module.ItemVectors([np.array([0, 1, 2])], weights, 1)
    seen = []
    search = found._search_bucket
    found._search_bucket = lambda k, docs, *rest: (seen.append(len(docs)), search(k, docs, *rest))
    impact = np.repeat(np.arange(5 * module.BUCKET, 0, -1), 3) * 1000
    size = len(impact) // 3
    found.search(np.arange(size), np.zeros(size, bool), np.arange(0, len(impact) + 1, 3), np.tile([0, 1, 2], size), impact)
    assert seen == [module.BUCKET] and found.hits[0][0].tolist() == [0]
