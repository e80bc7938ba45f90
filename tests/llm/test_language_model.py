"""The language model against plain dictionaries, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import language_model
from tillroll.llm.language_model import WordList, fit_language_model, score_texts
from tillroll.llm.ngram_levels import DISCOUNT, Pointers, find

END = object()


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), END]


class Plain:
    """The same model from dictionaries of exact counts."""

    def __init__(self, texts):
        self.one, self.two, self.three = Counter(), Counter(), Counter()
        for tokens in map(_tokens, texts):
            row = [END, *tokens]
            self.one.update(tokens)
            self.two.update(zip(row, row[1:]))
            self.three.update(zip(row, row[1:], row[2:]))
        self.after = Counter(a for a, _ in self.two)
        self.after_two = Counter((a, b) for a, b, _ in self.three)
        self.n = sum(self.one.values())

    def alone(self, c):
        return (self.one[c] + 0.1) / (self.n + 0.1 * (len(self.one) + 1))

    def second(self, b, c):
        if not self.one[b]:
            return self.alone(c)
        return (max(self.two[b, c] - DISCOUNT, 0) + DISCOUNT * self.after[b] * self.alone(c)) / self.one[b]

    def third(self, a, b, c):
        if not self.after_two[a, b]:
            return self.second(b, c)
        rest = DISCOUNT * self.after_two[a, b] * self.second(b, c)
        return (max(self.three[a, b, c] - DISCOUNT, 0) + rest) / self.two[a, b]

    def score(self, text):
        row = [END, *_tokens(text)]
        found = math.log10(self.second(*row[:2]))
        return found + sum(math.log10(self.third(*x)) for x in zip(row, row[1:], row[2:]))

    def base(self, text):
        return sum(math.log10(self.alone(c)) for c in _tokens(text))


def _texts():
    random.seed(5)
    common = ["The", "the", "of", "É", "é", "x" * 300]
    rare = [f"w{k}" for k in range(400)]
    texts = [" \n".join(random.choices(common * 30 + rare, k=random.randrange(80))) for _ in range(150)]
    return [None, "", " \t", "one", "Of the", "of the", *texts, *texts[:3]]


@pytest.mark.parametrize("sizes", [{}, {"part_words": 50, "shard_tokens": 300, "at_once": 64}])
def test_scores_equal_those_of_plain_counts(spark, sizes):
    texts = _texts()
    unseen = ["never the of", "of unheard the w3", "W1 w2 zzz the", "the " * 40]
    rows = [(k, text, "clash") for k, text in enumerate(texts + unseen)] + [(None, "of the", "clash")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string").repartition(3)
    model = fit_language_model(docs.where(f"doc_id < {len(texts)}"), **sizes)
    plain = Plain(texts)
    assert (model.words, model.tokens) == (len(plain.one), plain.n)
    assert not sizes or len(model.parts) > 3 and len(model.shards) > 5
    got = {r.doc_id: r for r in score_texts(docs, model).collect()}
    assert len(got) == len(rows)
    for key, text, _ in rows:
        assert got[key].n_tokens == len(_tokens(text))
        assert got[key].n_known == sum(plain.one[t] > 0 for t in _tokens(text))
        assert got[key].base_score == pytest.approx(plain.base(text), abs=1e-9)
        # counts of triples over 25 are quantised
        assert got[key].score == pytest.approx(plain.score(text), rel=0.01)


def test_probabilities_of_all_next_words_add_up_to_one():
    plain = Plain(_texts())
    for a, b in [("the", "of"), ("w1", "w2"), (END, "the")]:
        unknown = plain.third(a, b, "never seen")
        assert sum(plain.third(a, b, c) for c in plain.one) + unknown == pytest.approx(1)


def test_a_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = fit_language_model(docs.limit(0))
    assert [(r.doc_id, r.n_tokens, r.n_known, r.score) for r in score_texts(docs, model).orderBy("doc_id").collect()] == [
        (1, 3, 0, 0.0), (2, 1, 0, 0.0),
    ]
    assert score_texts(docs.limit(0), model).count() == 0


def test_a_long_text_is_cut_between_words(spark):
    words = [f"a{k % 977}" for k in range(600_000)]
    docs = spark.createDataFrame([(1, "x y"), (2, " ".join(words)), (3, "y" * 3_000_000), (4, "x y")], "doc_id long, text string")
    model = fit_language_model(docs, at_once=50_000)
    assert (model.words, model.tokens) == (977 + 4, 600_000 + 4 + 1 + 4)
    got = {r.doc_id: (r.n_tokens, r.n_known, r.score) for r in score_texts(docs, model).collect()}
    assert got[2][:2] == (600_001, 600_001) and got[3][:2] == (2, 2) and got[1] == got[4]


def test_pointers_and_search():
    rng = np.random.default_rng(3)
    values = np.cumsum(rng.choice([0, 0, 1, 1, 2, 500], 5000))
    assert (Pointers(*Pointers.encode(values))[np.arange(5000)] == values).all()
    known = np.unique(rng.integers(0, 10**6, 20_000)).astype(np.uint32)
    low = rng.integers(0, len(known), 3000)
    high = np.minimum(low + rng.integers(0, 900, 3000), len(known))
    wanted = np.where(rng.random(3000) < 0.5, known[rng.integers(0, len(known), 3000)], rng.integers(0, 10**6, 3000))
    at = find(known, low, high, wanted, 10**6)
    place = np.searchsorted(known, wanted)
    there = (place >= low) & (place < high) & (known[np.minimum(place, len(known) - 1)] == wanted)
    assert (at == np.where(there, place, -1)).all()


def test_a_word_that_repeats_is_looked_up_once(spark, monkeypatch):
    model = fit_language_model(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"))
    asked = []
    monkeypatch.setattr(language_model, "find", lambda *x: asked.append(len(x[3])) or find(*x))
    unknown = 12345
    ids, counts, before = WordList(model).look_up(np.array([0, unknown] * 500))  # 0 is the end of a text
    assert asked == [2]
    assert ids.tolist() == [0, -1] * 500
    assert counts.tolist() == [1, 0] * 500
    assert before.tolist() == [0, 0] * 500
