"""Jobs on documents against plain versions, with odd rows among the input."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.fingerprints import edited_fingerprints
from tillroll.llm.language import identify, in_known_languages, learn_languages
from tillroll.llm.mixing import mix_sources, mixed_documents, shard_quotas
from tillroll.llm.near_duplicates import near_duplicates, without_near_duplicates
from tillroll.llm.packing import best_fit_decreasing, fewest_bins, pack_documents
from tillroll.llm.personal_data import find_personal_data, fit_field, pattern_spans, redact
from tillroll.llm.quality import learn_quality, score_quality
from tillroll.llm.steps import send_code
from tillroll.llm.token_files import document_index, write_token_files
from tillroll.llm.tokens import Encoder, read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, size int"
ENGLISH = "the cat sat on the mat and then it went out to see what the other cats had found in the old barn "
GERMAN = "die Katze sass auf der Matte und ging dann hinaus um zu sehen was die anderen in der Scheune fanden "
ROWS = [
    (1, ENGLISH * 3, "en", "a", 1),
    (2, ENGLISH * 3, "en", "a", 1),
    (3, GERMAN * 2, "de", "b", 1),
    (4, None, "de", None, None),
    (5, "", "en", "b", 1),
    (6, " \t\n ", None, "b", 1),
    (7, "one", "en", "c", 1),
    (8, " two  words\n", "en", "c", 1),
    (8, " two  words\n", "en", "c", 1),
    (9, "naïve Ünïcode 漢字 🎈 <|endoftext|> it's", "en", "a", 1),
    (None, "a row without an id that has a few more words", "en", "a", 1),
    (10, "word " * 9000, "en", "a", 1),
    (11, " ".join(f"w{k}" for k in range(200)), "en", "b", 1),
    (12, " ".join(f"w{k}" for k in range(190)), "en", "b", 1),
    (13, " ".join(f"w{k}" for k in range(100)), "en", "b", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    send_code(spark)
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_cached_encoding_is_exact():
    texts = [r[1] or "" for r in ROWS] + ["a  b \n c", "x\t\ty  z, ", "don't, stop... (now)", "It's 12,5% &&& off!"]
    texts += ["BELEDİYESİ, İ. SİS", "a <|endoftext|> b<|endoftext|>c, <|endoftext|>"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        spec = read_tokenizer(name)
        plain = Tokenizer.from_str(spec)
        expected = [[*plain.encode(x, add_special_tokens=False).ids, 7] for x in texts]
        encoder = Encoder(spec, 7)
        for _ in range(2):  # the second time from the cache
            assert [np.frombuffer(next(encoder.encode([x])), "<u4").tolist() for x in texts] == expected
            assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == expected


def test_plain_words_skip_the_steps_before_the_model():
    lines = ["so die Größe\nwächst, und", "so \nwächst, it Grows", "und\nso wächst"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = Encoder(read_tokenizer(name), 7)
        whole, asked = encoder._ids, []
        encoder._ids = lambda texts: asked.extend(texts) or whole(texts)
        for text in lines:
            ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == [*ids, 7]
            if text == lines[0]:
                assert sorted(asked) == [",", "so"]  # a mark, and the word that no space precedes


def test_token_files_round_trip(docs, nothing, scratch):
    spec = read_tokenizer("byte_bpe_50k.json")
    manifest = write_token_files(docs, scratch, spec, end_id=2)
    found = sorted(document_index(manifest, scratch).collect(), key=lambda x: x.start)
    ids = [x.doc_id for x in found]
    assert ids == sorted((r[0] for r in ROWS), key=lambda x: (x is None, x))
    texts = {r[0]: r[1] for r in ROWS}
    at = 0
    for row, data in zip(found, Encoder(spec, 2).encode(texts[x] for x in ids)):
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(data) // 4, zlib.crc32(data))
        at += row.n_tokens
    assert document_index(write_token_files(nothing, scratch, spec, 2), scratch).count() == 0


def test_packing_is_gapless_and_whole(docs, nothing):
    spec = read_tokenizer("word_bpe_49k.json")
    rows = pack_documents(docs, spec, end_id=1, capacity=512).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(len(x) // 4 for x in Encoder(spec, 1).encode(r[1] for r in ROWS))
    assert sum(x.length for x in rows) == total
    assert len(sequences) == -(-total // 512)
    assert pack_documents(nothing, spec, 1).count() == 0


def test_bins_are_never_fewer_than_the_bound():
    random = np.random.default_rng(3)
    for top in (20, 60, 100):
        lengths = random.integers(1, top + 1, 300)
        bins, _, free = best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, lengths).max() <= 100
        assert -(-lengths.sum() // 100) <= fewest_bins(lengths, 100) <= len(free)
    assert fewest_bins(np.array([60, 60, 60]), 100) == 3


def test_mix_meets_targets(docs, nothing):
    rows = mix_sources(docs, block_words=8).collect()
    assert sorted((x.doc_id or 0, x.size) for x in rows) == sorted((r[0] or 0, len((r[1] or "").split())) for r in ROWS)
    assert all(0 <= x.taken <= 2 * x.size for x in rows)
    targets = {(x.source_size, x.target) for x in rows}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(s for s, _ in targets))
    for size, target in targets:
        assert abs(sum(x.taken for x in rows if x.source_size == size) - target) <= 16
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    words = lambda found: sum(n for key, n in found if key != 8)  # 8 comes twice and is taken alike
    assert words((x.doc_id, len(x.text.split())) for x in mixed.collect()) == words((x.doc_id, x.taken) for x in rows)
    assert mix_sources(nothing).count() == mixed_documents(nothing).count() == 0


def test_each_shard_takes_its_quota_of_blocks(spark):
    """Seats given one by one to the highest quotient, and documents laid end to end."""
    targets = {"a": 700.0, "b": 310.5, None: 95.0, "d": 3.0}
    shards, block = 5, 10
    table = spark.createDataFrame([(s, t) for s, t in targets.items()], "source string, target double")
    found = {(r.source, r.shard): r.blocks for r in shard_quotas(table, shards, block).collect()}
    seats, before = dict.fromkeys(targets, 0), dict.fromkeys(targets, 0)
    for shard in range(1, shards + 1):
        while sum(seats.values()) < round(sum(targets.values()) * shard / shards / block):
            seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
        assert {s: found[s, shard] for s in targets} == {s: seats[s] - before[s] for s in targets}
        before = dict(seats)
    rows = [(k, "w " * (k % 7 + 1), "ab"[k % 3 == 0]) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, shards=shards, block_words=block).collect()
    assert all(sum(r.shards) == r.taken and min(r.shards) >= 0 and len(r.shards) == shards for r in mix)
    wanted = {r.source_size: r.target for r in mix}
    for shard in range(shards):
        for size, target in wanted.items():
            words = sum(r.shards[shard] for r in mix if r.source_size == size)
            assert words % block == 0 and abs(words - target / shards) <= 2 * block


def test_edited_texts_and_likeness(docs, nothing):
    unique = docs.dropDuplicates(["doc_id"]).where("doc_id is not null")
    order = sorted({r[0]: r[1] or "" for r in ROWS if r[0]}.items(), reverse=True)
    found = {x.doc_id: x for x in edited_fingerprints(unique).collect()}
    for k, (key, text) in enumerate(order):
        half = len(text) // 2
        edited = text[: len(text) - half] + order[(k + 1) % len(order)][1][:half]
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[key].near_edited <= 1
    assert found[1].fingerprint == found[2].fingerprint and found[2].near_next == 1
    assert found[11].near_edited > 0.2
    assert edited_fingerprints(docs).count() == len(ROWS)
    assert edited_fingerprints(nothing).count() == 0


def test_fingerprints_hold_all_of_a_long_text(spark):
    words = [f"w{k}" for k in range(2000)]
    rows = [(k, " ".join([*words[: 200 * k], "x", *words[200 * k + 1 :]])) for k in range(1, 9)]
    found = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({x.fingerprint for x in found}) == len(rows)
    for row in found:
        assert 0.98 < row.near_next < 1
        places = [int(x.split(":")[0]) for x in row.fingerprint.split(" ")]
        assert places == sorted(set(places)) and places[0] < 5 and places[-1] > 1990


def test_languages(docs, nothing):
    languages = learn_languages(docs.where("doc_id in (1, 3)"))
    found = {x.doc_id: x for x in identify(docs, languages).collect()}
    assert found[2].lang_pred == "en" and found[3].lang_pred == "de"
    assert {found[k].lang_pred for k in (4, 5, 6)} == {"und"} and found[4].score == 0
    kept = in_known_languages(docs, languages)
    assert kept.columns == docs.columns and {1, 2, 3} <= {x.doc_id for x in kept.collect()}
    signs = docs.limit(1).selectExpr("explode(array('½ ² ٣', '１２', 'ª')) as text", "doc_id")
    assert sorted(x.lang_pred == "und" for x in identify(signs, languages).collect()) == [False, True, True]
    assert learn_languages(nothing) == {} and identify(nothing, languages).count() == 0


def test_languages_are_learned_from_all_over_the_texts(spark):
    from tillroll.llm.language import DICTIONARY_BYTES

    words = [chr(97 + k // 26) * 3 + chr(97 + k % 26) for k in range(676)]
    # made-up texts of two-byte letters that all open alike
    rows = [(k, "é" * 400 + " " + " ".join(words[k:] + words[:k]) * 6, "xx") for k in range(300)]
    found = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["xx"]
    assert 0.8 * DICTIONARY_BYTES < len(found) <= DICTIONARY_BYTES
    assert set(words) <= set(found.decode().split())


def plain_groups(width):
    """Links from all pairs of sets."""
    sets = {}
    for key, text, *_ in ROWS:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b], key=lambda x: (x is None, x))
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_near_duplicates_equal_all_pairs(docs, nothing):
    found = near_duplicates(docs, width=4).collect()
    expected = plain_groups(4)
    assert len(found) == len(ROWS)
    for row in found:
        assert (row.n_shingles, row.component_id) == expected[row.doc_id]
        assert row.kept == (row.doc_id == row.component_id)
    kept = without_near_duplicates(docs, width=4)
    assert Counter(x.doc_id for x in kept.collect()) == Counter(k for k, (_, g) in expected.items() if k == g)
    assert kept.columns == docs.columns and near_duplicates(nothing).count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(1, a), (1, b), (2, b + " more"), (None, c), (None, c + " more"), (None, a + " more"), (1, a)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()
    assert sorted((x.doc_id or 0, x.text[0]) for x in kept) == [(0, "c"), (1, "a"), (1, "b")]


def test_large_groups_are_dealt_in_tiles(spark, docs, monkeypatch):
    from tillroll.llm import near_duplicates as module

    monkeypatch.setattr(module, "BUCKET_SLOT", 5)
    monkeypatch.setattr(module, "FAMILY_SLOT", 5)
    base = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join([*base[:k], "x", *base[k + 1 :]])) for k in range(30)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()
    assert {x.component_id for x in found} == {0}


def test_a_family_of_copies_is_dealt_out_in_proportion(spark, docs, monkeypatch):
    from tillroll.llm import near_duplicates as module

    monkeypatch.setattr(module, "FAMILY_SLOT", 50)
    monkeypatch.setattr(module, "HUBS", 5)
    dealt, deal = [], module.dealt_out
    monkeypatch.setattr(module, "dealt_out", lambda rows, key, *rest: dealt.append((key, deal(rows, key, *rest))) or dealt[-1][1])
    base = [f"w{k}" for k in range(90)]
    # 1200 copies with one word changed, and a chain whose ends have little in common
    rows = [(k, " ".join([*base[: k % 90], f"x{k}", *base[k % 90 + 1 :]])) for k in range(1200)]
    rows += [(2000 + k, " ".join(f"v{j}" for j in range(8 * k, 8 * k + 90))) for k in range(30)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()
    assert {(x.doc_id >= 2000, x.component_id) for x in found} == {(False, 0), (True, 2000)}
    assert sum(df.count() for key, df in dealt if key == "family") < 4 * len(rows)


# The addresses and numbers below are made up for the test.
def test_personal_data(spark, docs, nothing):
    text = "Ann: ann.lee7@example.com, +1 (017) 555-7713; again 555-7713, card 4111111111111111, 10.0.0.300, 10.0.0.3"
    rows = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "nothing here 2021", 0)], "doc_id long, text string, n_chars int")
    field = fit_field(docs)
    found = {x.doc_id: x for x in find_personal_data(rows, field).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 1, 1)
    assert found[2].spans == found[3].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {x.doc_id: x for x in redact(rows, field).collect()}
    assert "<email>" in clean[1].text and "example.com" not in clean[1].text and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text is None and find_personal_data(nothing, field).count() == 0


# The numbers and addresses below are made up for the test.
@pytest.mark.parametrize("again", ["again {0}, {0} or {0}", "order 77{0}"])
def test_repeats_are_found_whatever_the_other_texts_hold(spark, again):
    numbers = [f"555-{k}" for k in range(1000, 7000)]
    rows = [(k, f"Call +1 (017) {x}, {again.format(x if 'again' in again else k + 10_000)}.") for k, x in enumerate(numbers)]
    rows.append((-1, "First 555-7713, 555-7713; then +1 (017) 555-7713, order 8812345, 555-7713 and 555-7713"))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    field = fit_field(texts)
    clean = {x.doc_id: x.text for x in redact(texts, field).collect()}
    assert clean[-1] == "First <phone>, <phone>; then <phone>, order 8812345, <phone> and <phone>"
    expected = "again <phone>, <phone> or <phone>" if "again" in again else "order 7710005"
    assert clean[5] == f"Call <phone>, {expected}."


# The numbers below are made up for the test.
def test_numbers_that_merely_end_alike_stay(spark, docs):
    text = "Call +49 (171) 555-7713, or 0171 5557713, 0049 171 555 7713 or 555-7713; invoice 990005557713, again 990005557713"
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    clean = redact(rows, fit_field(docs)).first().text
    assert clean == "Call <phone>, or <phone>, <phone> or <phone>; invoice 990005557713, again 990005557713"


def test_patterns_equal_plain_expressions():
    random = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(random.choice(list("a1234.@.@-+ 1( )"), random.integers(0, 45)))
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(x.start, x.end) for x in pattern_spans(text) if x.kind == 0] == mails
    assert pattern_spans("1" * 300_000 + "a" * 300_000 + " " * 300_000) == []


def test_quality_is_learned(spark, docs, nothing):
    rows = [(k, ENGLISH if k % 3 else ENGLISH.upper().replace(" ", "!! ")) for k in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)], "doc_id long, quality int")
    model = learn_quality(texts, labels)
    assert all(x.predicted == int(x.doc_id % 3 > 0) for x in score_quality(texts, model).collect())
    assert all(0 <= x.score <= 1 for x in score_quality(docs, model).collect())
    assert score_quality(nothing, learn_quality(nothing, labels)).count() == 0
    assert {x.score for x in score_quality(texts, learn_quality(texts, labels.where("false"))).collect()} == {0.5}
