"""Language identification by compression against a sample of each language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_DOCS = 300  # labelled documents a language learns from, at most
DICTIONARY_BYTES = 1 << 16
PIECE = 4096  # characters encoded at a time
SHORT = 100  # shorter texts are repeated: what saves no byte at once does so then
LEVEL = 7
NARROW = 0.02  # rejected: the next language needs at most this share of bytes more

_NO_LETTERS = re.compile(r"[\W\d_]+")


def plain(text: str) -> str:
    """Lower-case words with single spaces, without digits and marks."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def learn_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """A dictionary of raw text for every ``lang`` of ``labelled`` (doc_id, text, lang).

    It takes an equal share of bytes from each of at most ``sample_docs`` documents a
    language. These and the place in their text where the share starts are picked by a
    hash of the id, so the result does not depend on how the table is split.
    """
    pick = F.xxhash64("doc_id")
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_pick = Window.partitionBy("lang").orderBy("pick", "doc_id")
    # only the first few ids of each task and language are compared
    ids = (
        known.select("lang", "doc_id", pick.alias("pick"))
        .withColumn("rank", F.row_number().over(by_pick))
        .where(F.col("rank") <= sample_docs)
        .withColumn("share", F.floor(F.lit(DICTIONARY_BYTES) / F.count("*").over(Window.partitionBy("lang"))).cast("int"))
        .groupBy("doc_id").agg(F.min("share").alias("share"))
    )
    # some of the characters are no letters
    chars = 2 * F.col("share")
    start = F.pmod(pick, F.greatest(F.lit(1), F.length("text") - chars)).cast("int") + 1
    rows = known.join(F.broadcast(ids), "doc_id").select("lang", "doc_id", "share", F.substring("text", start, chars).alias("text"))
    samples: dict[str, dict[str, None]] = {}
    for row in sorted(rows.collect(), key=lambda x: (x.lang, x.doc_id, x.text)):
        samples.setdefault(row.lang, {})[plain(row.text).encode()[: row.share - 1].decode(errors="ignore")] = None
    return {
        lang: " ".join(texts).encode()[-DICTIONARY_BYTES:] for lang, texts in samples.items() if any(texts)
    }


def _coder(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    options = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=PIECE, dict_size=DICTIONARY_BYTES, min_match=3, write_content_size=False, write_dict_id=False
    )
    raw.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=options)


class Judge:
    """Tells the language of texts with a dictionary for each."""

    def __init__(self, languages: dict[str, bytes], narrow: float):
        self.names, self.narrow = sorted(languages), narrow
        self.coders = [_coder(languages[name]) for name in self.names]

    def __call__(self, value: str | None) -> tuple[str, float, bool]:
        """Language, score, and whether the text is rejected."""
        text = plain(value or "")
        if not any(map(str.isalpha, text)) or not self.coders:  # signs like ½ and ² are no letters
            return UNKNOWN, 0.0, True
        text += " "
        if len(text) < SHORT:
            text *= 2 * SHORT // len(text)
        pieces = [text[k : k + PIECE].encode() for k in range(0, len(text), PIECE)]
        sizes = np.array([sum(len(x.compress(p)) for p in pieces) for x in self.coders], float)
        first, second = np.partition(sizes, 1)[:2] if len(sizes) > 1 else (sizes[0], 2 * sizes[0])
        margin = second / first - 1
        return self.names[int(sizes.argmin())], float(1 / (1 + np.exp(-margin / self.narrow))), bool(margin <= self.narrow)


def identify(docs: DataFrame, languages: dict[str, bytes], narrow: float = NARROW) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row of ``docs`` (doc_id, text).

    The letters of the whole text are encoded piece by piece with each language's
    dictionary; the language that needs the fewest bytes wins. ``score`` grows with
    the margin to the next one from 0.5 to 1. A text is rejected if that margin is
    narrow, as for mixed languages. A null text or one without a letter is ``und``,
    scores 0 and is rejected; so is every text if there is no language to choose.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tell = Judge(languages, narrow)
        for batch in batches:
            found = [tell(x.as_py()) for x in batch["text"]]
            columns = [pa.array([x[k] for x in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def in_known_languages(docs: DataFrame, languages: dict[str, bytes], narrow: float = NARROW) -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, all columns as they are."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tell = Judge(languages, narrow)
        for batch in batches:
            yield batch.filter(pa.array([not tell(x.as_py())[2] for x in batch["text"]], pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)
