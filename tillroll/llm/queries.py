"""The jobs applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import edited_fingerprints
from tillroll.llm.language import identify, learn_languages
from tillroll.llm.language_model import fit_language_model, score_texts
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.nearest import nearest_vectors
from tillroll.llm.packing import pack_documents
from tillroll.llm.pages import extract_text
from tillroll.llm.personal_data import find_personal_data, fit_field
from tillroll.llm.quality import learn_quality, score_quality
from tillroll.llm.ranked_search import ranked_search
from tillroll.llm.steps import delete_at_exit, send_code
from tillroll.llm.token_files import document_index, write_token_files
from tillroll.llm.tokens import read_tokenizer
from tillroll.session import work_area


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    send_code(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter of all, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = _table(spark, sf_dir, "documents")
    languages = learn_languages(docs.where(~held_out()))
    return identify(docs, languages).withColumn("held_out", held_out())


def token_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list where each one lies in them."""
    folder = work_area(spark, "token-corpus")
    delete_at_exit(spark, folder)
    manifest = write_token_files(
        _table(spark, sf_dir, "documents"), folder, read_tokenizer("byte_bpe_50k.json"), end_id=2
    )
    return document_index(manifest, folder)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"), read_tokenizer("word_bpe_49k.json"), end_id=1)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all documents by source weights takes of each."""
    return mix_sources(_table(spark, sf_dir, "documents")).drop("text_hash")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of half-rewritten copies of them."""
    return edited_fingerprints(_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = _table(spark, sf_dir, "documents")
    return find_personal_data(docs, fit_field(docs))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels not held out."""
    docs = _table(spark, sf_dir, "documents")
    labels = _table(spark, sf_dir, "labels").where(~held_out())
    return score_quality(docs, learn_quality(docs, labels)).withColumn("held_out", held_out())


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, sf_dir, "pages"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(_table(spark, sf_dir, "embeddings"))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles."""
    return near_duplicates(_table(spark, sf_dir, "documents"), width=4)


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log probability of every document, by a model of nine tenths of them."""
    docs = _table(spark, sf_dir, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(docs, fit_language_model(docs.where(~apart))).withColumn("held_out", apart)


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that come closest to each benchmark item."""
    return ranked_search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
