"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the one before kept; all
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.language import in_known_languages, learn_languages
from tillroll.llm.mixing import mixed_documents
from tillroll.llm.near_duplicates import without_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import fit_field, redact
from tillroll.llm.queries import held_out
from tillroll.llm.steps import send_code, stored
from tillroll.llm.tokens import read_tokenizer


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages or in several."""
    send_code(spark)
    return in_known_languages(docs, learn_languages(docs.where(~held_out())))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    send_code(spark)
    return without_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    send_code(spark)
    return redact(docs, fit_field(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut and leave out documents so that sources meet their weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    send_code(spark)
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
