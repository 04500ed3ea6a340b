"""Training data pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last preserve their input columns, including any extra ones. Every stage
accepts an empty DataFrame and treats null text as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.llm.corpus import read_table, checkpoint, text_or_empty
from galleria.llm.mixing import mix_sources
from galleria.llm.near_duplicates import drop_near_duplicates
from galleria.llm.pii import redact_personal_data
from galleria.llm.quality import drop_low_quality
from galleria.llm.queries import SOURCE_WEIGHTS, load_tokenizer, fit_quality_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model fitted on the labelled documents in ``sf_dir``.

    The labels refer to the texts in ``sf_dir``, so ``docs`` can be any batch with any IDs.
    """
    return drop_low_quality(
        docs, fit_quality_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in text length."""
    text_length = F.length(text_or_empty())
    redacted_df = redact_personal_data(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return load_tokenizer(spark).encode(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
