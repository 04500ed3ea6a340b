"""Run the corpus operators with their production settings on a folder of tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Each report has
one row per input row and replaces large outputs with digests so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.llm.bpe import Tokenizer
from galleria.llm.corpus import read_table, checkpoint, text_or_empty
from galleria.llm.licenses import fit_license_model, scan_licenses
from galleria.llm.mixing import round_robin_weights, plan_mix
from galleria.llm.near_duplicates import near_duplicate_groups
from galleria.llm.neighbors import nearest_neighbors
from galleria.llm.pii import BASE_RECOGNIZERS, find_personal_data
from galleria.llm.quality import (
    MIN_QUALITY_SCORE,
    RuleEnsemble,
    fit_rules,
    score_quality,
)
from galleria.llm.repeats import remove_repeats
from galleria.llm.warc import (
    PAGE_ID_FIELD,
    read_archives,
    resolve_revisits,
    write_archives,
)
from galleria.operators.frames import aliased_columns
from galleria.sources.scratch import create_temp_folder

SOURCE_WEIGHTS = round_robin_weights(1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return a predicate for the 25% of doc_ids whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, folder: str) -> RuleEnsemble:
    """Train a rule ensemble on the folder's labels, excluding the holdout set."""
    return fit_rules(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in $TOKENIZER_DIR."""
    return Tokenizer(
        spark, path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 400-byte passages."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), keep_first=False)
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return cleaned.select(
        "doc_id",
        *aliased_columns(n_bytes=n_bytes, n_removed=n_bytes - F.length("kept")),
        *aliased_columns(
            n_spans=F.size("removed").cast("bigint"), kept_sha256=F.sha2("kept", 256)
        ),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with a count per base kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        *aliased_columns(
            base_sha256=F.sha2(format_spans(filter_spans(*base_kinds)), 256),
            spans=format_spans(F.col("spans")),
        ),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's most likely license family, its probability and all confirmed ones."""
    docs = read_table(spark, folder, "documents")
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id",
        "license",
        F.array_max(confirmed["probability"]).alias("probability"),
        F.array_join(F.array_sort(F.array_distinct(confirmed["family"])), ",").alias(
            "families"
        ),
        *aliased_columns(
            n_confirmed=F.size(confirmed),
            n_doubtful=F.size("notices") - F.size(confirmed),
        ),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, fit_quality_model(docs, folder)).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def similar_embeddings(
    spark: SparkSession, folder: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each embedding whose id is divisible by ``every``."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbors(
        embeddings, embeddings.filter(F.col("vec_id") % every == 0), k
    )


def archive_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and report the record for each page."""
    target = target or f"{create_temp_folder(spark)}/archives"
    write_archives(read_table(spark, folder, "pages"), target)
    corruption_error = F.raise_error(
        F.format_string("%s at byte %d: %s", "archive", "offset", "error")
    )
    fields = F.when(F.col("error").isNull(), F.col("fields")).otherwise(
        corruption_error
    )
    records = read_archives(spark, target).select(
        "record_id",
        "record_type",
        *aliased_columns(
            page_id=fields[PAGE_ID_FIELD].cast("bigint"),
            refers_to=fields["warc-refers-to"],
        ),
        F.length("payload").cast("bigint").alias("bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
    )
    return resolve_revisits(checkpoint(records), "page_id", "bytes").select(
        "page_id",
        F.coalesce("bytes", "original.bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    plan = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, folder, "documents")
    digests = aliased_columns(
        ids_sha256=F.sha2("token_ids", 256), decoded_sha256=F.sha2("decoded", 256)
    )
    encoded = load_tokenizer(spark, tokenizer_path).round_trip(docs, packed=True)
    return encoded.select("doc_id", "n_tokens", *digests)
