"""Predefined reports that apply each operator to a full table in a data directory.

The directory contains `documents`, `pages`, `benchmark` and `labels` as `<table>.parquet`. Reports
return digests instead of long texts, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from orderwake.llm.decontamination import find_contamination
from orderwake.llm.language_id import fit_language_model, identify_language
from orderwake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from orderwake.llm.packing import pack
from orderwake.llm.prefix_doubling import remove_repeated_bytes
from orderwake.llm.quality_ranking import (
    fit_quality_model,
    preferences_from_labels,
    rank_by_quality,
)
from orderwake.llm.quality_rules import evaluate_quality
from orderwake.llm.recompression import remove_repeated_words
from orderwake.llm.tokenization import tokenize_documents
from orderwake.llm.url_reputation import ALLOW, BLOCK, filter_urls, label_pages

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out(id_column: str = "doc_id") -> Column:
    """Flag a deterministic 20% of ids as held out from training. Null ids are never held out."""
    return (crc32(col(id_column).cast("string")) % 5).eqNullSafe(0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(
        pages.select("page_id", "url"), label_pages(pages), URL_RULES
    ).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        width=10,
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate passages of at least 35 words."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), width=35
    )
    normalized_text = trim(regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, fitting on the training labels.

    `predicted` uses a threshold of 0.3. `kept` drops the same fraction as is labeled low quality.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = fit_quality_model(documents, preferences_from_labels(labels))
    drop_fraction = labels.agg(avg((col("quality") == 0).cast("int"))).first()[0] or 0.0
    return rank_by_quality(documents, model, drop_fraction).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        "kept",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 400 bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), width=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base counts, distances from its language baseline, and `kept` flag."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
        "reason",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over word bigrams."""
    documents = read_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(
        documents, SimilarityConfig(shingle_words=2, percent=80)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out()))
    return identify_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    chunks = training_pieces(read_table(spark, data_dir, "documents"))
    return pack(chunks.drop("ids"), SEQUENCE_LENGTH)


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token chunks from `tokenize_documents` with an added `ids_crc32` checksum.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = tokenize_documents(
        documents, path, SEQUENCE_LENGTH, END_OF_DOCUMENT, by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))
