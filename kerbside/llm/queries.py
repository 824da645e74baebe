"""Queries that run the corpus operators on a data directory and return compact per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from kerbside.llm.decontamination import find_contamination
from kerbside.llm.exact_duplicates import find_exact_duplicates
from kerbside.llm.near_duplicates import find_near_duplicates
from kerbside.llm.packing import pack_documents
from kerbside.llm.quality import bad_label_fraction, classify_quality, is_held_out
from kerbside.llm.tables import read_corpus_table
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.llm.tokens import get_tokenizer_path
from kerbside.llm.url_templates import ALLOW, BLOCK, Rule, classify_urls
from kerbside.llm.warc_reader import read_archives, resolve_revisits
from kerbside.llm.warc_writer import write_archives
from kerbside.workspace import resolve_output_dir

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels outside the 20% holdout.

    The lowest-scoring documents are rejected, at a rate equal to the fraction of bad training labels.
    """
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = classify_quality(
        documents, train_labels, reject_quantile=bad_label_fraction(train_labels)
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its path template."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    files = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        resolve_output_dir(spark, output_dir),
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = resolve_revisits(
        read_archives(files).withColumns(payload_cols).drop("payload"),
        list(payload_cols),
    )
    return records.select(
        "page_id", *payload_cols, "record_type", "refers_to", "n_segments", "status"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's position and checksum."""
    folder = resolve_output_dir(spark, output_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents, folder, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using word bigrams and a similarity threshold of 0.8."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, width=2, threshold=0.8).drop("n_rows")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, width=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or piece of a long document, in 4096-token sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    return pack_documents(
        documents, tokenizer_path, end_id=1, capacity=4096, with_ids=False
    )


def exact_duplicate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first document and size of each document's exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
