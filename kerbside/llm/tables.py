"""Read corpus tables from a data directory and transform document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, length, struct

from kerbside.operators.skew import SkewAwareLookup
from kerbside.sources.folders import literal
from kerbside.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`. `SCHEMAS` lists the standard columns."""
    return spark.read.parquet(literal(table_path(data_dir, name)))


def match_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids` (`left_semi`) or not in `ids` (`left_anti`).

    Checks the size of `ids` and broadcasts it if it is small enough, to avoid shuffling the text.
    """
    lookup = ids.select(col("doc_id").alias("listed_id"))
    right_df = (
        broadcast(lookup)
        if SkewAwareLookup(lookup, ["listed_id"]).fits_broadcast
        else lookup
    )
    return documents.join(right_df, documents["doc_id"] == right_df["listed_id"], how)


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with columns added later."""
    return documents.select(struct("*").alias("row"))


def rewrite_texts(wrapped_df: DataFrame, new_text: Column) -> DataFrame:
    """Undo `wrap_rows`, replacing `text` and recomputing any `n_chars` where `new_text` is not null."""
    row_schema = wrapped_df.schema["row"].dataType
    row = col("row").withField("text", coalesce("rewritten", "row.text"))
    if "n_chars" in row_schema.names:
        new_length = length("rewritten").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(new_length, "row.n_chars"))
    return (
        wrapped_df.withColumn("rewritten", new_text)
        .select(row.alias("row"))
        .select("row.*")
    )
