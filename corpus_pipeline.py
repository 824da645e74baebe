"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory, which also
contains the `labels` and `benchmark` tables. All stages except the last return their input columns.
Every stage processes text without truncation, returns an empty result for empty input, and passes
extra columns through regardless of their names.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.near_duplicates import drop_near_duplicates
from kerbside.llm.packing import pack_documents
from kerbside.llm.quality import (
    bad_label_fraction,
    drop_rejected,
    is_held_out,
    train_quality_model,
)
from kerbside.llm.secret_scan import redact_secrets
from kerbside.llm.tables import read_corpus_table
from kerbside.llm.tokens import get_tokenizer_path
from kerbside.session import build_session, apply_default_conf
from kerbside.sources.folders import is_file, literal, list_entry_names
from kerbside.workspace import resolve_output_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_session_defaults(stage: Stage) -> Stage:
    """Wrap a stage to apply the library defaults to unset Spark configs, even when it runs standalone."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return stage(apply_default_conf(spark), docs, sf_dir)

    return wrapper


@_with_session_defaults
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-scoring documents, up to the fraction labelled bad. Null text is treated as empty."""
    labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    model = train_quality_model(
        docs, labels, reject_quantile=bad_label_fraction(labels), spare_good=True
    )
    return drop_rejected(docs, model)


@_with_session_defaults
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id. Rows with no words or a null id are all kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


@_with_session_defaults
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), width=10
    )


@_with_session_defaults
def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


@_with_session_defaults
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of 4096 tokens. Null or empty text yields only the end token."""
    return pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on `documents`, materialising each in a new Parquet directory named after the stage.

    Fails if a previous run wrote to `output_dir`. With `resume`, that run continues after its
    last completed stage instead, so the input data must be unchanged.
    """
    folder = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path, is_complete = (
            _resolve_stage_folder(spark, folder, name)
            if resume
            else (f"{folder}/{name}", False)
        )
        if not is_complete:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(literal(path))
    return docs


def _resolve_stage_folder(
    spark: SparkSession, folder: str, stage: str
) -> tuple[str, bool]:
    """Return (path, is_complete) for a stage's completed or next unused directory. Partial output is untouched."""
    existing_names = list_entry_names(spark, folder)
    for attempt in count(1):
        name = stage if attempt == 1 else f"{stage}-{attempt}"
        if name not in existing_names or is_file(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}", name in existing_names


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder below which each stage's result is written"
    )
    parser.add_argument(
        "--resume", action="store_true", help="continue a stopped run on the same data"
    )
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.data, arguments.output, arguments.resume).count()} packed pieces"
    )
