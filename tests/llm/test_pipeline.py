"""Each pipeline stage removes the bad data it targets and leaves clean documents unchanged."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tests.builders import make_arrow_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    count_row_occurrences,
    ids_to_bytes,
    library_ids,
    generate_text,
)

CLEAN_DOCS = [(100 + n, generate_text(100 + n, 60 + 10 * n)) for n in range(30)]
# Synthetic test data: low-quality texts, exact and near duplicates, a benchmark passage and a fake credential.
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(n, 100).replace(" ", "### ")) for n in range(8)
]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, CLEAN_DOCS[20][1] + " One more")]
CONTAMINATED_DOC = (
    400,
    f"{generate_text(400, 80)} {generate_text(999, 12).lower()} {generate_text(401, 40)}",
)
DOC_WITH_SECRET = (
    500,
    f"{generate_text(500, 150)} pwd='m4de!up#1' {generate_text(501, 50)}",
)


def write_corpus(directory, rows):
    schema = ", ".join(
        [
            "doc_id bigint, text string",
            *[f"{name} string" for name in CONFLICTING_COLUMNS],
        ]
    )
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in CLEAN_DOCS[::2] + LOW_QUALITY_DOCS[:6]
    ]
    tables = {
        "documents": make_arrow_table(rows, schema),
        "labels": make_arrow_table(labels, "doc_id bigint, quality bigint"),
        "benchmark": make_arrow_table(
            [(1, generate_text(999, 30))], "item_id bigint, text string"
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def test_each_stage_produces_expected_output(spark, word_tokenizer, tmp_path):
    packed_df = run(
        spark,
        write_corpus(
            tmp_path,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                DOC_WITH_SECRET,
            ],
        ),
        f"{tmp_path}/out",
    )
    redacted = (500, DOC_WITH_SECRET[1].replace("m4de!up#1", "[REDACTED]"))
    remaining_by_stage = [
        [*DUPLICATE_DOCS, CONTAMINATED_DOC, DOC_WITH_SECRET],
        [CONTAMINATED_DOC, DOC_WITH_SECRET],
        [DOC_WITH_SECRET],
        [redacted],
    ]
    for (name, _), rows in zip(STAGES, remaining_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        assert count_row_occurrences(stage_df, "doc_id", "text") == Counter(
            CLEAN_DOCS + rows
        )
    assert count_row_occurrences(packed_df, "doc_id", "ids") == Counter(
        (doc_id, ids_to_bytes([*library_ids(word_tokenizer, text), 1]))
        for doc_id, text in [*CLEAN_DOCS, redacted]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_drops_only_duplicates_from_unlabelled_edge_case_rows(spark, tmp_path, rows):
    packed_df = run(spark, write_corpus(tmp_path, rows))
    expected = Counter((doc_id,) for doc_id, _ in rows) - Counter([(7,), (8,), (9,)])
    assert count_row_occurrences(packed_df.where("piece = 0"), "doc_id") == expected


def test_edge_case_rows_in_labelled_corpus_are_ranked_by_text(spark, tmp_path):
    input_dir = write_corpus(
        tmp_path, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *EDGE_CASE_ROWS]
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs, input_dir)
    dropped = count_row_occurrences(docs, "doc_id", "text") - count_row_occurrences(
        filtered_df, "doc_id", "text"
    )
    assert filtered_df.columns == docs.columns and Counter(
        LOW_QUALITY_DOCS
    ) <= dropped <= Counter(LOW_QUALITY_DOCS + EDGE_CASE_ROWS[6:])


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def make_append_stage(name):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            suffix = (
                raise_error("stopped").cast("string")
                if calls == ["a", "b"]
                else lit(name)
            )
            return docs.withColumn("text", concat("text", suffix))

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_append_stage(name) for name in "abc"]
    )
    input_dir = write_corpus(tmp_path, [(1, "text ")])
    output_dir = f"{tmp_path}/out[1]"
    with pytest.raises(Exception, match="stopped"):
        run(spark, input_dir, output_dir)
    for _ in range(2):
        assert count_row_occurrences(
            run(spark, input_dir, output_dir, resume=True), "text"
        ) == {("text abc",): 1}
    assert calls == ["a", "b", "b", "c"]
    with pytest.raises(AnalysisException, match="already exists"):
        run(spark, input_dir, output_dir)
