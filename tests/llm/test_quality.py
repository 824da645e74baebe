"""The Bradley-Terry model recovers known weights and correctly classifies held-out documents."""

import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from kerbside.llm.quality import (
    PASS_SCORE,
    fit_bradley_terry,
    classify_quality,
    drop_rejected,
    find_cutoff,
    is_held_out,
    train_quality_model,
)
from kerbside.llm.queries import quality_scores
from kerbside.llm.text_features import FEATURES, extract_text_features
from tests.builders import table
from tests.llm.corpus import (
    count_row_occurrences,
    make_documents,
    generate_text,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality bigint"

# Synthetic prose, and similar text deliberately degraded with uppercase and exclamation marks.
HIGH_QUALITY_DOCS = [(100 + n, generate_text(n, 40 + 5 * n)) for n in range(30)]
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(n, 40 + 15 * n).upper().replace(" ", "!! "))
    for n in range(10)
]
LABEL_ROWS = [
    (doc_id, int(doc_id < 200)) for doc_id, _ in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
]


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (1 + np.exp(-differences @ weights))
    fitted = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), penalty=1e-6
    )
    assert fitted == pytest.approx(weights, abs=0.06)


def test_fit_matches_reference_gradient_descent():
    differences = np.random.default_rng(2).normal([0.5, -0.2, 0], size=(300, 3))
    differences /= np.sqrt(np.mean(differences**2, axis=0))
    weights = np.zeros(3)
    for _ in range(3000):
        gradients = differences / (1 + np.exp(differences @ weights))[:, None]
        weights += gradients.mean(axis=0) - 0.01 * weights
    assert fit_bradley_terry(differences, penalty=0.01) == pytest.approx(weights)


def test_features_are_normalized_by_text_length(spark):
    (values,) = (
        spark.range(1).select(extract_text_features(lit("Go go | 42!\n"))).first()
    )
    ratios = dict(zip(FEATURES, values))
    assert [ratios[name] * 72 for name in FEATURES[:7]] == pytest.approx(
        [1, 2, 3, 1, 0, 1, 1]
    )
    assert [ratios[name] * 14 for name in FEATURES[7:]] == pytest.approx(
        [3, 0, 1, 1, 1, 0, 10]
    )


def test_held_out_predictions_match_labels(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    scored = quality_scores(spark, data_dir).collect()
    assert sorted((row.doc_id,) for row in scored) == sorted(
        read_table_rows(data_dir, "documents", "doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert len(predictions) > 5 and predictions.count(label) >= 0.95 * len(
            predictions
        )


def test_query_cutoff_matches_class_balance_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    scores, flipped_scores = (
        sorted(quality_scores(spark, directory).collect())
        for directory in (data_dir, str(tmp_path))
    )
    assert [row.score for row in flipped_scores] == pytest.approx(
        [row.score for row in scores], abs=1e-9
    )
    (positive_rate,) = labels.where(~is_held_out()).agg(avg("quality")).first()
    assert np.mean([row.predicted for row in scores]) == pytest.approx(
        positive_rate, abs=0.005
    )


def test_rejects_low_quality_docs_given_few_preferences_and_quantile(spark):
    df = make_documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    pairs = [(100 + n, 200 + n % 3) for n in range(12)] + [(100, None), (100, 999)]
    preferences = table(spark, "winner bigint, loser bigint", pairs)
    model = train_quality_model(
        df, preferences=preferences, reject_quantile=0.25, max_pairs=8
    )
    assert (
        sorted(count_row_occurrences(drop_rejected(df, model), "doc_id", "text"))
        == HIGH_QUALITY_DOCS
    )


def test_unseen_rows_are_scored_by_text_without_shuffle(spark, capsys):
    model = train_quality_model(
        make_documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
        table(spark, LABEL_SCHEMA, LABEL_ROWS),
    )
    good_text = generate_text(70, 90)
    bad_text = generate_text(71, 90).upper().replace(" ", "!! ")
    filtered_df = drop_rejected(
        make_documents(
            spark, [(1, good_text), (1, bad_text), (None, good_text), (None, bad_text)]
        ),
        model,
    )
    assert count_row_occurrences(filtered_df, "doc_id", "text") == Counter(
        [(1, good_text), (None, good_text)]
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("evaluate(") == 1


@pytest.mark.parametrize("share", [-0.1, 25])
def test_rejects_out_of_range_quantile(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_quality_model(
            make_documents(spark, HIGH_QUALITY_DOCS),
            table(spark, LABEL_SCHEMA, LABEL_ROWS),
            reject_quantile=share,
        )


def test_cutoff_keeps_ties_together_and_uses_labels_by_default(spark):
    rows = [(0.0, 0), (1.0, None), (1.0, 0), (5.0, 1)]
    ranked_df = table(spark, "strength double, quality bigint", rows)
    assert [
        find_cutoff(ranked_df, quantile).quantile for quantile in (0, 0.5, 0.75, 1)
    ] == [0, 0.25, 0.75, 1]
    assert find_cutoff(ranked_df).strength == pytest.approx(3, abs=0.01)


def test_scores_all_edge_case_rows_and_ignores_invalid_labels(spark, odd):
    rows, df = odd
    df = df.unionByName(
        make_documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS, clashing=True)
    )
    labels = table(
        spark,
        LABEL_SCHEMA,
        [*LABEL_ROWS, *LABEL_ROWS, (None, 1), (4, None), (8, 0), (8, 1), (999, 0)],
    )
    scores = classify_quality(df, labels)
    assert count_row_occurrences(scores, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in rows + HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    )
    assert all(0 <= score <= 1 for (score,) in count_row_occurrences(scores, "score"))
    assert len(
        count_row_occurrences(
            scores.where("doc_id IN (7, 8) AND predicted = 1"), "score"
        )
    ) == bool(rows)
    filtered_df = drop_rejected(df, train_quality_model(df, labels))
    assert filtered_df.columns == df.columns and count_row_occurrences(
        filtered_df
    ) <= count_row_occurrences(df)
    assert count_row_occurrences(filtered_df, "doc_id") == count_row_occurrences(
        scores.where("predicted = 1"), "doc_id"
    )


@pytest.mark.parametrize("marks", [[], [(7, 0), (9, 0)]], ids=["no labels", "one kind"])
def test_accepts_all_rows_without_training_pairs(spark, odd, marks):
    rows, df = odd
    scores = classify_quality(df, table(spark, LABEL_SCHEMA, marks))
    assert count_row_occurrences(scores, "score", "predicted") == Counter(
        [(PASS_SCORE, 1)] * len(rows)
    )
