"""Rank documents with a Bradley-Terry model of text quality and reject the lowest quantile.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred over another is modelled as the logistic function of their difference in strength.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    crc32,
    exp,
    explode,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from kerbside.llm.batches import offsets_of
from kerbside.llm.text_features import FEATURES, extract_text_features
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize

# Score of a document whose strength equals the cutoff.
PASS_SCORE = 0.3

# Default maximum number of training pairs.
MAX_PAIRS = 50_000

# Bin width of the strength histogram. Features are ratios, so the weights bound the number of bins.
_BIN_WIDTH = 2**-7


@dataclass(frozen=True)
class Cutoff:
    """The strength below which documents are rejected, and the fraction of all documents below it."""

    strength: float
    quantile: float


@dataclass(frozen=True)
class QualityModel:
    """Weights for `FEATURES` and a rejection cutoff. Can score unseen text, such as a later crawl."""

    weights: tuple[float, ...]
    cut: Cutoff

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1 that increases with strength and equals `PASS_SCORE` at the cutoff."""
        shortfall = self.cut.strength - strength(features, self.weights)
        return PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * exp(shortfall))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    preferences: DataFrame | None = None,
    reject_quantile: float | None = None,
    max_pairs: int = MAX_PAIRS,
    spare_good: bool = False,
) -> QualityModel:
    """Train a ranking model and set its cutoff at a quantile of all documents.

    Training uses at most `max_pairs` pairs, either supplied as `preferences` (`winner`, `loser`)
    or derived from `labels` (`doc_id`, `quality` 0 or 1). The cutoff is set at `reject_quantile`,
    e.g. from `bad_label_fraction`. If the labels are not a random sample, omit it to use the
    quantile that best separates them. With `spare_good`, the lower of the two is used, so an
    overestimated fraction does not reject good documents.

    Labels and pairs with nulls or unknown ids are ignored, as are conflicting labels. With no
    usable training data, the model assigns `PASS_SCORE` to every text.
    """
    return _featurize_and_train(
        documents, labels, preferences, reject_quantile, max_pairs, spare_good
    )[0]


def classify_quality(
    documents: DataFrame,
    labels: DataFrame | None = None,
    preferences: DataFrame | None = None,
    reject_quantile: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train a model as in `train_quality_model` and score every document, reading each text only once.

    Returns `doc_id`, `score`, `predicted` (1 if `score >= PASS_SCORE`), `strength` and
    `reject_quantile` for every input row, including those with a null or duplicate id. Identical
    texts get identical results, and null text is treated as empty.
    """
    model, features_df = _featurize_and_train(
        documents, labels, preferences, reject_quantile, max_pairs
    )
    score = model.score(col("features"))
    return features_df.select(
        "doc_id",
        score.alias("score"),
        (score >= PASS_SCORE).cast("int").alias("predicted"),
        strength(col("features"), model.weights).alias("strength"),
        lit(model.cut.quantile).alias("reject_quantile"),
    )


def drop_rejected(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows whose text scores at least `PASS_SCORE`, regardless of id. Null text is treated as empty.

    This is a narrow transformation, so no text is shuffled however many rows are rejected.
    """
    return documents.where(
        model.score(extract_text_features(col("text"))) >= PASS_SCORE
    )


def bad_label_fraction(labels: DataFrame) -> float:
    """Return the fraction of bad labels, or 0 if there are no good labels.

    If the labelled documents are a random sample, this is the quantile of all documents to reject.
    """
    bad, good = (
        _get_unanimous_labels(labels)
        .agg(*[count_if(col("quality") == label) for label in (0, 1)])
        .first()
    )
    return bad / (bad + good) if good else 0.0


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether `doc_id` is in the fold held out for evaluation, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def pairs_from_labels(labels: DataFrame, max_pairs: int) -> DataFrame:
    """Build up to `max_pairs` (good `winner`, bad `loser`) pairs, sampling at most that many per class."""
    valid_labels = labels.select("doc_id", "quality").dropna()
    winners, losers = (
        np.sort(
            _sample_by_hash(valid_labels.where(col("quality") == label), max_pairs)
            .toArrow()["doc_id"]
            .to_numpy()
        )
        for label in (1, 0)
    )
    n_pairs = min(max_pairs, len(winners) * len(losers))
    shuffled_losers = np.random.default_rng(0).permutation(np.resize(losers, n_pairs))
    pairs = pa.table({"winner": np.resize(winners, n_pairs), "loser": shuffled_losers})
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranking(
    features_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int,
    penalty: float = 1e-4,
) -> np.ndarray:
    """Fit weights that minimise the logistic loss on the feature differences of sampled pairs."""
    pairs = materialize(
        _sample_by_hash(preferences.select("winner", "loser").dropna(), max_pairs)
    )
    sampled_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    vectors = SkewAwareLookup(sampled_ids, ["doc_id"]).join(
        features_df.select("doc_id", "features"), "left_semi"
    )
    vectors = (
        vectors.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = vectors["doc_id"].to_numpy()
    feature_matrix = (
        vectors["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    pair_matrix = np.column_stack(
        [column.to_numpy() for column in pairs.toArrow().columns]
    )
    pair_matrix = np.searchsorted(
        doc_ids, pair_matrix[np.isin(pair_matrix, doc_ids).all(axis=1)]
    )
    return fit_bradley_terry(
        feature_matrix[pair_matrix[:, 0]] - feature_matrix[pair_matrix[:, 1]], penalty
    )


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-difference @ weights)) plus a ridge penalty by Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    if n_pairs == 0:
        return weights
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.01)
    scaled = differences / scale
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = penalty * weights - scaled.T @ error_prob / n_pairs
        hessian = (
            penalty * np.eye(n_features)
            + (scaled.T * (error_prob * (1 - error_prob))) @ scaled / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return weights / scale


def strength(features: Column, weights: Sequence[float]) -> Column:
    """Compute a document's strength, in log odds, from its features and the fitted weights."""
    return sum(features[index] * weight for index, weight in enumerate(weights))


def find_cutoff(
    scored_df: DataFrame, quantile: float | None = None, spare_good: bool = False
) -> Cutoff:
    """Find the cutoff at a quantile of the `strength` histogram, keeping ties above the cutoff.

    If `quantile` is omitted, choose the cutoff that misclassifies the fewest `quality` labels, or
    the middle one if several tie. With `spare_good`, the result never exceeds that cutoff.
    """
    count_exprs = [
        count("*"),
        count_if(col("quality") == 1),
        count_if(col("quality") == 0),
    ]
    bin_counts = np.array(
        scored_df.groupBy(floor(col("strength") / _BIN_WIDTH))
        .agg(*count_exprs)
        .collect()
    )
    if not len(bin_counts):
        return Cutoff(0.0, 0.0)
    min_bin = bin_counts[:, 0].min()
    histogram = np.zeros((np.ptp(bin_counts[:, 0]) + 1, 3), np.int64)
    histogram[bin_counts[:, 0] - min_bin] = bin_counts[:, 1:]
    total_below, good_below, bad_below = map(offsets_of, histogram.T)
    edges = []
    if quantile is not None:
        edges.append(
            np.searchsorted(total_below, round(quantile * total_below[-1]), "right") - 1
        )
    if (
        (quantile is None or spare_good)
        and good_below[-1]
        and bad_below[-1]
        and len(histogram) > 1
    ):
        errors = good_below + bad_below[-1] - bad_below
        best_edges = np.flatnonzero(errors == errors.min())
        edges.append(best_edges[len(best_edges) // 2])
    edge = min(edges, default=0)
    return Cutoff(
        float((min_bin + edge) * _BIN_WIDTH), float(total_below[edge] / total_below[-1])
    )


def _featurize_and_train(
    documents: DataFrame,
    labels: DataFrame | None,
    preferences: DataFrame | None,
    reject_quantile: float | None,
    max_pairs: int,
    spare_good: bool = False,
) -> tuple[QualityModel, DataFrame]:
    """Return the trained model and the materialised `doc_id` and `features` of all documents."""
    if labels is None and (preferences is None or reject_quantile is None):
        raise ValueError("give labels, or both preferences and reject_quantile")
    if reject_quantile is not None and not 0 <= reject_quantile <= 1:
        raise ValueError(
            f"reject_quantile must lie between 0 and 1, not at {reject_quantile}"
        )
    features_df = documents.select(
        "doc_id", extract_text_features(col("text")).alias("features")
    )
    if labels is None:
        features_df = features_df.withColumn("quality", lit(None).cast("int"))
    else:
        features_df = features_df.join(_get_unanimous_labels(labels), "doc_id", "left")
    features_df = materialize(features_df)
    if preferences is None:
        preferences = pairs_from_labels(features_df, max_pairs)
    weights = tuple(fit_ranking(features_df, preferences, max_pairs).tolist())
    scored_df = features_df.withColumn("strength", strength(col("features"), weights))
    return (
        QualityModel(weights, find_cutoff(scored_df, reject_quantile, spare_good)),
        features_df,
    )


def _get_unanimous_labels(labels: DataFrame) -> DataFrame:
    labels_by_doc = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    return labels_by_doc.agg(
        when(F.min("quality") == F.max("quality"), F.min("quality")).alias("quality")
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by hash. Each task pre-filters its rows to limit data transfer."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    bucket = pmod(xxhash64(*df.columns), lit(row_count))
    return df.where(bucket < max_rows).orderBy(bucket, *df.columns).limit(max_rows)
