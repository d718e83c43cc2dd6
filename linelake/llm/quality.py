"""A document quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

The unlabelled data is a mixture of positive (good) and negative (bad) documents, with class prior
`prior`. The negative risk is therefore the risk on the unlabelled data minus `prior` times that on the
positives. This estimator is unbiased, but overfitting can drive it below zero, so it is clamped at zero
(Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

The prior is estimated first. The top-scoring bin contains almost no negatives, so the prior is the
fraction of unlabelled documents in that bin divided by the fraction of trusted ones in it (Garg et al.,
"Mixture proportion estimation and PU learning: a modern approach", 2021).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, greatest, lit, log1p, pmod, tanh, xxhash64

from linelake.llm.batches import Batches, Columns, map_batches, map_chunks
from linelake.llm.corpus import text_or_empty
from linelake.llm.text_features import FEATURES, extract_text_features
from linelake.operators.joins import null_safe_join
from linelake.sources.storage import materialize, scratch_tables

_STEPS, _STEP_SIZE, _MOMENTUM = 200, 0.3, 0.9
_WEIGHT_DECAY = 1e-4
# Lower bound on the spread of each ratio feature among trusted documents.
_MIN_SPREAD = 0.01
_SCORE_BINS = 1000
_PRIOR_RANGE = (0.01, 0.99)
# Minimum rows per task to justify the scheduling overhead at every gradient step.
_TASK_ROWS = 50_000

# Maps a batch of model inputs and the weights to sums over the batch's rows.
SumFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic model of how far each ratio feature lies above or below its typical range in trusted documents.

    `weights` holds the coefficients for deviations above the range, then for those below it, then the intercept.
    """

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        deviations = (features[:, :-1] - self.center) / self.spread * features[:, -1:]
        log_excess = np.log1p(np.maximum(np.hstack([deviations, -deviations]) - 1, 0))
        return np.column_stack([log_excess, np.ones(len(features))])

    def score(self) -> Column:
        """Return the probability that a document is good, as an expression over the `FEATURES` columns."""
        feature_stats = zip(FEATURES, self.center.tolist(), self.spread.tolist())
        deviations = [
            (col(name) - center) / spread * col(FEATURES[-1])
            for name, center, spread in feature_stats
        ]
        log_excess = [
            log1p(greatest(sign * deviation - 1, lit(0.0)))
            for sign in (1, -1)
            for deviation in deviations
        ]
        logit = sum(
            weight * term
            for weight, term in zip(self.weights.tolist(), [*log_excess, lit(1.0)])
        )
        return (1 + tanh(logit / 2)) / 2


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `FEATURES` of each row's full text, treating null text as empty."""

    def featurize(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], *extract_text_features(chunk["text"]).T.astype(
            np.float32
        )

    schema = ", ".join(["doc_id bigint", *(f"{name} float" for name in FEATURES)])
    return map_chunks(
        docs.select(col("doc_id").cast("bigint"), text_or_empty()), featurize, schema
    )


def score_quality(
    docs: DataFrame, trusted: DataFrame, sample_size: int = 50_000
) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row. `trusted` lists the positive examples by `doc_id`.

    A score depends only on the row's text, so rows with null or duplicate ids are also scored, and
    identical texts score the same. Null or empty text carries no signal and scores like a typical document.
    Long texts are not truncated, other columns are ignored, and empty input produces an empty result.
    """
    with scratch_tables(docs.sparkSession, "quality") as save:
        trusted_ids = (
            trusted.filter(col("doc_id").isNotNull())
            .select("doc_id", lit(True).alias("is_trusted"))
            .distinct()
        )
        features = save(
            null_safe_join(extract_document_features(docs), trusted_ids, ["doc_id"])
        )
        model = fit_quality_model(features.filter("is_trusted"), features, sample_size)
        return materialize(features.select("doc_id", model.score().alias("score")))


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, sample_size: int = 50_000
) -> QualityModel:
    """Fit a model on two outputs of `extract_document_features`. If either is empty, every score is 0.5.

    The weights are fitted on all unlabelled rows and at most `sample_size` trusted rows, sampled by
    hash for reproducibility. The class prior is estimated on all rows of both.
    """
    positives, num_unlabelled, num_ratios = (
        _sample_features(trusted, sample_size),
        unlabelled.count(),
        len(FEATURES) - 1,
    )
    if not len(positives) or not num_unlabelled:
        return QualityModel(
            np.zeros(num_ratios), np.ones(num_ratios), np.zeros(2 * num_ratios + 1), 0.5
        )
    p10, median, p90 = np.quantile(positives[:, :-1], [0.1, 0.5, 0.9], axis=0)
    model = QualityModel(
        median,
        np.maximum((p90 - p10) / 2, _MIN_SPREAD),
        np.zeros(2 * num_ratios + 1),
        0.5,
    )
    positives = model.inputs(positives)

    with _mean_aggregator(
        model, unlabelled, num_unlabelled, sample_size
    ) as unlabelled_mean:

        def compute_ranking_gradient(weights: np.ndarray) -> np.ndarray:
            """Return the gradient of the logistic loss for classifying trusted versus unlabelled documents."""
            positive_term = _sigmoid(-positives @ weights) @ positives / len(positives)
            return unlabelled_mean(_logistic_gradient, weights) - positive_term

        ranking_model = replace(
            model,
            weights=_run_gradient_descent(compute_ranking_gradient, model.weights),
        )
        prior = _estimate_class_prior(ranking_model, trusted, unlabelled)

        def compute_risk_gradient(weights: np.ndarray) -> np.ndarray:
            """Return the gradient of the non-negative PU risk, prior * (1 - p) + max(0, u - prior * p).

            Here p and u are the mean scores of the trusted and unlabelled documents.
            """
            positive_term = (
                prior * _sigmoid_loss_and_gradient(positives, weights) / len(positives)
            )
            negative_term = (
                unlabelled_mean(_sigmoid_loss_and_gradient, weights) - positive_term
            )
            return -positive_term[1:] + (negative_term[0] > 0) * negative_term[1:]

        return replace(
            model,
            weights=_run_gradient_descent(compute_risk_gradient, ranking_model.weights),
            prior=prior,
        )


@contextmanager
def _mean_aggregator(
    model: QualityModel, described: DataFrame, rows: int, most_held: int
) -> Iterator[Callable[[SumFunction, np.ndarray], np.ndarray]]:
    """Yield a function that takes a `SumFunction` and weights and averages the result over the table's `rows` rows.

    A table of up to `most_held` rows is collected to the driver. Larger inputs are cached on the executors
    as matrices, and each call runs one job. Using an RDD avoids replanning the query when the weights change.
    """
    if rows <= most_held:
        inputs = model.inputs(_to_matrix(described.select(*FEATURES).toArrow()))
        yield lambda sum_fn, weights: sum_fn(inputs, weights) / rows
        return

    def serialize_inputs(batches: Batches) -> Iterator[Columns]:
        return ([[model.inputs(_to_matrix(batch)).tobytes()]] for batch in batches)

    num_partitions = min(
        max(1, rows // _TASK_ROWS),
        described.sparkSession.sparkContext.defaultParallelism,
    )
    serialized = map_batches(
        described.select(*FEATURES).repartition(num_partitions),
        serialize_inputs,
        "inputs binary",
    )
    matrices = serialized.rdd.map(
        lambda row: np.frombuffer(row.inputs).reshape(-1, len(model.weights))
    )
    matrices.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield lambda sum_fn, weights: matrices.map(
            lambda inputs: sum_fn(inputs, weights)
        ).sum() / rows
    finally:
        matrices.unpersist()


def _sample_features(described: DataFrame, size: int) -> np.ndarray:
    random_key = pmod(xxhash64("doc_id", *FEATURES), lit(1 << 53)) / (1 << 53)
    sampled = (
        described.filter(random_key * described.count() < 1.1 * size)
        .orderBy(random_key)
        .limit(size)
        .select(*FEATURES)
    )
    return _to_matrix(sampled.toArrow())


def _to_matrix(features: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in features.columns]).astype(
        float
    )


def _estimate_class_prior(
    ranking_model: QualityModel, trusted: DataFrame, unlabelled: DataFrame
) -> float:
    """Estimate the prior as the ratio of the unlabelled and trusted fractions that score above a threshold.

    The threshold is chosen to minimize the ratio's upper confidence bound.
    """

    def count_above_thresholds(described: DataFrame) -> np.ndarray:
        bins, counts = (
            described.groupBy(floor(ranking_model.score() * _SCORE_BINS))
            .count()
            .toArrow()
            .columns
        )
        return np.cumsum(
            np.bincount(bins.to_numpy(), counts.to_numpy(), _SCORE_BINS + 1)[::-1]
        )

    trusted_counts = count_above_thresholds(trusted)
    unlabelled_counts = count_above_thresholds(unlabelled)
    margin = trusted_counts[-1] ** -0.5 + unlabelled_counts[-1] ** -0.5
    trusted_frac = trusted_counts[trusted_counts > 0] / trusted_counts[-1]
    unlabelled_frac = unlabelled_counts[trusted_counts > 0] / unlabelled_counts[-1]
    best_idx = np.argmin((unlabelled_frac + margin) / trusted_frac)
    return float(
        np.clip(unlabelled_frac[best_idx] / trusted_frac[best_idx], *_PRIOR_RANGE)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logistic_gradient(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the gradient of the summed logistic loss, treating all rows as negatives."""
    return _sigmoid(inputs @ weights) @ inputs


def _sigmoid_loss_and_gradient(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed sigmoid loss followed by its gradient, treating all rows as negatives.

    The loss is bounded, which makes it robust to an inaccurate prior.
    """
    scores = _sigmoid(inputs @ weights)
    return np.append(scores.sum(), scores * (1 - scores) @ inputs)


def _run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run projected gradient descent with momentum and a linearly decaying step size.

    Coefficients are kept non-positive, so deviating from the trusted documents never raises a score.
    """
    velocity = np.zeros_like(weights)
    is_coefficient = np.arange(len(weights)) < len(weights) - 1
    for step_size in np.linspace(_STEP_SIZE, 0, _STEPS):
        velocity = (
            _MOMENTUM * velocity
            + gradient_fn(weights)
            + _WEIGHT_DECAY * weights * is_coefficient
        )
        weights = np.minimum(
            weights - step_size * velocity, np.where(is_coefficient, 0, np.inf)
        )
    return weights
