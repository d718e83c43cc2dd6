"""Logistic regression, solved exactly by Newton's method.

Each iteration computes the gradient and Hessian in one Spark aggregation over all examples. MLlib's
solver stops when the objective plateaus, before weakly identified weights, such as the overall rating
level, have converged. Steps that increase the loss are halved, so fits converge from any starting point.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    map_entries,
    transform,
    when,
)

from linelake.functions.prices import sigmoid, log_loss_from_logit
from linelake.models.weights import Weights
from linelake.operators.joins import null_safe_join
from linelake.sources.storage import materialize, scratch_tables, staged

# Maximum non-zero Hessian entries to collect to the driver. Above this, Hessian-vector products run in Spark.
_COLLECTED_CELLS = 1_000_000

_MAX_ITERATIONS = 100
# Convergence is quadratic: the error after a Newton step is about the square of the step.
_STEP_TOLERANCE = 1e-6

_HessianVectorProduct = Callable[[np.ndarray], np.ndarray]


def fit_logistic(examples: DataFrame, penalty: float = 1.0) -> Weights:
    """Fit weights that maximize the log-likelihood minus `penalty` times half their squared L2 norm.

    Each example has `terms`, a sparse map of term names to values, and `wins` out of `trials`.
    No dense matrix over all terms is built, so a model may have any number of them.
    """
    with staged(
        examples.select(map_entries("terms").alias("terms"), "trials", "wins")
    ) as staged_examples:
        term_names = sorted(
            name
            for (name,) in staged_examples.select(explode("terms.key"))
            .distinct()
            .collect()
        )
        if not term_names:
            return Weights({})
        indexed_terms = transform(
            "terms",
            lambda term: term.withField(
                "key", (array_position(lit(term_names), term["key"]) - 1).cast("int")
            ),
        )
        with staged(
            staged_examples.withColumn("terms", indexed_terms)
        ) as indexed_examples:
            weights = _fit_newton(indexed_examples, len(term_names), penalty)
    return Weights(dict(zip(term_names, weights.tolist())))


def fit_logistic_per_key(
    examples: DataFrame, key: str, penalty: float = 1.0
) -> DataFrame:
    """Like `fit_logistic`, but fit one model `shift + slope * x` per `key`, in parallel and without collecting them."""
    x, zero = col("x"), lit(0.0)
    intercept = col("shift") + col("shift_step")
    slope = col("slope") + col("slope_step")
    state_cols = ["shift", "slope", "shift_step", "slope_step", "best"]
    loss, residual, variance = _log_loss_and_derivatives(intercept + slope * x)
    objective = F.sum(loss) + penalty * (intercept * intercept + slope * slope) / 2
    neg_grad_intercept = F.sum(residual) - penalty * intercept
    neg_grad_slope = F.sum(residual * x) - penalty * slope
    hess_00 = F.sum(variance) + penalty
    hess_01 = F.sum(variance * x)
    hess_11 = F.sum(variance * x * x) + penalty
    determinant = hess_00 * hess_11 - hess_01 * hess_01
    step = (hess_11 * neg_grad_intercept - hess_01 * neg_grad_slope) / determinant, (
        hess_00 * neg_grad_slope - hess_01 * neg_grad_intercept
    ) / determinant
    backtracked_state = (
        col("shift"),
        col("slope"),
        col("shift_step") / 2,
        col("slope_step") / 2,
        col("best"),
    )
    loss_increased = objective > col("best") * (1 + 1e-9)
    next_state = [
        when(loss_increased, old).otherwise(new)
        for old, new in zip(backtracked_state, (intercept, slope, *step, objective))
    ]

    with scratch_tables(examples.sparkSession, "lines") as save:
        fits = (
            examples.select(key, zero, zero, zero, zero, lit(float("inf")))
            .toDF(key, *state_cols)
            .distinct()
        )
        for _ in range(_MAX_ITERATIONS):
            updated_fits = (
                null_safe_join(examples, fits, [key], "inner")
                .groupBy(key, *state_cols)
                .agg(*next_state)
            )
            fits = save(updated_fits.drop(*state_cols).toDF(key, *state_cols))
            if fits.filter(
                greatest(F.abs("shift_step"), F.abs("slope_step")) >= _STEP_TOLERANCE
            ).isEmpty():
                return materialize(
                    fits.select(key, intercept.alias("shift"), slope.alias("slope"))
                )
    raise ArithmeticError(f"the fits did not settle in {_MAX_ITERATIONS} steps")


def _log_loss_and_derivatives(logit: Column) -> tuple[Column, Column, Column]:
    """Return an example's log loss, and its negated first derivative and second derivative with respect to the logit."""
    trials, wins = col("trials"), col("wins")
    loss = wins * log_loss_from_logit(logit) + (trials - wins) * log_loss_from_logit(
        -logit
    )
    return (
        loss,
        wins - trials * sigmoid(logit),
        trials * sigmoid(logit) * sigmoid(-logit),
    )


def _fit_newton(examples: DataFrame, size: int, penalty: float) -> np.ndarray:
    weights = np.zeros(size)
    step = np.zeros(size)
    best_loss = np.inf
    hessian_entries = _explode_term_pairs(examples).select("row", "column").distinct()
    collect_hessian = (
        size**2 <= _COLLECTED_CELLS or hessian_entries.count() <= _COLLECTED_CELLS
    )
    for _ in range(_MAX_ITERATIONS):
        candidate = weights + step
        loss_exprs = _log_loss_and_derivatives(col("logit"))
        loss_cols = dict(zip(("loss", "residual", "variance"), loss_exprs))
        scored = examples.withColumn("logit", _dot(candidate)).withColumns(loss_cols)
        loss, neg_gradient, hessian_product = (
            _compute_derivatives_on_driver
            if collect_hessian
            else _compute_derivatives_distributed
        )(scored, size)
        loss += penalty * candidate @ candidate / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = _solve_newton_step(
            hessian_product, penalty, neg_gradient - penalty * weights
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights + step
    raise ArithmeticError(f"the fit did not settle in {_MAX_ITERATIONS} steps")


def _compute_derivatives_on_driver(
    scored: DataFrame, size: int
) -> tuple[float, np.ndarray, _HessianVectorProduct]:
    """Return the loss, negative gradient and Hessian-vector product function, collecting the Hessian to the driver."""
    x = col("x")
    pair_sums = (
        _explode_term_pairs(scored)
        .groupBy("row", "column")
        .agg(
            F.sum(col("loss") / F.size("terms")),
            F.sum(col("residual") * x),
            F.sum(col("variance") * x * col("y")),
        )
    )
    row, column, loss, neg_gradient, hessian_values = (
        values.to_numpy() for values in pair_sums.toArrow().columns
    )
    is_diagonal = row == column

    def hessian_product(vector: np.ndarray) -> np.ndarray:
        return np.bincount(row, hessian_values * vector[column], size)

    return (
        loss[is_diagonal].sum(),
        np.bincount(row, neg_gradient * is_diagonal, size),
        hessian_product,
    )


def _compute_derivatives_distributed(
    scored: DataFrame, size: int
) -> tuple[float, np.ndarray, _HessianVectorProduct]:
    """Like `_compute_derivatives_on_driver`, but each product scans the examples and collects one value per term."""

    def sum_by_term(factor: Column) -> np.ndarray:
        terms = scored.select(factor.alias("factor"), inline("terms"))
        key, total = (
            terms.groupBy("key")
            .agg(F.sum(col("factor") * col("value")))
            .toArrow()
            .columns
        )
        return np.bincount(key.to_numpy(), total.to_numpy(), size)

    loss = scored.agg(F.sum("loss")).first()[0]
    return (
        loss,
        sum_by_term(col("residual")),
        lambda vector: sum_by_term(col("variance") * _dot(vector)),
    )


def _solve_newton_step(
    hessian_product: _HessianVectorProduct, penalty: float, neg_gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with the conjugate gradient method."""
    step = np.zeros_like(neg_gradient)
    residual = neg_gradient
    direction = neg_gradient
    while (residual_norm_sq := residual @ residual) > 1e-20 * (
        neg_gradient @ neg_gradient
    ):
        hessian_direction = hessian_product(direction) + penalty * direction
        step_size = residual_norm_sq / (direction @ hessian_direction)
        step = step + step_size * direction
        residual = residual - step_size * hessian_direction
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step


def _dot(vector: np.ndarray) -> Column:
    values = from_json(lit(json.dumps(vector.tolist())), "array<double>")
    return aggregate(
        "terms", lit(0.0), lambda acc, term: acc + values[term["key"]] * term["value"]
    )


def _explode_term_pairs(examples: DataFrame) -> DataFrame:
    return examples.select("*", inline("terms").alias("row", "x")).select(
        "*", inline("terms").alias("column", "y")
    )
