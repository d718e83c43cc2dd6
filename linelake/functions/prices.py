"""Column functions for American odds and market names. -150 stakes 150 to win 100; +150 stakes 100 to win 150."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    greatest,
    lit,
    ln,
    log1p,
    signum,
    substring_index,
    try_divide,
    when,
)

from linelake.functions.casts import is_finite

# Compare probabilities at this precision so that floating-point error doesn't affect the result.
PROBABILITY_DECIMALS = 9


def is_valid_american_odds(odds: Column) -> Column:
    """Return whether the odds are finite with an absolute value of at least 100."""
    return is_finite(odds) & (F.abs(odds) >= 100)


def implied_probability(odds: Column) -> Column:
    """Convert American odds to the implied (break-even) win probability."""
    return when(odds > 0, 100 / (odds + 100)).otherwise(odds / (odds - 100))


def american_odds(probability: Column) -> Column:
    """Convert a win probability to fair American odds, without rounding."""
    favourite_odds = try_divide(-100 * probability, 1 - probability)
    return when(probability >= 0.5, favourite_odds).otherwise(
        try_divide(100 * (1 - probability), probability)
    )


def log_odds(odds: Column) -> Column:
    """Return the logit ln(p / (1 - p)) of the implied probability. It stays finite even when p would round to 1."""
    return -signum(odds) * ln(F.abs(odds) / 100)


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def log_loss_from_logit(logit: Column) -> Column:
    """Compute the log loss -ln(sigmoid(logit)) from the observed outcome's logit, without overflow."""
    return greatest(-logit, lit(0.0)) + log1p(exp(-F.abs(logit)))


def round_probability(probability: Column) -> Column:
    return F.round(probability, PROBABILITY_DECIMALS)


def market_family(market: Column | str = "market") -> Column:
    """Return the market name's prefix before the first underscore, e.g. 'total' for 'total_over_43_5'."""
    return substring_index(market, "_", 1)
