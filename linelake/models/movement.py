"""Price movement models: next-quote prediction and clustering of similar series."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    stddev_pop,
    try_divide,
    when,
)

from linelake.analytics.quotes import QUOTE_KEY, group_by_series
from linelake.functions.times import MINUTE, elapsed, instant
from linelake.models.weights import Weights
from linelake.operators.ordered import (
    SlicedWindowFunction,
    following,
    previous,
    sum_before,
)
from linelake.schemas import SERIES_KEYS
from linelake.sources.storage import materialize, staged
from linelake.windows import as_utc

# Ridge penalty, relative to the sum of squared errors. It only matters for small training sets.
_RIDGE_PENALTY = 0.05


def train_next_price(quotes: DataFrame, until: datetime | str, folder: str) -> None:
    """Fit a ridge regression for the next price change on quotes before `until`, and save it to a new folder."""
    history = _with_lag_features(
        quotes.filter(col("event_ts") < instant(as_utc(until))), next=following("p")
    )
    features = _build_features()
    label = (col("next.p") - col("p")).alias("label")
    examples = history.filter(col("next").isNotNull()).select(
        label, array(*features.values()).alias("signals")
    )
    with staged(examples) as staged_examples:
        num_examples, label_stddev = staged_examples.agg(
            count("*"), stddev_pop("label")
        ).first()
        weights = {}
        if label_stddev:
            # Rescale because MLlib uses mean squared error and divides the penalty by the label's standard deviation.
            ridge = LinearRegression(
                solver="normal",
                fitIntercept=False,
                standardization=False,
                regParam=_RIDGE_PENALTY * label_stddev / num_examples,
            )
            model = ridge.fit(
                staged_examples.select(
                    "label", array_to_vector("signals").alias("features")
                )
            )
            weights = dict(zip(features, model.coefficients.toArray().tolist()))
    Weights(weights).save(quotes.sparkSession, folder)


def predict_next_price(
    quotes: DataFrame, since: datetime | str, folder: str
) -> DataFrame:
    """Predict the next probability for each quote from `since` onward with the saved model, without look-ahead."""
    weights = Weights.load(quotes.sparkSession, folder).by_term
    prediction = sum(
        (
            weights.get(name, 0.0) * feature
            for name, feature in _build_features().items()
        ),
        col("p"),
    )
    quotes_to_score = _with_lag_features(quotes).filter(
        col("event_ts") >= instant(as_utc(since))
    )
    return quotes_to_score.select(
        *QUOTE_KEY, "p", _clamp(prediction, 0.0, 1.0).alias("predicted_p")
    )


def compute_series_stats(quotes: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Return the count, mean, range and mean absolute change of `p` for each series with at least `min_quotes` quotes."""
    return (
        group_by_series(quotes)
        .scan(before=previous("p"))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("quotes"),
            avg("p").alias("mean_p"),
            (F.max("p") - F.min("p")).alias("range_p"),
            avg(F.abs(col("p") - col("before.p"))).alias("mean_move"),
        )
        .filter(col("quotes") >= min_quotes)
    )


def cluster_series(
    quotes: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each series' statistics and its `cluster_no`, assigned by k-means on the standardized features."""
    series_stats = materialize(compute_series_stats(quotes))
    features = [ln("quotes"), col("mean_p"), col("range_p"), col("mean_move")]
    moments = series_stats.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if (stddev or 0) > 1e-12
    ]
    if not scaled_features:
        return series_stats.withColumn("cluster_no", lit(0))
    series_features = series_stats.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_no").fit(
        series_features
    )
    return model.transform(series_features).drop("features")


def _with_lag_features(
    quotes: DataFrame, **extra_window_funcs: SlicedWindowFunction
) -> DataFrame:
    return group_by_series(quotes).scan(
        before=previous("p", "event_ts"),
        earlier=sum_before(lit(1)),
        earlier_p=sum_before("p"),
        **extra_window_funcs,
    )


def _build_features() -> dict[str, Column]:
    """Build features for mean reversion, which is stronger after small or fast moves, and drift towards even odds.

    Both effects differ in strength for moneylines, so that market gets its own interaction terms.
    """
    p, zero = col("p"), lit(0.0)
    reversion = coalesce(col("before.p") - p, zero)
    elapsed_minutes = coalesce(elapsed("before.event_ts", "event_ts", MINUTE), zero)
    base_features = {
        "drift": lit(1.0),
        "from_even": p - 0.5,
        "opening_from_even": when(col("before").isNull(), p - 0.5).otherwise(zero),
        "to_mean": coalesce(try_divide("earlier_p", "earlier") - p, zero),
        "back": reversion,
        "small_back": _clamp(reversion, -0.03, 0.03),
        "back_within_a_minute": reversion * exp(-elapsed_minutes),
        "back_within_minutes": reversion * exp(-elapsed_minutes / 5),
    }
    is_moneyline = (col("market") == "moneyline").cast("int")
    return base_features | {
        f"moneyline_{name}": is_moneyline * feature
        for name, feature in base_features.items()
    }


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
