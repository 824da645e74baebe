"""Weather normalisation of pollutant values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from kerbside.functions.numbers import finite_or_null
from kerbside.model import CARS, POLLUTANTS, WEATHER
from kerbside.operators.columns import drop_incomplete
from kerbside.operators.regression import fit_per_group
from kerbside.operators.skew import SkewAwareLookup
from kerbside.plans.archive.published import KEY
from kerbside.plans.models.patterns import (
    SiteBaselines,
    baseline_deviation,
    log_baseline_deviation,
)
from kerbside.workspace import materialize


def normalise_for_weather(hourly_df: DataFrame, min_hours: int = 72) -> DataFrame:
    """Normalise hourly pollutant values to the site's average weather for that hour of day.

    Per site and pollutant, the log deviation from the baseline is regressed on the deviations of
    temperature, humidity and pressure. Traffic is included as a control variable so its effect is
    not attributed to weather. That effect stays in the result, because it is needed to evaluate
    traffic interventions.

    Returns `observed`, the multiplicative `weather_factor`, and their ratio, `normalised`. The
    factor is 1 if weather is missing or there are fewer than `min_hours` observations. It is not
    clamped, so a faulty weather reading produces an extreme factor, or null on double overflow.
    """
    enriched_df = SiteBaselines(hourly_df, [*POLLUTANTS, *WEATHER, CARS]).attach(
        hourly_df
    )
    predictors = {name: baseline_deviation(name) for name in WEATHER} | {
        "cars": log_baseline_deviation(CARS)
    }
    pollutant_structs = [
        struct(
            lit(name).alias("measure"),
            col(name).alias("observed"),
            log_baseline_deviation(name).alias("excess"),
        )
        for name in POLLUTANTS
    ]
    long_df = enriched_df.select(
        *KEY,
        *[
            zeroifnull(value).alias(f"departure_{name}")
            for name, value in predictors.items()
        ],
        *[
            zeroifnull(col(n) - col(f"hourly_{n}")).alias(f"anomaly_{n}")
            for n in WEATHER
        ],
        inline(array(*pollutant_structs)),
    )
    long_df = drop_incomplete(long_df, "observed")

    group_keys = ["site_id", "measure"]
    features = {f"per_{name}": col(f"departure_{name}") for name in predictors}
    models_df = fit_per_group(long_df, group_keys, col("excess"), features, ridge=1.0)
    models_df = materialize(models_df.where(col("observations") >= min_hours))
    weather_effect = zeroifnull(
        sum(col(f"per_{name}") * col(f"anomaly_{name}") for name in WEATHER)
    )
    return (
        SkewAwareLookup(models_df, group_keys)
        .join(long_df, "left")
        .select(
            *KEY,
            "measure",
            "observed",
            finite_or_null(exp(weather_effect)).alias("weather_factor"),
        )
        .withColumn(
            "normalised", finite_or_null(try_divide("observed", "weather_factor"))
        )
    )
