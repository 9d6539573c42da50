"""Forecast the probability that a series' next sample exceeds its action level, to prioritize sampling locations.

The model is a logistic regression on a few integer features of the series' prior days. Since these have at
most a few thousand combinations, a single aggregation reduces any amount of history to exact counts, and
training is deterministic.
"""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelabels.keys import SERIES_KEYS
from sitelabels.operators.logistic import fit_logistic
from sitelabels.plans.core import stages
from sitelabels.sources.stored import overwrite_table
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import new_temp_path, materialize
from sitelabels.spec import WATER, ReportSpec

FEATURES = (
    "intercept",
    "last_exceeded",
    "last_margin",
    "recent_margin",
    "exceeding_fifths",
)

# The margin is 2 * log2(result / action level), clipped to +/- this value. A non-detect gets the minimum.
MAX_MARGIN = 8
RECENT_DAYS = 4


def build_forecast_examples(daily_results: DataFrame) -> DataFrame:
    """Build one example per screened day with an action level and a prior day; `FEATURES` use prior days only."""
    window = stages.series_window().orderBy("sample_day")
    log_margin = "IF(detected, 2 * (log2(result_value) - log2(action_level)), NULL)"
    margin = F.expr(f"coalesce({log_margin}, IF(exceeds, {MAX_MARGIN}, -{MAX_MARGIN}))")
    margins = daily_results.filter("action_level IS NOT NULL").withColumn(
        "margin", F.least(F.greatest(margin, F.lit(-MAX_MARGIN)), F.lit(MAX_MARGIN))
    )
    exceeded = F.col("exceeds").cast("int")
    features = {
        "intercept": F.lit(1),
        "last_exceeded": F.lag(exceeded).over(window),
        "last_margin": F.lag("margin").over(window),
        "recent_margin": F.avg("margin").over(window.rowsBetween(-RECENT_DAYS, -1)),
        "exceeding_fifths": 5
        * F.avg(exceeded).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    }
    int_features = [F.rint(features[name]).cast("int").alias(name) for name in FEATURES]
    return margins.select(*SERIES_KEYS, "sample_day", "exceeds", *int_features).filter(
        "last_exceeded IS NOT NULL"
    )


def train_forecast(examples: DataFrame) -> DataFrame:
    """Fit the model and return it as a DataFrame with one `coefficient` per `feature`."""
    coefficients = fit_logistic(examples, FEATURES, "exceeds")
    return examples.sparkSession.createDataFrame(
        pa.table({"feature": FEATURES, "coefficient": coefficients})
    )


def score_forecast(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the exceedance `probability` predicted by a model from `train_forecast`."""
    coefficients = dict(model.select("feature", "coefficient").collect())
    log_odds = sum(F.col(name) * coefficients[name] for name in FEATURES)
    return examples.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def exceedance_forecast(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    output_dir: str | None = None,
    train_before: date = date(2022, 1, 1),
) -> DataFrame:
    """Train and save a model on the days before `train_before`, then score the remaining days with the saved model."""
    examples = materialize(
        build_forecast_examples(
            stages.get_screened_series(open_tables(spark, source), spec)
        )
    )
    is_training = F.col("sample_day") < train_before
    path = f"{output_dir or new_temp_path(spark, 'forecast')}/forecast_model"
    model = overwrite_table(
        train_forecast(examples.filter(is_training)).hint("rebalance"), path
    )
    return score_forecast(examples.filter(~is_training), model).selectExpr(
        *SERIES_KEYS,
        "sample_day",
        "last_exceeded = 1 AS previous_exceeds",
        "exceeds",
        "probability",
    )
