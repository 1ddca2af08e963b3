"""Linear regression model for tip amounts.

Fitting only sums one small matrix per task, so trips are neither shuffled nor materialized.
The train/test split has to count duplicate trips, so that model trains on count-weighted rows.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.ml import regression
from millrace.ml.splits import counted_split
from millrace.operators.layout import COPIES_COLUMN, expand_duplicates
from millrace.schemas import from_rows
from millrace.sources.tables import materialize

log = logging.getLogger(__name__)

# Payment type is treated as a numeric feature, not a categorical one.
FEATURE_COLUMNS = ("trip_distance", "fare_amount", "passenger_count", "payment_type")
LABEL_COLUMN = "tip_amount"
PREDICTION_COLUMN = "predicted_tip"

# Keep only trips with values plausible enough to train on.
_VALID_TRIP_FILTER = """
    fare_amount > 0 AND fare_amount < 200 AND trip_distance > 0 AND trip_distance < 100
    AND tip_amount >= 0 AND tip_amount < 100 AND passenger_count >= 1 AND payment_type IS NOT NULL
"""
_FIT_SUMMARY_SCHEMA = """
    n_trips bigint, intercept double, coef_distance double, coef_fare double,
    coef_passengers double, coef_payment double, rmse double, r2 double
"""


def select_valid_trips(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter to valid trips and select the features, label and any extra columns."""
    return trips.filter(_VALID_TRIP_FILTER).select(
        *FEATURE_COLUMNS, LABEL_COLUMN, *extra_columns
    )


def build_feature_table(trips: DataFrame) -> DataFrame:
    """Return the ``features`` array and label for each valid trip."""
    assembled = regression.assembler(FEATURE_COLUMNS).transform(
        select_valid_trips(trips)
    )
    return assembled.select(vector_to_array("features").alias("features"), LABEL_COLUMN)


def fit(valid_trips: DataFrame, weight_column: str | None = None) -> PipelineModel:
    """Fit a model on valid trips. The model takes raw trip columns and adds ``predicted_tip``.

    ``weight_column`` names a column holding the number of trips each row represents.
    """
    model = regression.fit_linear(
        valid_trips, FEATURE_COLUMNS, LABEL_COLUMN, PREDICTION_COLUMN, weight_column
    )
    log.info("tip model: %s", regression.coefficients(model))
    return model


def fit_and_predict(training_trips: DataFrame, scoring_trips: DataFrame) -> DataFrame:
    """Fit on the valid training trips and predict tips for the valid scoring trips."""
    return regression.predict(
        fit(select_valid_trips(training_trips)), select_valid_trips(scoring_trips)
    )


def fit_and_summarize(trips: DataFrame) -> DataFrame:
    """Fit on all valid trips and return one row of coefficients and training metrics."""
    valid_trips = select_valid_trips(trips)
    model = fit(valid_trips)
    metrics = _compute_metrics(model, valid_trips)
    summary = (
        metrics.n_rows,
        *regression.coefficients(model).values(),
        metrics.rmse,
        metrics.r2,
    )
    return from_rows(trips.sparkSession, [summary], _FIT_SUMMARY_SCHEMA)


def fit_and_evaluate(
    trips: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42
) -> tuple[PipelineModel, DataFrame]:
    """Fit on a training set and evaluate on the held-out test set.

    Returns the model and every valid trip with its ``subset``, its ``predicted_tip`` rounded to the
    cent, and the test set's ``test_rmse`` and ``test_r2``.
    """
    split = materialize(
        counted_split(select_valid_trips(trips), weights, seed), "tip-split"
    )
    is_test = col("subset") == "test"
    model = fit(split.filter(~is_test), COPIES_COLUMN)
    metrics = _compute_metrics(model, split.filter(is_test), COPIES_COLUMN)

    n_valid = split.agg(F.sum(COPIES_COLUMN)).first()[0] or 0
    log.info(
        "%d usable trips: %d train, %d test",
        n_valid,
        n_valid - metrics.n_rows,
        metrics.n_rows,
    )
    log.info("on the test set: RMSE %s, R2 %s", metrics.rmse, metrics.r2)
    predictions = regression.predict(model, split).withColumn(
        PREDICTION_COLUMN, F.round(PREDICTION_COLUMN, 2)
    )
    metric_values = {"test_rmse": metrics.rmse, "test_r2": metrics.r2}
    return model, expand_duplicates(predictions).withColumns(
        {name: lit(value).cast("double") for name, value in metric_values.items()}
    )


def _compute_metrics(
    model: PipelineModel, valid_trips: DataFrame, weight_column: str | None = None
) -> regression.Metrics:
    predictions = regression.predict(model, valid_trips)
    return regression.regression_metrics(
        predictions, LABEL_COLUMN, PREDICTION_COLUMN, weight_column
    )
