"""Models that predict an incomplete month's final charges and its probability of a swing.

Both use a client-product pair's earlier months, plus the month being predicted up to the run date's
day of the month.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.measures import SWING_THRESHOLD, is_swing, relative_change
from swingwatch.plans.models.month_features import build_month_features
from swingwatch.plans.warehouse import CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.run_dates import DEFAULT_RUN_DATE, month_end, month_number
from swingwatch.sources.shared import materialize, resolve_output_folder
from swingwatch.sources.tables import Source
from swingwatch.sources.versions import new_version

HELD_OUT_MONTHS = 3

# Features that estimate the remaining charges, mapped to their prior coefficients.
ESTIMATES = {
    "at_month_charges": 0.0,
    "at_month_pace": 0.5,
    "at_usual_pace": 0.5,
    "price": 0.0,
}
IRLS_ITERATIONS = 2


def month_end_forecast(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    held_out_months: int = HELD_OUT_MONTHS,
) -> DataFrame:
    """Return forecasts for the latest complete months, with the run rate and actual charges.

    The model is trained on the preceding months and saved to the output folder.
    """
    train_df, test_df = _train_test_split(spark, source, run_date, held_out_months)
    with new_version(
        spark, resolve_output_folder(spark, output, "month_end_forecast")
    ) as model_path:
        fit_forecast_model(train_df).save(model_path)
    forecast_df = with_forecast(test_df, LinearRegressionModel.load(model_path))
    return forecast_df.select(
        *CLIENT_PRODUCT_KEYS, "month_id", "actual", "run_rate", "forecast"
    )


def swing_probability(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    held_out_months: int = HELD_OUT_MONTHS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return the predicted swing probability and actual outcome for the latest complete months.

    The model is trained on the preceding months and saved to the output folder.
    """
    train_df, test_df = _train_test_split(spark, source, run_date, held_out_months)
    with new_version(
        spark, resolve_output_folder(spark, output, "swing_probability")
    ) as model_path:
        fit_swing_classifier(train_df, threshold).save(model_path)
    scored_df = with_swing_probability(
        test_df, LogisticRegressionModel.load(model_path), threshold
    )
    return scored_df.select(
        *CLIENT_PRODUCT_KEYS,
        "month_id",
        _is_actual_swing(threshold).alias("swung"),
        "probability",
    )


def running_month_outlook(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return each pair's current-month forecast and swing probability, for ranking today's alerts.

    Both models are trained on all complete months. ``probability`` is null unless the previous
    calendar month had positive charges.
    """
    months_df = _load_cutoff_months(spark, source, run_date, last_day=run_date)
    is_current_month = F.col("month_id") == month_number(run_date)
    train_df = months_df.where(~is_current_month)
    forecast_df = with_forecast(
        months_df.where(is_current_month), fit_forecast_model(train_df)
    )
    scored_df = with_swing_probability(
        forecast_df, fit_swing_classifier(train_df, threshold), threshold
    )
    return scored_df.unionByName(
        forecast_df.where(~_has_positive_previous_charges()), allowMissingColumns=True
    ).selectExpr(
        *CLIENT_PRODUCT_KEYS,
        "previous AS charges_prev",
        "run_rate",
        "forecast",
        "probability",
    )


def fit_forecast_model(months_df: DataFrame) -> LinearRegressionModel:
    """Fit a linear combination of the estimates of a month's remaining charges.

    Iteratively reweighted least squares (IRLS) weights each sample by its inverse error. This
    approximates minimizing absolute error, making the fit robust to a few very large claims.
    """
    features = array_to_vector(F.array(*ESTIMATES)).alias("features")
    train_df = months_df.select(
        features, (F.col("actual") - F.col("early")).alias("label"), "noise"
    )
    # One weak pseudo-observation per feature shrinks its coefficient toward the prior and ensures
    # that any input can be fitted.
    one_hot = F.array(*(F.col("id") == index for index in range(len(ESTIMATES))))
    priors_df = months_df.sparkSession.range(len(ESTIMATES), numPartitions=1).select(
        array_to_vector(one_hot.cast("array<double>")),
        F.get(F.lit(list(ESTIMATES.values())), F.col("id").cast("int")),
        F.lit(1.0),
    )
    estimator = LinearRegression(
        fitIntercept=False, weightCol="weight", solver="normal"
    )

    def fit_weighted(df: DataFrame, error: Column) -> LinearRegressionModel:
        weight = (1 / F.greatest(F.abs(error), F.lit(1.0))).alias("weight")
        return estimator.fit(df.select("features", "label", weight).union(priors_df))

    model = fit_weighted(train_df, F.col("noise"))
    for _ in range(IRLS_ITERATIONS):
        model = fit_weighted(
            model.transform(train_df), F.col("prediction") - F.col("label")
        )
    return model


def with_forecast(months_df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add a ``forecast`` column with each month's predicted final charges."""
    predictions_df = model.transform(
        months_df.withColumn("features", array_to_vector(F.array(*ESTIMATES)))
    )
    forecast = F.round(F.col("early") + F.col("prediction"), 2)
    return predictions_df.select(*months_df.columns, forecast.alias("forecast"))


def fit_swing_classifier(
    months_df: DataFrame, threshold: float
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts whether a month ends in a month-over-month swing."""
    features = _swing_features(threshold)
    train_df = months_df.where(_has_positive_previous_charges()).select(
        array_to_vector(F.array(*features)).alias("features"),
        _is_actual_swing(threshold).cast("double").alias("label"),
    )
    # One all-zero pseudo-observation per class ensures that any input can be fitted.
    zero_vector = array_to_vector(F.lit([0.0] * len(features)))
    priors_df = months_df.sparkSession.range(2, numPartitions=1).select(
        zero_vector, "id"
    )
    return LogisticRegression(regParam=0.001).fit(train_df.union(priors_df))


def with_swing_probability(
    months_df: DataFrame, model: LogisticRegressionModel, threshold: float
) -> DataFrame:
    """Add a swing ``probability`` column, keeping only months with positive prior-month charges."""
    features = array_to_vector(F.array(*_swing_features(threshold)))
    predictions_df = model.transform(
        months_df.where(_has_positive_previous_charges()).withColumn(
            "features", features
        )
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return predictions_df.select(*months_df.columns, probability.alias("probability"))


def _has_positive_previous_charges() -> Column:
    return F.coalesce(F.col("previous") > 0, F.lit(False))


def _is_actual_swing(threshold: float) -> Column:
    return is_swing(relative_change("actual", "previous"), threshold)


def _swing_features(threshold: float) -> list[Column]:
    """Build classifier features, mainly the projected margin over the threshold in noise units."""
    previous_charges = F.col("previous").cast("double")
    change = (F.col("early") + F.col("at_usual_pace")) / previous_charges - 1
    margin = (
        (F.abs(change) - threshold) * previous_charges / F.greatest("noise", F.lit(1.0))
    )
    damped_margin = F.signum(margin) * F.asinh(F.abs(margin))
    return [
        damped_margin,
        damped_margin * F.signum(change),
        F.tanh(F.abs(change)),
        F.tanh(change),
        (F.col("early") >= previous_charges * (1 + threshold)).cast("double"),
    ]


def _load_cutoff_months(
    spark: SparkSession, source: Source, run_date: date, last_day: date
) -> DataFrame:
    warehouse = Warehouse.open(spark, source).received(F.col("day") <= last_day)
    return materialize(build_month_features(warehouse.eligible_claims(), run_date.day))


def _train_test_split(
    spark: SparkSession, source: Source, run_date: date, held_out_months: int
) -> tuple[DataFrame, DataFrame]:
    months_df = _load_cutoff_months(
        spark, source, run_date, last_day=month_end(run_date, -1)
    )
    is_training = F.col("month_id") < month_number(
        month_end(run_date, -held_out_months)
    )
    return months_df.where(is_training), months_df.where(~is_training)
