"""Predict a journey's final fare and whether its price will rise next.

Each model selects features and trains on data from before a cutoff, then predicts on the data after it.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.models.features import (
    select_features,
    build_feature_array,
    linear_score,
    to_weighted_vectors,
    with_fare_history_features,
)
from faretrail.operators.history import (
    journey_window,
    build_fare_history,
    filter_within_horizon,
)
from faretrail.scratch import checkpoint

FINAL_DAYS = 3
FORECAST_DAYS = 14
# The features are already roughly unit scale. Standardising them would amplify any with near-zero variance.
RIDGE_PARAMS = {"regParam": 1e-4, "standardization": False, "weightCol": "weight"}
AUC_BINS = 10_000


def fare_forecast(
    offers: DataFrame, journeys: DataFrame, cutoff: datetime
) -> DataFrame:
    """Forecast the fare in the last days before departure for offers at least two weeks in advance.

    Fits a ridge regression of the log ratio of final to current fare on journeys departing before
    `cutoff` and applies it to the rest. Predicts no change if there is no training data.
    """
    final_price = f"""
        max_by(price, IF(days_in_advance <= {FINAL_DAYS}, scrape_ts, NULL)) OVER (PARTITION BY journey_id)
    """
    output_cols = ["offer_id", "journey_id", "days_in_advance", "price", "final_price"]
    examples = checkpoint(
        with_fare_history_features(
            filter_within_horizon(build_fare_history(offers, journeys))
        )
        .withColumn("final_price", F.expr(final_price))
        .where(f"days_in_advance >= {FORECAST_DAYS} AND final_price IS NOT NULL")
        .select(
            *output_cols,
            build_feature_array(),
            (F.col("departure") < cutoff).alias("is_past"),
        )
    )
    train_df = examples.where("is_past").selectExpr(
        "journey_id", "features", "ln(final_price / price) AS label"
    )
    train_vectors = to_weighted_vectors(
        train_df.withColumn("features", select_features(train_df))
    )
    log_ratio = F.lit(0.0)
    if not train_vectors.isEmpty():
        model = LinearRegression(**RIDGE_PARAMS, solver="normal").fit(train_vectors)
        log_ratio = linear_score(list(model.coefficients), model.intercept)
    predicted_price = (F.col("price") * F.exp(log_ratio)).alias("predicted_price")
    return examples.where("NOT is_past").select(*output_cols, predicted_price)


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the root mean squared log error of the forecasts and of a no-change baseline."""
    return forecasts.selectExpr(
        "count(*) AS examples",
        "sqrt(avg(pow(ln(predicted_price / final_price), 2))) AS model_error",
        "sqrt(avg(pow(ln(price / final_price), 2))) AS no_change_error",
    )


def rise_probabilities(
    offers: DataFrame, journeys: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the probability of a price rise at the next observation, for offers from `cutoff` onward.

    Fits a logistic regression on offers whose next observation was also before `cutoff`.
    """
    output_cols = ["offer_id", "journey_id", "days_in_advance", "rose"]
    examples = checkpoint(
        with_fare_history_features(
            filter_within_horizon(build_fare_history(offers, journeys))
        )
        .withColumn(
            "next", F.lead(F.struct("scrape_ts", "price")).over(journey_window())
        )
        .where("next IS NOT NULL")
        .withColumn("rose", F.expr("next.price > price"))
        .select(
            *output_cols,
            build_feature_array(),
            "scrape_ts",
            F.col("next.scrape_ts").alias("settled_at"),
        )
    )
    train_df = examples.where(F.col("settled_at") < cutoff).selectExpr(
        "*", "double(rose) AS label"
    )
    train_vectors = to_weighted_vectors(
        train_df.withColumn("features", select_features(train_df)), "rose"
    )
    num_examples, num_rises = train_vectors.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    # The classifier needs both classes; otherwise fall back to the Laplace-smoothed base rate.
    probability = F.lit((num_rises + 1) / (num_examples + 2))
    if 0 < num_rises < num_examples:
        model = LogisticRegression(**RIDGE_PARAMS, tol=1e-4).fit(train_vectors)
        probability = 1 / (
            1 + F.exp(-linear_score(list(model.coefficients), model.intercept))
        )
    return examples.where(F.col("scrape_ts") >= cutoff).select(
        *output_cols, probability.alias("rise_probability")
    )


def evaluate_rise_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, counting ties as half. The AUC is null unless both classes are present."""
    bins = predictions.groupBy(
        F.expr(f"round(rise_probability * {AUC_BINS}) AS step")
    ).agg(
        F.expr("double(count_if(rose)) AS rises"),
        F.expr("double(count_if(NOT rose)) AS others"),
    )
    # The unpartitioned window is safe because there is only one row per probability bin.
    ranked = bins.selectExpr(
        "*", "sum(others) OVER (ORDER BY step) - others / 2 AS outranked"
    )
    return ranked.selectExpr(
        "bigint(coalesce(sum(rises + others), 0)) AS examples",
        "try_divide(sum(rises * outranked), sum(rises) * sum(others)) AS area_under_roc",
    )
