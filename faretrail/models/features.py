"""Point-in-time fare features. Each uses only data available at the time of the offer, to avoid leakage."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.operators.history import journey_window
from faretrail.scratch import checkpoint
from faretrail.settings import HORIZON_DAYS

# An absolute log price ratio above this (about 3x) is treated as a misquote rather than a real fare change.
PRICE_OUTLIER_RATIO = 1.2
# Features are quantized to this many steps per unit, so that similar examples share a feature vector.
FEATURE_QUANTIZATION_STEPS = 25
# Training journeys are hashed into this many folds, one of which is held out for feature selection.
VALIDATION_FOLDS = 4

FEATURES = {
    "lead": f"days_in_advance / {HORIZON_DAYS}",
    "last_minute": "exp(-days_in_advance / 7)",
    "misquote": f"IF(step > {PRICE_OUTLIER_RATIO}, step, 0)",
    "saver_fare": "IF(round(price * 100) % 100 = 99, 1, 0)",
    "experience": "ln(1 + moves)",
    "rise_rate": "net_rises / (moves + 3)",
    "rises_to_come": f"net_rises / (moves + 3) * days_in_advance / {HORIZON_DAYS}",
    "never_moved": "IF(changes = 0, ln(1 + moves), 0)",
    "never_gained": "IF(net_rises <= 0, ln(1 + moves), 0)",
    "climb": "climb",
    "recent_rise": "greatest(recent_climb, 0)",
    "recent_drop": "least(recent_climb, 0)",
    "last_drop": "least(move, 0)",
    "previous_drop": "least(previous_move, 0)",
}


def with_fare_history_features(fares: DataFrame) -> DataFrame:
    """Add running statistics of each journey's fare changes, up to and including the current offer."""
    window = journey_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        fares.withColumn("step", F.log(F.col("price") / F.lag("price").over(window)))
        .withColumn("move", F.expr(f"IF(abs(step) <= {PRICE_OUTLIER_RATIO}, step, 0)"))
        .withColumns(
            {
                "moves": F.count("step").over(cumulative_window),
                "changes": F.expr("count_if(move <> 0)").over(cumulative_window),
                "net_rises": F.expr("sum(sign(move))").over(cumulative_window),
                "climb": F.sum("move").over(cumulative_window),
                "recent_climb": F.sum("move").over(window.rowsBetween(-2, 0)),
                "previous_move": F.lag("move", default=0.0).over(window),
            }
        )
    )


def build_feature_array() -> Column:
    """Build the quantized `features` array. Requires the columns added by `with_fare_history_features`."""
    quantized = (
        f"rint(({feature}) * {FEATURE_QUANTIZATION_STEPS}) / {FEATURE_QUANTIZATION_STEPS}"
        for feature in FEATURES.values()
    )
    return F.expr(f"array({', '.join(quantized)}) AS features")


def select_features(train_df: DataFrame) -> Column:
    """Return the `features` array, zeroing the features that do not help predict `label` in `train_df`.

    A single aggregation computes the moment matrices of a training and a validation split. Backward
    elimination then drops one feature at a time while that lowers a linear fit's squared validation error.
    """
    terms = ["1D", *(f"features[{i}]" for i in range(len(FEATURES))), "label"]
    row_indices, col_indices = np.triu_indices(len(terms))
    moment_exprs = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(row_indices, col_indices)
    )
    is_validation = F.expr(f"int(pmod(xxhash64(journey_id), {VALIDATION_FOLDS}) = 0)")
    train_moments, val_moments = moments = np.zeros((2, len(terms), len(terms)))
    for split_index, totals in (
        train_df.groupBy(is_validation).agg(F.expr(f"array({moment_exprs})")).collect()
    ):
        moments[split_index, row_indices, col_indices] = moments[
            split_index, col_indices, row_indices
        ] = totals

    def validation_loss(features: set[int]) -> float:
        indices = [0, *(feature + 1 for feature in sorted(features))]
        weights = np.linalg.solve(
            train_moments[np.ix_(indices, indices)] + 1e-3 * np.eye(len(indices)),
            train_moments[indices, -1],
        )
        return (
            weights @ val_moments[np.ix_(indices, indices)] @ weights
            - 2 * weights @ val_moments[indices, -1]
        )

    selected = set(range(len(FEATURES)))
    while (
        len(selected) > 1
        and validation_loss(
            best_subset := min((selected - {i} for i in selected), key=validation_loss)
        )
        < validation_loss(selected) - 1e-9
    ):
        selected = best_subset
    return F.array(
        *(
            F.col("features")[i] if i in selected else F.lit(0.0)
            for i in range(len(FEATURES))
        )
    )


def to_weighted_vectors(examples: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Group examples by feature vector and `extra_group_cols`, with the mean `label` and the count as `weight`.

    Fitting makes many passes over the data, and there are far fewer distinct vectors than examples.
    """
    aggregated = examples.groupBy("features", *extra_group_cols).agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    return checkpoint(
        aggregated.select(
            array_to_vector(F.col("features")).alias("features"), "label", "weight"
        )
    )


def linear_score(coefficients: list[float], intercept: float) -> Column:
    """Return a fitted linear model's score as a SQL expression over `features`."""
    terms = (f"features[{i}] * {weight:.17e}" for i, weight in enumerate(coefficients))
    return F.expr(" + ".join([f"{intercept:.17e}", *terms]))
