"""Predict hotel booking cancellations with logistic regression trained on historical bookings."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions.sql import literal
from martwright.session import materialize

# Model input features. Numeric features are log-transformed to reduce the influence of outliers.
FEATURES = {
    "city": "hotel_city",
    "room": "room_type",
    "month": "monthname(check_in_date)",
    "weekday": "dayname(check_in_date)",
    "nights": "log1p(datediff(check_out_date, check_in_date))",
    "guests": "log1p(greatest(num_guests, 0))",
    "amount": "log1p(greatest(total_amount, 0))",
}

# Feature hashing keeps the model size fixed and handles unseen categories.
NUM_HASHED_FEATURES = 2**14
REGULARIZATION = 0.05
MAX_ITERATIONS = 15


def predict_cancellations(bookings_df: DataFrame, forecast_from: date) -> DataFrame:
    """Train on check-ins before ``forecast_from`` and predict ``cancel_probability`` for the rest.

    Bookings with a null status are excluded. If the training set is empty, all predictions are 0.5.
    """
    output_columns = ["booking_id", "check_in_date", "is_cancelled"]
    features_df = bookings_df.filter("booking_status IS NOT NULL").selectExpr(
        "booking_id",
        "check_in_date",
        "booking_status = 'Cancelled' AS is_cancelled",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=[*FEATURES], outputCol="features"
    )
    features_df = hasher.transform(materialize(features_df, "cancellation-examples"))
    train_condition = f"check_in_date < {literal(forecast_from)}"
    train_df = features_df.filter(train_condition)
    scoring_df = features_df.filter(f"NOT {train_condition}")
    if train_df.isEmpty():
        return scoring_df.selectExpr(*output_columns, "0.5D AS cancel_probability")

    estimator = LogisticRegression(
        family="binomial", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
    )
    model = estimator.fit(
        train_df.selectExpr("features", "double(is_cancelled) AS label")
    )
    cancel_probability = vector_to_array(col("probability"))[1]
    return model.transform(scoring_df).select(
        *output_columns, cancel_probability.alias("cancel_probability")
    )
