"""Predict tipping on card trips. Other trips are excluded because cash tips are not recorded.

All features are categorical. Training records are pre-aggregated into counts per feature
combination, so the logistic regression iterates over a small table and the history is scanned once.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, hour, least, lit, log2

from curbside.models.holdout import split_by_file_month
from curbside.operators.joins import broadcast_if_small
from curbside.periods import Month
from curbside.schemas import Service
from curbside.workspace import materialize, new_dir_path

CARD = 1
CATEGORIES = [
    "pulocationid",
    "borough",
    "service_zone",
    "vendorid",
    "ratecodeid",
    "time_of_day",
    "distance_band",
]
HASHED_FEATURES = 1 << 14
# L2 regularisation strength. Shrinking coefficients towards zero matters for rare zones.
PRIOR_PRECISION = 4.0


def predict_tipping(
    records: DataFrame, zones: DataFrame, service: Service, cutoff_month: Month
) -> DataFrame:
    """Train on files before ``cutoff_month`` and return a ``tip_probability`` for later card trips."""
    training, holdout = split_by_file_month(
        _card_trips(records, zones, service), service, cutoff_month
    )
    counts = materialize(
        training.groupBy(*CATEGORIES, col("tipped").cast("double")).count()
    )
    n_trips = counts.agg(F.sum("count")).first()[0]
    if not n_trips:
        return holdout.select("record_id", "tipped", lit(0.5).alias("tip_probability"))

    hasher = FeatureHasher(
        inputCols=CATEGORIES,
        categoricalCols=CATEGORIES,
        numFeatures=HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        labelCol="tipped",
        weightCol="count",
        regParam=PRIOR_PRECISION / n_trips,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    # Save and reload: a freshly fitted model references its session, which is not always serializable.
    model_dir = new_dir_path(records.sparkSession, "tipping-model")
    regression.fit(hasher.transform(counts)).save(model_dir)
    model = LogisticRegressionModel.load(model_dir)

    probability = vector_to_array("probability")[1].alias("tip_probability")
    return model.transform(hasher.transform(holdout)).select(
        "record_id", "tipped", probability
    )


def _card_trips(records: DataFrame, zones: DataFrame, service: Service) -> DataFrame:
    pickup = col(service.pickup)
    tip = col("tip_amount")
    miles = least(greatest("trip_distance", lit(0.0)), lit(15.0))
    return (
        records.filter((col("payment_type") == CARD) & pickup.isNotNull() & (tip >= 0))
        .join(
            broadcast_if_small(zones), col("pulocationid") == col("locationid"), "left"
        )
        .withColumns(
            {
                "tipped": tip > 0,
                "time_of_day": floor(hour(pickup) / 2),
                "distance_band": floor(log2(miles + 1) * 2),
            }
        )
    )
