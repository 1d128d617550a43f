"""Predict the probability of a bad score at a restaurant's next inspection from its history."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, datediff, lag, log1p, month

from platewatch.functions.dates import date_literal, day_of
from platewatch.functions.rows import alias_columns
from platewatch.models import DEFAULT_CUTOFF
from platewatch.models.binary import predict_probability
from platewatch.operators.joins import salted_lookup_join
from platewatch.plans.scores import filter_scored_visits
from platewatch.schema import VISIT_KEY, VISIT_ORDER
from platewatch.storage.workspace import materialize

BAD_SCORE_THRESHOLD = 28

# Pseudo-count and prior mean that smooth the average score, so a single visit has limited influence.
_PRIOR_VISITS, _PRIOR_SCORE = 2, 15

_DAMPING_SCALE = 50


def predict_next_visit_risk(
    visits: DataFrame, restaurants: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted `risk` and actual `is_bad` for each scored visit from `cutoff` on with prior history.

    The model is trained on visits before `cutoff`. Features come from the visit's date and type and the
    restaurant's borough, cuisine and scores on earlier days, so the visit's own results do not leak in.
    """
    derived_cols = {
        "day": day_of("inspection_date"),
        "is_bad": col("score") >= BAD_SCORE_THRESHOLD,
    }
    visits = materialize(
        filter_scored_visits(visits).select(
            *VISIT_KEY, "score", *alias_columns(derived_cols)
        )
    )
    history_features = _build_history_features()
    daily_features = (
        _aggregate_daily_visits(visits)
        .select("camis", "day", *alias_columns(history_features))
        .dropna(subset="last_score")
        .join(restaurants.select("camis", "boro", "cuisine_description"), "camis")
    )
    examples = materialize(
        salted_lookup_join(
            visits, daily_features, ["camis", "day"], spread_by=VISIT_ORDER
        )
        .dropna(subset="last_score")
        .withColumn("month", month("day").cast("string"))
    )
    feature_cols = [
        *history_features,
        "inspection_type",
        "month",
        "boro",
        "cuisine_description",
    ]
    examples = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=2**12
    ).transform(examples)
    is_training = col("day") < date_literal(cutoff)
    training = examples.filter(is_training).selectExpr(
        "features", "int(is_bad) AS label", "1 AS weight"
    )
    predictions = predict_probability(
        training,
        examples.filter(~is_training),
        "risk",
        regParam=0.01,
        maxIter=20,
        tol=1e-4,
    )
    return predictions.select(*VISIT_KEY, "is_bad", "risk")


def _aggregate_daily_visits(visits: DataFrame) -> DataFrame:
    """Aggregate to one row per restaurant and day, keeping the history small even for a heavily shared permit.

    Scores are damped with a monotonic asinh transform: near-linear for typical values, logarithmic for outliers.
    """
    damped_score = _DAMPING_SCALE * asinh(col("score") / _DAMPING_SCALE)
    return visits.groupBy("camis", "day").agg(
        avg(damped_score).alias("score"), avg(col("is_bad").cast("int")).alias("bad")
    )


def _build_history_features() -> dict[str, Column]:
    """Build point-in-time features from each restaurant's visits on earlier days."""
    restaurant_window = Window.partitionBy("camis").orderBy("day")
    history_window = restaurant_window.rowsBetween(Window.unboundedPreceding, -1)
    days_seen = count("*").over(history_window)
    return {
        "usual_score": (
            F.sum("score").over(history_window) + _PRIOR_VISITS * _PRIOR_SCORE
        )
        / (days_seen + _PRIOR_VISITS),
        "bad_share": F.sum("bad").over(history_window) / (days_seen + _PRIOR_VISITS),
        "recent_score": avg("score").over(restaurant_window.rowsBetween(-3, -1)),
        "last_score": lag("score").over(restaurant_window),
        "log_days_seen": log1p(days_seen),
        "log_days_since": log1p(datediff("day", lag("day").over(restaurant_window))),
    }
