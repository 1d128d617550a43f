"""Forecast the monthly mean score for each borough."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, zeroifnull

from platewatch.analytics.trends import aggregate_by_borough_month
from platewatch.functions.dates import date_literal, to_month_index
from platewatch.models import DEFAULT_CUTOFF
from platewatch.schema import BOROUGHS
from platewatch.storage.workspace import materialize

# Half-life of the sample weights. Exponential decay makes very old dates, such as mistyped years, negligible.
_HALF_LIFE_MONTHS = 24

# Ridge penalties, in units of visits. Borough-specific trends are penalised more, so they need more evidence.
_SHARED_PENALTY, _OWN_TREND_PENALTY = 20, 500


def forecast_borough_scores(
    visits: DataFrame,
    restaurants: DataFrame,
    first_month: date = DEFAULT_CUTOFF,
    months: int = 6,
) -> DataFrame:
    """Return each borough's `forecast_score` and actual score for `months` months from `first_month`.

    The model is fitted on earlier months, with borough intercepts, annual seasonality, a shared trend
    and per-borough trend deviations. Spark aggregates the visits to one row per month for each of the
    five boroughs, and only those rows are collected to the driver to solve for the coefficients.
    """
    start_month = date_literal(first_month.replace(day=1))
    monthly_scores = materialize(
        aggregate_by_borough_month(visits, restaurants)
    ).withColumns(
        {
            "step": to_month_index("year_month") - to_month_index(start_month),
            "avg_score": col("score_total") / col("inspection_count"),
        }
    )
    history = (
        monthly_scores.where(col("step") < 0)
        .select("boro", "step", "inspection_count", "avg_score")
        .toArrow()
    )
    forecast = _extrapolate(history.to_pandas().sort_values(["boro", "step"]), months)
    return (
        visits.sparkSession.createDataFrame(forecast)
        .join(monthly_scores, ["boro", "step"], "left")
        .select(
            "boro",
            add_months(start_month, col("step")).alias("year_month"),
            zeroifnull("inspection_count").alias("inspection_count"),
            "avg_score",
            "forecast_score",
        )
    )


def _extrapolate(history: pd.DataFrame, months: int) -> pa.Table:
    future = pd.MultiIndex.from_product(
        [history["boro"].unique(), range(months)], names=["boro", "step"]
    ).to_frame(False)
    age_months = (history["step"].max() - history["step"]).to_numpy()
    weights = history["inspection_count"].to_numpy() * 0.5 ** (
        age_months / _HALF_LIFE_MONTHS
    )
    mean = np.average(history["avg_score"], weights=weights) if len(history) else 0.0
    design, penalties = _build_design_matrix(history)
    weighted = design.T * weights
    coefficients = np.linalg.solve(
        weighted @ design + np.diag(penalties), weighted @ (history["avg_score"] - mean)
    )
    future["forecast_score"] = mean + _build_design_matrix(future)[0] @ coefficients
    schema = pa.schema(
        [("boro", pa.string()), ("step", pa.int32()), ("forecast_score", pa.float64())]
    )
    return pa.Table.from_pandas(future, schema)


def _build_design_matrix(
    borough_months: pd.DataFrame,
) -> tuple[np.ndarray, list[float]]:
    """Return the design matrix for the given boroughs and months, and the ridge penalty for each column."""
    years = borough_months["step"].to_numpy() / 12
    angle = 2 * np.pi * borough_months["step"].to_numpy() / 12
    borough_indicators = [
        (borough_months["boro"] == borough).to_numpy() for borough in BOROUGHS
    ]
    shared_terms = [
        np.ones_like(years),
        years,
        np.sin(angle),
        np.cos(angle),
        *borough_indicators,
    ]
    borough_trends = [indicator * years for indicator in borough_indicators]
    penalties = [_SHARED_PENALTY] * len(shared_terms) + [_OWN_TREND_PENALTY] * len(
        borough_trends
    )
    return np.column_stack(shared_terms + borough_trends), penalties
