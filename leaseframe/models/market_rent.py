"""Market rent per square foot, estimated from the initial rents of historical leases.

Log rent is regressed on time and unit size within unit classes. The remainder is decomposed into a global intercept
and additive premiums, fitted in order by unit class, city and property. Premiums are stored as DataFrames, so the
model scales to any number of classes and locations.
"""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.folders import Folder, materialize
from leaseframe.functions.columns import alias_columns
from leaseframe.functions.numbers import zero_if_null, deterministic_sum
from leaseframe.models.features import ESTIMATE_DIGITS, unit_class_key
from leaseframe.operators.charges import RENT_ITEM
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.ranking import first_per_group
from leaseframe.sinks.files import read_rows
from leaseframe.sources.portfolio import Portfolio

_NUMERIC_FEATURES = ("years", "log_area")
_GROUP_COLUMNS = ("class_level", "city", "property_id")
_REGULARIZATION = 0.001

# Shrink each group's premium toward 0 as if the group had this many extra leases with no premium.
_PRIOR_LEASE_COUNT = 2

# Fallback annual rent in dollars per square foot, used when the portfolio has no lease history.
PRIOR_PSF = 20.0


def opening_rents(portfolio: Portfolio, item_id: str = RENT_ITEM) -> DataFrame:
    """Return the initial rent (first positive monthly amount) and features of each rent charge on a unit with area."""
    amounts_df = portfolio.amounts.filter(
        "frequency = 'Monthly' AND amount > 0 AND effective_date IS NOT NULL"
    )
    charges_df = portfolio.charges.filter(F.col("item_id") == item_id).join(
        portfolio.units.filter("base_area > 0"), "unit_id"
    )
    initial_amounts_df = first_per_group(
        amounts_df, ["charge_id"], ["effective_date", F.desc("amount")]
    )
    return charges_df.join(initial_amounts_df, "charge_id").select(
        "charge_id",
        "unit_id",
        "property_id",
        "city",
        *alias_columns(
            opened_on=F.col("effective_date"),
            actual_psf=F.expr("12 * amount / base_area"),
            years=F.expr("datediff(effective_date, DATE '2020-01-01') / 365.25D"),
            log_area=F.log("base_area"),
            class_level=unit_class_key(),
        ),
    )


@dataclass(frozen=True)
class MarketRentModel:
    """Regression intercept (`level`) and slopes, plus each group's lease count (`lettings`) and summed `residual`."""

    coefficients: dict[str, float]
    groups: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "MarketRentModel":
        """Fit on rows from `opening_rents`. With no training data, every estimate is `PRIOR_PSF`."""
        labeled_df = train_df.withColumn("label", F.log("actual_psf"))
        coefficients = _fit_fixed_effects(labeled_df)
        residual = deterministic_sum(F.col("label") - _linear_predictor(coefficients))
        return cls(
            coefficients,
            labeled_df.groupBy(*_GROUP_COLUMNS).agg(
                *alias_columns(lettings=F.count("*"), residual=residual)
            ),
        )

    @classmethod
    def load(cls, folder: Folder) -> "MarketRentModel":
        """Load a saved model."""
        reader = folder.spark.read
        return cls(
            reader.parquet(f"{folder.path}/regression").first().asDict(),
            reader.parquet(f"{folder.path}/groups"),
        )

    def save(self, folder: Folder) -> "MarketRentModel":
        """Save the model to a new folder and return a copy that reads `groups` from the saved files."""
        coefficient_cols = (
            F.lit(value).alias(name) for name, value in self.coefficients.items()
        )
        with folder.publishing() as path:
            folder.spark.range(1, numPartitions=1).select(
                *coefficient_cols
            ).write.parquet(f"{path}/regression")
            self.groups.write.parquet(f"{path}/groups")
        return MarketRentModel(
            self.coefficients, read_rows(folder / "groups", self.groups.schema)
        )

    def score(self, rents_df: DataFrame) -> DataFrame:
        """Add an `estimated_psf` column. Classes and locations not seen in training get no premium."""
        scored_df, groups_df = (
            rents_df.withColumn("log_rent", _linear_predictor(self.coefficients)),
            self.groups,
        )
        premium = zero_if_null("premium")
        for key in _GROUP_COLUMNS:
            smoothed_mean = F.sum("residual") / (F.sum("lettings") + _PRIOR_LEASE_COUNT)
            premiums_df = groups_df.groupBy(key).agg(smoothed_mean.alias("premium"))
            scored_df, groups_df = (
                splittable_join(df, premiums_df, [key], "left")
                for df in (scored_df, groups_df)
            )
            scored_df = scored_df.withColumn(
                "log_rent", F.col("log_rent") + premium
            ).drop("premium")
            groups_df = groups_df.withColumn(
                "residual", F.col("residual") - F.col("lettings") * premium
            ).drop("premium")
        return scored_df.select(
            *rents_df.columns,
            F.exp(F.round("log_rent", ESTIMATE_DIGITS)).alias("estimated_psf"),
        )


def estimate_market_rent(
    portfolio: Portfolio, cutoff: date, model_folder: Folder
) -> DataFrame:
    """Train on rents that started before `cutoff`, save the model, and score rents that started on or after it."""
    rents_df = materialize(opening_rents(portfolio), "opening-rents")
    model = MarketRentModel.fit(rents_df.filter(F.col("opened_on") < cutoff)).save(
        model_folder
    )
    scored_df = model.score(rents_df.filter(F.col("opened_on") >= cutoff))
    return scored_df.select("charge_id", "unit_id", "actual_psf", "estimated_psf")


def _linear_predictor(coefficients: dict[str, float]) -> Column:
    return sum(
        (F.col(name) * coefficients[name] for name in _NUMERIC_FEATURES),
        F.lit(coefficients["level"]),
    )


def _fit_fixed_effects(labeled_df: DataFrame) -> dict[str, float]:
    """Fit a ridge regression on data demeaned by unit class, so that class intercepts do not bias the slopes."""
    columns = (*_NUMERIC_FEATURES, "label")
    products = {
        f"{left}_{right}": F.col(left) * F.col(right)
        for left in _NUMERIC_FEATURES
        for right in columns
    }
    sums = [deterministic_sum(name).alias(name) for name in columns]
    class_stats_df = labeled_df.groupBy("class_level").agg(
        F.count("*").alias("lettings"),
        *sums,
        *(deterministic_sum(product).alias(name) for name, product in products.items()),
    )
    scatter = (
        deterministic_sum(F.col(name) - product / F.col("lettings"))
        for name, product in products.items()
    )
    num_leases, *totals = class_stats_df.agg(F.sum("lettings"), *sums, *scatter).first()
    if not num_leases:
        return {"level": math.log(PRIOR_PSF), **dict.fromkeys(_NUMERIC_FEATURES, 0.0)}
    means = np.divide(totals[: len(columns)], num_leases)
    normal_equations = np.reshape(totals[len(columns) :], (-1, len(columns)))
    ridge = _REGULARIZATION * num_leases * np.eye(len(_NUMERIC_FEATURES))
    slopes = np.linalg.solve(normal_equations[:, :-1] + ridge, normal_equations[:, -1])
    return {
        "level": float(means[-1] - means[:-1] @ slopes),
        **dict(zip(_NUMERIC_FEATURES, slopes.tolist())),
    }
