"""Logistic regression model of lease renewal probability, trained on historical expiries.

Features are limited to what is known during the lease: its term, its premises, whether it is month-to-month and whether
it is itself a renewal. Unit class effects are stored as a DataFrame, so the model scales to any number of classes.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.folders import Folder, materialize
from leaseframe.functions.columns import alias_columns
from leaseframe.functions.numbers import zero_if_null, deterministic_sum
from leaseframe.models.features import ESTIMATE_DIGITS, unit_class_key
from leaseframe.operators.estate import get_lease_premises
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.renewals import (
    find_predecessors,
    tenancies,
    with_renewed_flag,
)
from leaseframe.sources.portfolio import Portfolio

_NUMERIC_FEATURES = (
    "term_size",
    "area_size",
    "lacks_area",
    "lacks_unit",
    "rolls_monthly",
    "is_renewal",
)
_REGULARIZATION = 0.01

# Standard deviation of the prior that shrinks each class's log-odds effect toward 0.
_CLASS_STDDEV = 0.5


def build_expiry_features(portfolio: Portfolio) -> DataFrame:
    """Return one row per lease with an end date, with its features and whether it has been `renewed` so far."""
    return (
        with_renewed_flag(
            tenancies(portfolio).filter("lease_end IS NOT NULL"), portfolio
        )
        .join(
            get_lease_premises(portfolio).withColumn("has_unit", F.lit(True)),
            "lease_id",
            "left",
        )
        .join(find_predecessors(portfolio), "lease_id", "left")
        .select(
            "lease_id",
            "lease_end",
            "renewed",
            *alias_columns(
                class_level=unit_class_key(),
                term_size=_log2_bucket(F.expr("datediff(lease_end, lease_start) / 30")),
                area_size=_log2_bucket(F.col("area")),
                lacks_area=F.expr("double(coalesce(area, 0) <= 0)"),
                lacks_unit=F.expr("double(has_unit IS NULL)"),
                rolls_monthly=F.expr("double(month_to_month IS TRUE)"),
                is_renewal=F.expr("double(previous_lease_id IS NOT NULL)"),
            ),
        )
    )


@dataclass(frozen=True)
class RenewalModel:
    """A logistic regression fitted on `build_expiry_features` output, plus a log-odds `class_effect` per unit class."""

    pipeline: PipelineModel
    classes: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "RenewalModel":
        """Fit on expiries with a known outcome.

        Features are bucketed, so the solver iterates over a few thousand weighted rows regardless of the lease count.
        One pseudo-observation per label keeps the fit well defined for a portfolio with no history.
        """
        counts_df = train_df.groupBy(
            *_NUMERIC_FEATURES, F.expr("double(renewed) AS label")
        ).count()
        prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
            *(f"0D AS {name}" for name in _NUMERIC_FEATURES),
            "double(id) AS label",
            "1L AS count",
        )
        assembler = VectorAssembler(
            inputCols=list(_NUMERIC_FEATURES), outputCol="features"
        )
        regression = LogisticRegression(weightCol="count", regParam=_REGULARIZATION)
        pipeline = Pipeline(stages=[assembler, regression]).fit(
            materialize(counts_df.unionByName(prior_df), "renewal-cells")
        )
        # Estimate the class effects with one Newton step from the regression's predictions.
        predicted = vector_to_array(F.col("probability"))[1]
        residual = deterministic_sum(F.expr("double(renewed)") - predicted)
        variance = deterministic_sum(predicted * (1 - predicted))
        class_effect = (residual / (variance + _CLASS_STDDEV**-2)).alias("class_effect")
        return cls(
            pipeline,
            pipeline.transform(train_df).groupBy("class_level").agg(class_effect),
        )

    @classmethod
    def load(cls, folder: Folder) -> "RenewalModel":
        """Load a saved model."""
        return cls(
            PipelineModel.load(f"{folder.path}/regression"),
            folder.spark.read.parquet(f"{folder.path}/classes"),
        )

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder."""
        with folder.publishing() as path:
            self.pipeline.save(f"{path}/regression")
            self.classes.write.parquet(f"{path}/classes")

    def score(self, leases_df: DataFrame) -> DataFrame:
        """Add a renewal `probability` column. Classes not seen in training get an effect of 0."""
        scored_df = self.pipeline.transform(
            splittable_join(leases_df, self.classes, ["class_level"], "left")
        )
        log_odds = vector_to_array(F.col("rawPrediction"))[1] + zero_if_null(
            "class_effect"
        )
        return scored_df.select(
            *leases_df.columns,
            F.round(1 / (1 + F.exp(-log_odds)), ESTIMATE_DIGITS).alias("probability"),
        )


def predict_renewal_likelihood(
    portfolio: Portfolio, cutoff: date, last: date, as_of: date, model_folder: Folder
) -> DataFrame:
    """Train on leases ending before `cutoff`, save the model, and score leases ending from `cutoff` through `last`.

    `renewed` holds the actual outcome for leases that ended before `as_of` and is null otherwise.
    """
    leases_df = materialize(
        build_expiry_features(portfolio).filter(F.col("lease_end") <= last), "expiries"
    )
    model = RenewalModel.fit(leases_df.filter(F.col("lease_end") < cutoff))
    model.save(model_folder)
    outcome = F.when(F.col("lease_end") < as_of, F.col("renewed")).alias("renewed")
    return model.score(leases_df.filter(F.col("lease_end") >= cutoff)).select(
        "lease_id", outcome, "probability"
    )


def _log2_bucket(value: Column) -> Column:
    """Return log2 of the value rounded to the nearest 0.5, or 0 if the value is null or below 1."""
    return F.rint(F.log2(F.greatest(value, F.lit(1))) * 2) / 2
