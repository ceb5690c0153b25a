"""Streaming job that maintains deposit billing and collection totals per property from the ledger feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.numbers import round_to_cents, sum_or_zero
from leaseframe.sources.portfolio import Portfolio
from leaseframe.streaming.base import TableStream

_TOTAL_SOURCE_COLUMNS = {
    "billed": "original_amount",
    "paid": "amount_paid",
    "due": "amount_due",
}

# Running totals are stored as exact decimals, so they do not depend on micro-batch boundaries.
_RUNNING_TOTAL_TYPE = "decimal(38,8)"


class DepositCollectionsStream(TableStream):
    """Tracks invoice counts and totals per property. Reversed invoices are counted, but their amounts are excluded.

    Each invoice is counted once and attributed to its lease's property at the time it first arrives, or to a null
    `property_id` if there is none.
    """

    SCHEMA = (
        "property_id bigint, invoices bigint, reversed_invoices bigint, "
        + ", ".join(f"{name} {_RUNNING_TOTAL_TYPE}" for name in _TOTAL_SOURCE_COLUMNS)
    )
    KEYS = ["property_id"]

    def updates(self, source: Portfolio) -> DataFrame:
        """Deduplicate invoices, emitting each only in the micro-batch where it first arrives.

        Partial aggregation removes duplicates before the shuffle, which a streaming `dropDuplicates` does not. The
        timestamp is fixed per batch, even on replay, so two distinct timestamps mean the invoice was already seen.
        """
        return (
            source.raw("invoice_ledger")
            .withColumn("delivered", F.current_timestamp())
            .groupBy("invoice_number")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in (
                        "lease_id",
                        "is_reversed",
                        *_TOTAL_SOURCE_COLUMNS.values(),
                    )
                ),
                F.expr("min(delivered) = max(delivered) AS is_new"),
            )
            .filter("is_new")
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Add the new invoices to the stored totals and return the properties that changed.

        Streaming runs without adaptive query execution, so invoices are pre-aggregated by lease before the join.
        """
        invoices_df = batch_df.selectExpr(
            "lease_id",
            "1L AS invoices",
            "bigint(is_reversed IS TRUE) AS reversed_invoices",
            *(
                f"CAST(if(is_reversed, 0, {source_col}) AS {_RUNNING_TOTAL_TYPE}) AS {name}"
                for name, source_col in _TOTAL_SOURCE_COLUMNS.items()
            ),
        )
        sum_exprs = [
            sum_or_zero(name).alias(name)
            for name in ("invoices", "reversed_invoices", *_TOTAL_SOURCE_COLUMNS)
        ]
        leases_df = Portfolio.from_export(batch_df.sparkSession, self.export).leases
        return (
            invoices_df.groupBy("lease_id")
            .agg(*sum_exprs)
            .join(
                leases_df.selectExpr("lease_id", "lease_property_id AS property_id"),
                "lease_id",
                "left",
            )
            .withColumn("is_new", F.lit(True))
            .unionByName(self.table.read(batch_id - 1), allowMissingColumns=True)
            .groupBy("property_id")
            .agg(*sum_exprs, F.bool_or("is_new").alias("changed"))
            .filter("changed")
        )

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the totals rounded to cents."""
        return (
            super()
            .catch_up()
            .withColumns(
                {
                    name: round_to_cents(name).cast("double")
                    for name in _TOTAL_SOURCE_COLUMNS
                }
            )
        )
