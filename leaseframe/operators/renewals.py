"""Match renewals to the leases they renew. A renewal is recorded as a new lease, so the link has to be inferred.

A lease renews an earlier-starting lease with the same tenant and a shared unit if it starts 0 to 31 days after that
lease ends. The range join is bucketed by date, with one side deduplicated to distinct dates, so each lease is compared
with a bounded number of candidates no matter how many leases its tenant has had on the unit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import is_true
from leaseframe.functions.tenure import is_binding
from leaseframe.sources.portfolio import Portfolio

MAX_GAP_DAYS = 31
_RENEWAL_JOIN_KEYS = ["tenant_id", "unit_id", "block"]


def tenancies(portfolio: Portfolio) -> DataFrame:
    """Return the leases eligible for renewal matching: binding leases with a start date and a tenant ID."""
    return portfolio.leases.filter(is_binding()).filter(
        "lease_start IS NOT NULL AND tenant_id IS NOT NULL"
    )


def find_predecessors(portfolio: Portfolio) -> DataFrame:
    """Return each renewal with `previous_lease_id`, the latest-ending lease it renews. Ties go to the smallest ID."""
    terms = _lease_unit_terms(portfolio)
    windows = _renewal_windows(terms)
    candidates = windows.groupBy(*_RENEWAL_JOIN_KEYS, "opens", "closes").agg(
        F.min("lease_id").alias("previous")
    )
    return (
        terms.withColumn("block", _date_bucket("lease_start"))
        .join(candidates, _RENEWAL_JOIN_KEYS)
        .filter("lease_start BETWEEN opens AND closes")
        .groupBy("lease_id")
        .agg(
            F.expr(
                "min_by(previous, struct(-unix_date(closes), previous)) AS previous_lease_id"
            )
        )
    )


def with_renewed_flag(leases: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Add `renewed`, which is true if another lease renews this one."""
    terms = _lease_unit_terms(portfolio)
    start_dates = terms.selectExpr(
        "tenant_id", "unit_id", "lease_start AS next_start"
    ).distinct()
    renewed_flags = (
        _renewal_windows(terms)
        .join(
            start_dates.withColumn("block", _date_bucket("next_start")),
            _RENEWAL_JOIN_KEYS,
        )
        .groupBy("lease_id")
        .agg(F.expr("bool_or(next_start BETWEEN opens AND closes) AS renewed"))
    )
    return leases.join(renewed_flags, "lease_id", "left").withColumn(
        "renewed", is_true("renewed")
    )


def _lease_unit_terms(portfolio: Portfolio) -> DataFrame:
    joined = portfolio.lease_units.join(tenancies(portfolio), "lease_id")
    return joined.select("lease_id", "tenant_id", "unit_id", "lease_start", "lease_end")


def _renewal_windows(terms: DataFrame) -> DataFrame:
    """Explode each term into one row per date bucket in which a renewal can start, from `opens` through `closes`."""
    bounds = {
        "opens": F.greatest("lease_end", F.date_add("lease_start", 1)),
        "closes": F.date_add("lease_end", MAX_GAP_DAYS),
    }
    renewable = terms.withColumns(bounds).filter("opens <= closes")
    return renewable.withColumn(
        "block", F.explode(F.sequence(_date_bucket("opens"), _date_bucket("closes")))
    )


def _date_bucket(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / (MAX_GAP_DAYS + 1))
