"""Predicates and date expressions for lease terms, unit occupancy and active charges."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_binding() -> Column:
    """Return true if the lease has a non-null status other than canceled."""
    return F.expr("status <> 'canceled'")


def is_current() -> Column:
    """Return true if the source application marks the lease as current."""
    return F.expr("status = 'current'")


def is_unexpired_on(as_of: date, ignore_end_date: bool = False) -> Column:
    """Return true if the lease is binding and has not expired on `as_of`. The start date is checked per unit, not here.

    The end date is exclusive. Termination ends only a month-to-month lease, never a fixed term. With
    `ignore_end_date`, only the status is checked.
    """
    if ignore_end_date:
        return is_current()
    active_month_to_month = f"month_to_month AND (lease_termination IS NULL OR lease_termination > DATE '{as_of}')"
    return is_binding() & F.expr(
        f"lease_end IS NULL OR lease_end > DATE '{as_of}' OR ({active_month_to_month})"
    )


def effective_end_date() -> Column:
    """Return the first date on which `is_unexpired_on` no longer holds, or null for an open-ended lease."""
    return F.expr("""CASE
            WHEN month_to_month IS NOT TRUE THEN lease_end
            WHEN lease_end IS NOT NULL AND lease_termination IS NOT NULL THEN greatest(lease_end, lease_termination)
        END""")


def is_vacated_before(as_of: date) -> Column:
    """Return true if the lease was terminated or the tenant moved out before `as_of`. Never null."""
    return F.coalesce(
        F.least("lease_termination", "actual_move_out") < as_of, F.lit(False)
    )


def occupancy_start_date() -> Column:
    """Return the unit's move-in date, falling back to the lease start date."""
    return F.coalesce("unit_move_in", "lease_start")


def is_in_term(as_of: date) -> Column:
    """Return true if `as_of` is within the lease term, or the lease is month-to-month and current.

    This is the detailed rent roll's rule. It ignores move-in and termination dates and includes canceled leases.
    """
    within_dates = f"lease_start <= DATE '{as_of}' AND (lease_end IS NULL OR lease_end > DATE '{as_of}')"
    return F.expr(f"status IS NOT NULL AND ({within_dates})") | (
        F.col("month_to_month") & is_current()
    )


def is_charge_active_on(as_of: date | Column) -> Column:
    """Return true if the charge was not terminated before `as_of`. Unlike a lease's, its end date is inclusive."""
    return F.isnull("terminate_date") | (F.col("terminate_date") >= as_of)


def is_effective_by_lease_end() -> Column:
    """Return true if the amount takes effect on or before the lease end date, or the lease has no end date."""
    return F.expr("lease_end IS NULL OR effective_date <= lease_end")


def is_reported_occupied() -> Column:
    """Return true if the report row has a lease creation timestamp, which is how detail rows define occupancy."""
    return F.expr("lease_created_at IS NOT NULL")


def occupancy_label(occupied: Column) -> Column:
    """Map an occupancy flag to `OCCUPIED` or `VACANT`."""
    return F.when(occupied, "OCCUPIED").otherwise("VACANT")
