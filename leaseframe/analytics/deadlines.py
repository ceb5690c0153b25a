"""Upcoming lease deadlines and aging of overdue deposit invoices."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName, as_column, is_true, alias_columns
from leaseframe.functions.dates import ONE_DAY
from leaseframe.functions.entries import filter_active_entries
from leaseframe.functions.frequency import is_recurring
from leaseframe.functions.numbers import round_to_cents, sum_or_zero
from leaseframe.functions.tenure import effective_end_date, is_unexpired_on
from leaseframe.operators.deposits import parse_invoice_dates
from leaseframe.operators.estate import with_lease_property, with_tenant
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

# Maps each aging bucket to its SQL predicate on days past due.
_AGING_BUCKETS = {
    "not_yet_due": "days_overdue <= 0",
    "days_1_to_30": "days_overdue BETWEEN 1 AND 30",
    "days_31_to_60": "days_overdue BETWEEN 31 AND 60",
    "days_61_to_90": "days_overdue BETWEEN 61 AND 90",
    "days_over_90": "days_overdue > 90",
    "undated": "days_overdue IS NULL",
}


def get_critical_dates(
    portfolio: Portfolio,
    start_date: date,
    end_date: date,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Return critical lease dates from `start_date` through `end_date`, consolidating six separate reports.

    The result has one row per lease, date, `event` and `subject`, for binding leases that were unexpired on the day
    before `start_date`. The subject is the insurance or clause type, the letter of credit's bank, or the charge item.
    Price changes after the end of the lease or charge are never billed, so they are excluded.
    """
    leases = portfolio.leases.filter(is_unexpired_on(start_date - ONE_DAY))
    policies = leases.select(
        "lease_id",
        F.inline(
            filter_active_entries("insurances", "insurance_type", "expiration_date")
        ),
    )
    event_dfs = [
        _unpivot_events(
            leases,
            F.lit(None),
            move_in="move_in",
            move_out="intended_move_out",
            lease_end="lease_end",
        ),
        _unpivot_events(policies, "insurance_type", insurance_expiry="expiration_date"),
        _unpivot_events(
            portfolio.clauses,
            "lease_category",
            clause_notice="notification_date",
            clause_expiry="expiration_date",
        ),
        _unpivot_events(
            portfolio.deposits,
            "letter_of_credit_bank",
            credit_letter_expiry="letter_of_credit_expiration_date",
        ),
        *_get_rent_change_events(portfolio, leases, start_date, end_date),
    ]
    due_events = (
        reduce(DataFrame.union, event_dfs)
        .filter(F.col("due_on").between(start_date, end_date))
        .distinct()
    )
    return due_events.join(
        with_tenant(with_lease_property(leases, portfolio, scope), portfolio, "left"),
        "lease_id",
    ).select(
        "company_relation_id",
        "property_id",
        "lease_id",
        "lease_name",
        "tenant_name",
        "due_on",
        "event",
        "subject",
    )


def compute_deposit_aging(portfolio: Portfolio, as_of: date) -> DataFrame:
    """Compute the balance of unreversed deposit invoices on `as_of`, by property and aging bucket.

    The ledger records invoice and full payment dates, but not partial payment dates. An invoice settled after `as_of`
    therefore counts in full, while an invoice that is still open counts net of all partial payments. Undated invoices
    are treated as already issued. Each invoice is grouped under its lease's property id, or null if it has no lease.
    """
    settled_on = F.col("full_payment_date")
    balance = F.when(settled_on > as_of, F.col("original_amount")).when(
        settled_on.isNull(), F.col("amount_due")
    )
    bucket_totals = (
        round_to_cents(sum_or_zero(F.when(F.expr(predicate), balance))).alias(name)
        for name, predicate in _AGING_BUCKETS.items()
    )
    return (
        parse_invoice_dates(portfolio.invoices)
        .filter(
            (balance > 0)
            & ~is_true("is_reversed")
            & ~is_true(F.col("invoice_date") > as_of)
        )
        .withColumn("days_overdue", F.datediff(F.lit(as_of), "due_date"))
        .join(
            portfolio.leases.selectExpr("lease_id", "lease_property_id AS property_id"),
            "lease_id",
            "left",
        )
        .groupBy("property_id")
        .agg(
            *alias_columns(
                open_invoices=F.count("*"),
                oldest_due=F.min("due_date"),
                total_due=round_to_cents(F.sum(balance)),
            ),
            *bucket_totals
        )
    )


def _unpivot_events(
    df: DataFrame, subject: ColumnOrName, **date_columns: str
) -> DataFrame:
    """Unpivot date columns into event rows. Each keyword argument maps an event name to its date column."""
    events = (
        F.struct(*alias_columns(event=F.lit(event), due_on=F.col(column)))
        for event, column in date_columns.items()
    )
    return df.select(
        "lease_id",
        as_column(subject).cast("string").alias("subject"),
        F.inline(F.array(*events)),
    )


def _get_rent_change_events(
    portfolio: Portfolio, leases: DataFrame, start_date: date, end_date: date
) -> list[DataFrame]:
    """Return scheduled rent steps and index adjustments that occur while both the charge and its lease are active."""
    last_day = F.least("terminate_date", effective_end_date(), F.lit(end_date))
    charges = portfolio.charges.join(leases, "lease_id").withColumn(
        "last_day", last_day
    )
    scheduled_amounts = portfolio.amounts.filter(
        is_recurring() & F.col("effective_date").between(start_date, end_date)
    )
    rent_steps = (
        scheduled_amounts.select("charge_id", "effective_date")
        .distinct()
        .join(charges, "charge_id")
    )
    adjustment_dates = filter_active_entries(
        "cpi_controls", "next_adjustment_date"
    ).next_adjustment_date
    index_adjustments = charges.withColumn("adjusts_on", F.explode(adjustment_dates))
    return [
        _unpivot_events(
            rent_steps.filter("effective_date <= last_day"),
            "item_id",
            price_step="effective_date",
        ),
        _unpivot_events(
            index_adjustments.filter("adjusts_on <= last_day"),
            "item_id",
            index_adjustment="adjusts_on",
        ),
    ]
