"""Late fees on overdue rent, based on each lease's late fee policies.

The amount owed changes only on the day after a due date or a payment. Debts and balances are therefore modeled as date
intervals, and fee dates are generated only within intervals that have an overdue amount.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.billing.books import (
    filter_portfolio_by_scope,
    get_valid_invoices,
    get_valid_payments,
)
from leaseframe.folders import materialize
from leaseframe.functions.columns import is_true, alias_columns
from leaseframe.functions.dates import ONE_DAY
from leaseframe.functions.entries import filter_active_entries
from leaseframe.functions.numbers import to_money, zero_if_null
from leaseframe.functions.recurrence import explode_occurrences
from leaseframe.operators.joins import semi_join, splittable_join
from leaseframe.operators.sizing import repartition_if_large, estimate_num_partitions
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

_POLICY_FIELDS = (
    "id",
    "process_by",
    "minimum_lease_balance",
    "suppress_charge_under",
    "steps",
)
_STEP_FIELDS = (
    "id",
    "late_charge_type",
    "grace_days",
    "frequency",
    "repeat_factor",
    "flat_amount",
    "percentage",
)
_INVOICE_KEYS = ["lease_id", "invoice_id"]
_DEBT_KEYS = ["lease_id", "due_date", "own_invoice"]
_DAYS_PER_BLOCK = 32


def late_fees(
    portfolio: Portfolio,
    as_of: date,
    start_date: date | None = None,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Return the `fee` and start-of-day `overdue` amount per debt, policy step and `fee_date` through `as_of`.

    A debt is a single invoice or, under a lease-level policy, all invoices with the same due date, identified by the
    smallest invoice id. A step applies on the day after its grace period, and a recurring step repeats every period.
    A fee is dropped if it is below the policy's threshold, or if the lease's total balance does not exceed the minimum
    balance. Fees never compound. If `start_date` is given, earlier fees are not computed.
    """
    portfolio = filter_portfolio_by_scope(portfolio, scope)
    steps = materialize(_steps(portfolio), "late-fee-steps")
    invoices, payments = _materialize_invoices_and_payments(steps, portfolio, as_of)
    # Size for 4x the input: invoices and payments are unioned, and each row counts at both invoice and lease level.
    num_partitions = max(
        estimate_num_partitions(portfolio.raw(table), times=4)
        for table in ("rent_invoices", "rent_payments")
    )
    fee = to_money(F.coalesce("flat_amount", F.col("overdue") * F.col("rate")))
    chargeable_intervals = (
        splittable_join(
            _build_overdue_intervals(invoices, payments, as_of, num_partitions),
            steps,
            ["lease_id", "by_lease"],
        )
        .filter(F.col("grace_days") < F.datediff(F.lit(as_of), "due_date"))
        .withColumns(
            {"fee": fee, "first_day": F.expr("date_add(due_date, int(grace_days) + 1)")}
        )
        .filter("fee > 0 AND fee >= smallest_fee")
    )
    fees = explode_occurrences(
        chargeable_intervals,
        "fee_date",
        F.greatest("start", F.lit(start_date)),
        F.col("stop"),
    ).drop("start", "stop")
    return (
        fees.withColumn("block", F.expr(f"unix_date(fee_date) div {_DAYS_PER_BLOCK}"))
        .join(
            _build_balance_intervals(invoices, payments, as_of, num_partitions),
            ["lease_id", "block"],
        )
        .filter("fee_date >= start AND fee_date < stop AND owed > minimum_balance")
        .select(
            "lease_id",
            "invoice_id",
            "due_date",
            "policy_id",
            "step_id",
            "fee_date",
            "overdue",
            "fee",
        )
    )


def _steps(portfolio: Portfolio) -> DataFrame:
    repeat_factor = "if(step.late_charge_type = 'Recurring', bigint(greatest(step.repeat_factor, 1)), NULL)"
    return (
        portfolio.leases.select(
            "lease_id",
            F.explode(filter_active_entries("late_charges", *_POLICY_FIELDS)).alias(
                "policy"
            ),
        )
        .withColumn(
            "step", F.explode(filter_active_entries("policy.steps", *_STEP_FIELDS))
        )
        .select(
            "lease_id",
            *alias_columns(
                policy_id=F.col("policy.id"),
                step_id=F.col("step.id"),
                by_lease=F.expr("policy.process_by <=> 'Lease'"),
                minimum_balance=to_money(zero_if_null("policy.minimum_lease_balance")),
                smallest_fee=to_money(zero_if_null("policy.suppress_charge_under")),
                grace_days=F.expr("greatest(floor(step.grace_days), 0)"),
                every_days=F.expr(
                    f"{repeat_factor} * CASE step.frequency WHEN 'Daily' THEN 1 WHEN 'Weekly' THEN 7 END"
                ),
                every_months=F.expr(
                    f"if(step.frequency = 'Monthly', {repeat_factor}, NULL)"
                ),
                flat_amount=to_money("step.flat_amount"),
                rate=F.expr("try_cast(step.percentage AS decimal(16,8)) * 0.01"),
            ),
        )
    )


def _materialize_invoices_and_payments(
    steps: DataFrame, portfolio: Portfolio, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Materialize invoices and daily payments for leases with a policy step, since debts and balances both read them.

    Each invoice is flagged with whether any step charges it individually (`alone`) or with other invoices of the same
    due date (`together`). It also carries the minimum grace period (`least_grace`) and balance threshold
    (`least_balance`) across its lease's steps; no fee applies unless both are exceeded.
    """
    policy_aggs = alias_columns(
        alone=F.bool_or(~F.col("by_lease")),
        together=F.bool_or("by_lease"),
        least_grace=F.min("grace_days"),
        least_balance=F.min("minimum_balance"),
    )
    due_invoices = (
        get_valid_invoices(portfolio)
        .filter(F.col("due_date") < as_of)
        .select("lease_id", "invoice_id", "due_date", "amount")
    )
    invoices = splittable_join(
        due_invoices, steps.groupBy("lease_id").agg(*policy_aggs), ["lease_id"]
    )
    payments = (
        semi_join(
            get_valid_payments(portfolio).filter(F.col("paid_date") < as_of),
            steps,
            ["lease_id"],
            early=True,
        )
        .groupBy("lease_id", "invoice_id", "paid_date")
        .agg((-F.sum("amount")).alias("change"))
    )
    return materialize(invoices, "late-fee-invoices"), materialize(
        payments, "late-fee-payments"
    )


def _get_invoice_balance_changes(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each invoice's amount and daily payments as balance `change` rows, dated no earlier than its due date.

    An invoice `settled` exactly within its grace period contributes nothing to a debt on any fee date. It still emits
    a single zero change, because it may have the smallest invoice id for its due date.
    """
    # An invoice has at most one payment row per day, so the window and the join can share a shuffle.
    invoice_window = Window.partitionBy(*_INVOICE_KEYS)
    payment_totals = {
        "paid": -F.sum("change").over(invoice_window),
        "last_paid": F.max("paid_date").over(invoice_window),
    }
    is_settled = is_true(
        F.expr("paid = amount AND datediff(last_paid, due_date) <= least_grace")
    )
    invoice_change = "struct(due_date AS day, if(paid_date <=> last_paid, if(settled, 0, amount), NULL) AS change)"
    payment_change = "struct(greatest(due_date, paid_date) AS day, if(settled, NULL, change) AS change)"
    return (
        invoices.join(payments.withColumns(payment_totals), _INVOICE_KEYS, "left")
        .withColumn("settled", is_settled)
        .selectExpr(
            *_INVOICE_KEYS,
            "due_date",
            "alone",
            "together",
            "settled",
            f"inline(array({invoice_change}, {payment_change}))",
        )
        .filter("change IS NOT NULL")
    )


def _build_overdue_intervals(
    invoices: DataFrame, payments: DataFrame, as_of: date, num_partitions: int
) -> DataFrame:
    """Build the intervals in which each debt is overdue, per invoice or `by_lease`, as the lease's steps require."""
    changes = (
        _get_invoice_balance_changes(invoices, payments)
        .withColumn("own_invoice", F.expr("explode(array(invoice_id, NULL))"))
        .filter("if(own_invoice IS NULL, together, alone AND NOT settled)")
    )
    daily_aggs = alias_columns(change=F.sum("change"), invoice_id=F.min("invoice_id"))
    daily_changes = (
        repartition_if_large(changes, num_partitions, *_DEBT_KEYS)
        .groupBy(*_DEBT_KEYS, "day")
        .agg(*daily_aggs)
    )
    min_invoice_id = F.min("invoice_id").over(
        Window.partitionBy(*_DEBT_KEYS).orderBy("day")
    )
    intervals = _spans(
        daily_changes.withColumn("invoice_id", min_invoice_id), _DEBT_KEYS, as_of
    ).filter("owed > 0")
    return intervals.withColumnRenamed("owed", "overdue").withColumn(
        "by_lease", F.isnull("own_invoice")
    )


def _build_balance_intervals(
    invoices: DataFrame, payments: DataFrame, as_of: date, num_partitions: int
) -> DataFrame:
    """Build the intervals in which a lease's balance exceeds its threshold, binned by date to limit join fan-out."""
    invoice_changes = invoices.selectExpr(
        "lease_id", "due_date AS day", "amount AS change", "least_balance"
    )
    changes = invoice_changes.union(
        payments.selectExpr("lease_id", "paid_date", "change", "NULL")
    )
    daily_changes = changes.groupBy("lease_id", "day").agg(
        *alias_columns(change=F.sum("change"), least_balance=F.min("least_balance"))
    )
    # Forward-fill the threshold from the lease's first invoice; no fee can apply before then.
    threshold = F.min("least_balance").over(
        Window.partitionBy("lease_id").orderBy("day")
    )
    changes_with_threshold = repartition_if_large(
        daily_changes, num_partitions, "lease_id"
    ).withColumn("least_balance", threshold)
    intervals = _spans(changes_with_threshold, ["lease_id"], as_of).filter(
        "owed > least_balance"
    )
    blocks_expr = f"sequence(unix_date(start) div {_DAYS_PER_BLOCK}, unix_date(stop) div {_DAYS_PER_BLOCK})"
    binned_intervals = intervals.selectExpr(
        "lease_id", "start", "stop", "owed", f"explode({blocks_expr}) AS block"
    )
    return repartition_if_large(binned_intervals, num_partitions, "lease_id", "block")


def _spans(daily_changes: DataFrame, keys: list[str], as_of: date) -> DataFrame:
    """Convert one `change` per key and `day` into [`start`, `stop`) intervals with the running balance `owed`."""
    window = Window.partitionBy(*keys).orderBy("day")
    stop = F.coalesce(F.date_add(F.lead("day").over(window), 1), F.lit(as_of + ONE_DAY))
    return daily_changes.withColumns(
        {
            "owed": to_money(F.sum("change").over(window)),
            "start": F.date_add("day", 1),
            "stop": stop,
        }
    )
