"""Deposit data from the application and from the accounting ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import alias_columns, flag_label
from leaseframe.functions.numbers import round_to_cents, zero_if_null, sum_or_zero
from leaseframe.functions.text import ledger_day, null_if_placeholder_date
from leaseframe.operators.estate import filter_by_unit_scope, units_in_scope
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.lookups import with_refunds
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

LEDGER_DATE_COLUMNS = ("invoice_date", "due_date", "full_payment_date")
LEDGER_AMOUNT_COLUMNS = (
    "original_amount",
    "amount_due",
    "amount_paid",
    "amount_refunded",
    "balance",
)


def parse_invoice_dates(invoices: DataFrame) -> DataFrame:
    """Parse the three invoice date columns. `bad_dates` counts the non-empty values that fail to parse."""
    parsed = invoices.withColumns(
        {f"_{name}": ledger_day(name) for name in LEDGER_DATE_COLUMNS}
    )
    bad_dates_expr = " + ".join(
        f"if({name} <> '' AND coalesce(year(_{name}), 0) < 1, 1, 0)"
        for name in LEDGER_DATE_COLUMNS
    )
    cleaned = parsed.withColumns(
        {
            "bad_dates": F.expr(bad_dates_expr),
            **{
                name: null_if_placeholder_date(f"_{name}")
                for name in LEDGER_DATE_COLUMNS
            },
        }
    )
    return cleaned.drop(*(f"_{name}" for name in LEDGER_DATE_COLUMNS))


def get_invoices_for_keys(
    portfolio: Portfolio, scope: Scope, key: str, keys_df: DataFrame
) -> DataFrame:
    """Narrow the invoices to the `key` values in `keys_df`, then deduplicate by invoice number."""
    return scope.narrow(portfolio.raw("invoice_ledger"), key, keys_df).dropDuplicates(
        ["invoice_number"]
    )


def ledger_totals_per_lease(
    portfolio: Portfolio,
    scope: Scope = UNFILTERED_SCOPE,
    leases: DataFrame | None = None,
) -> DataFrame:
    """Count and sum ledger invoices per lease, including reversed ones. A scope restricts the result to `leases`.

    Totals supplied by the accounting service take precedence. If it supplies several rows for a lease, the one with the
    most invoices is used, with ties broken by the largest amounts.
    """
    return _sum_invoices_per_lease(portfolio, scope, leases).withColumns(
        {name: round_to_cents(name) for name in LEDGER_AMOUNT_COLUMNS}
    )


def _sum_invoices_per_lease(
    portfolio: Portfolio, scope: Scope, leases: DataFrame | None
) -> DataFrame:
    if portfolio.supplied_ledger is not None:
        supplied_totals = scope.narrow(
            portfolio.supplied_ledger.filter("lease_id IS NOT NULL"), "lease_id", leases
        )
        max_totals = F.max(F.struct("invoices", *LEDGER_AMOUNT_COLUMNS)).alias("sums")
        return (
            supplied_totals.groupBy("lease_id")
            .agg(max_totals)
            .select("lease_id", "sums.*")
        )
    invoices = get_invoices_for_keys(portfolio, scope, "lease_id", leases).filter(
        "lease_id IS NOT NULL"
    )
    amount_aggs = (F.sum(name).alias(name) for name in LEDGER_AMOUNT_COLUMNS)
    return invoices.groupBy("lease_id").agg(
        F.count("*").alias("invoices"), *amount_aggs
    )


def unit_deposits(portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE) -> DataFrame:
    """Return the deposits on units in scope, with `unit_name` and the unrounded `refunded` total."""
    units = units_in_scope(portfolio, scope).select("unit_id", "unit_name")
    return with_refunds(portfolio.deposits, portfolio).join(units, "unit_id")


def deposit_terms(portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE) -> DataFrame:
    """Return the deposits on units in scope with refund and letter of credit details, as listed in lease abstracts."""
    return unit_deposits(portfolio, scope).select(
        "deposit_id",
        "lease_id",
        "unit_name",
        "deposit_type",
        flag_label("refundable").alias("refundable"),
        "invoice_number",
        *alias_columns(
            refunded=round_to_cents("refunded"),
            letter_amount=F.col("letter_of_credit_amount"),
            letter_bank=F.col("letter_of_credit_bank"),
            letter_expiration=F.col("letter_of_credit_expiration_date"),
            has_attachment=flag_label(F.col("letter_of_credit_attachment").isNotNull()),
        ),
    )


def deposits_held(portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE) -> DataFrame:
    """Return each lease's payments net of refunds, and the unit of its first deposit, where rent rolls show the balance."""
    deposits = unit_deposits(portfolio, scope).filter("lease_id IS NOT NULL")
    return _with_held_amounts(
        deposits.groupBy("lease_id").agg(*_held_deposit_aggs(F.lit(True))),
        portfolio,
        scope,
        deposits,
    )


def deposit_held_on_unit() -> Column:
    """Return the lease's deposit balance on rows whose unit name matches that of its first deposit, otherwise null."""
    return F.when(F.col("unit_name") == F.col("deposit_unit_name"), F.col("held"))


def with_deposit_flags(
    df: DataFrame, portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Add the lease's `deposits` and `refundable_deposits` counts and its `has_deposit` and `refundable` labels.

    `refundable` is MANY if the deposits' flags include both true and false. Null flags are ignored. If a scope is
    given, `df` must contain only leases on units in that scope.
    """
    deposits = scope.narrow(
        portfolio.deposits,
        "lease_id",
        filter_by_unit_scope(portfolio.lease_units, portfolio, scope),
    )
    return _join_deposit_flags(df, deposits.groupBy("lease_id").agg(*_counts()))


def with_deposits(
    df: DataFrame, portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Add the columns of both `with_deposit_flags` and `deposits_held` in a single pass over the deposits."""
    leases = filter_by_unit_scope(portfolio.lease_units, portfolio, scope)
    units = units_in_scope(portfolio, scope).selectExpr(
        "unit_id", "unit_name", "true AS placed"
    )
    deposits = with_refunds(
        scope.narrow(portfolio.deposits, "lease_id", leases), portfolio
    )
    lease_totals = (
        deposits.join(units, "unit_id", "left")
        .groupBy("lease_id")
        .agg(*_counts(), *_held_deposit_aggs(F.col("placed")))
    )
    return _join_deposit_flags(
        df, _with_held_amounts(lease_totals, portfolio, scope, leases)
    )


def _held_deposit_aggs(is_included: Column) -> list[Column]:
    deposit_id = F.when(is_included, F.col("deposit_id"))
    return alias_columns(
        first_deposit_id=F.min(deposit_id),
        deposit_unit_name=F.min_by("unit_name", deposit_id),
        refunded=sum_or_zero(F.when(is_included, F.col("refunded"))),
    )


def _with_held_amounts(
    lease_totals: DataFrame, portfolio: Portfolio, scope: Scope, leases: DataFrame
) -> DataFrame:
    payments = _sum_invoices_per_lease(portfolio, scope, leases).selectExpr(
        "lease_id", "amount_paid AS paid"
    )
    return lease_totals.join(payments, "lease_id", "left").withColumns(
        {
            "paid": round_to_cents("paid"),
            "refunded": round_to_cents("refunded"),
            "held": round_to_cents(zero_if_null("paid") - F.col("refunded")),
        }
    )


def _counts() -> list[Column]:
    return [
        F.expr("count(*) AS deposits"),
        F.expr("count_if(refundable) AS refundable_deposits"),
        F.expr(
            "CASE WHEN NOT bool_and(refundable) AND bool_or(refundable) THEN 'MANY' END AS refundable"
        ),
    ]


def _join_deposit_flags(df: DataFrame, lease_totals: DataFrame) -> DataFrame:
    return splittable_join(df, lease_totals, ["lease_id"], "left").withColumns(
        {
            "deposits": zero_if_null("deposits"),
            "refundable_deposits": zero_if_null("refundable_deposits"),
            "has_deposit": flag_label(F.col("deposits") > 0),
            "refundable": F.coalesce(
                "refundable", flag_label(F.col("refundable_deposits") > 0)
            ),
        }
    )
