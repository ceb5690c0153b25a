"""Tests that every input line is loaded, counted as a duplicate, or quarantined with a reason."""

import json
import math

import pytest

from leaseframe import reports
from leaseframe.cli import main
from leaseframe.folders import Folder
from leaseframe.sources import text_feeds
from leaseframe.sources.text_feeds import FeedStore
from tests.building import amount, day
from tests.comparing import collect_by_key, values

AS_OF = day("2025-07-01")

# Synthetic, deliberately invalid invoice ledger lines, mapped to the expected (reason, bad_columns).
REJECTED_LINES = {
    '{"invoice_number": "A", "state": null': ("malformed", []),
    '{"invoice_number": "A"} trailing': ("malformed", []),
    '{"invoice_number": "A"}, {"invoice_number": "B"}': ("malformed", []),
    '{"invoice_number": "A"}]]': ("malformed", []),
    '[{"invoice_number": "A"}]': ("malformed", []),
    "null": ("malformed", []),
    "": ("malformed", []),
    '{"invoice_number": "A", "amount_paid": "n/a"}': ("bad_value", ["amount_paid"]),
    '{"lease_id": 1.5, "balance": "", "is_reversed": "yes"}': (
        "bad_value",
        ["lease_id", "balance", "is_reversed"],
    ),
    '{"invoice_number": {"a": 1}, "lease_id": 99999999999999999999}': (
        "bad_value",
        ["invoice_number", "lease_id"],
    ),
    '{"invoice_number": "", "amount_paid": 5}': ("no_key", []),
    "{}": ("no_key", []),
}
ACCEPTED_LINES = [
    '{"invoice_number": "A", "lease_id": 1, "amount_paid": 10.25, "due_date": "31/31/2024"}',
    ' {"due_date":"31/31/2024","amount_paid":1025e-2,"lease_id":1.0,"invoice_number":"A","state":null,"extra":[1]} ',
    '{"invoice_number":"a","lease_id":9007199254740993,"amount_paid":0.1,"balance":"NaN","state":"\\u00e9\\n"}',
]


def write_feed_files(spark, input_dir, **feeds: list[str]) -> Folder:
    for feed, lines in feeds.items():
        (input_dir / feed).mkdir(parents=True)
        (input_dir / feed / "lines.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )
    return Folder(spark, input_dir)


def test_each_line_has_one_outcome_and_ingestion_is_idempotent(spark, export, tmp_path):
    lines = [*REJECTED_LINES, *ACCEPTED_LINES, "{}"]
    input_folder = write_feed_files(
        spark, tmp_path / "in", invoice_ledger=lines, unit_status_feed=[]
    )
    store = FeedStore(Folder(spark, tmp_path / "feeds"))
    for _ in range(2):
        store.take_in(input_folder)
    outcomes = collect_by_key(store.outcomes(), "outcome", "lines", "amount_paid")
    assert outcomes == {
        "malformed": (7, None),
        "bad_value": (3, None),
        "no_key": (3, None),
        "repeated": (1, None),
        "loaded": (2, 10.35),
    }
    assert sum(count for count, _ in outcomes.values()) == len(lines)
    quarantined = values(store.quarantine(), "feed", "line", "reason", "bad_columns")
    assert sorted(quarantined) == sorted(
        ("invoice_ledger", line, *REJECTED_LINES[line])
        for line in [*REJECTED_LINES, "{}"]
    )

    portfolio = store.supplied_to(export.portfolio())
    assert (
        portfolio.invoices.dtypes == export.portfolio().invoices.dtypes
        and portfolio.status_feed.collect() == []
    )
    invoices = collect_by_key(portfolio.invoices, "invoice_number", "lease_id", "state")
    assert invoices == {"A": (1, None), "a": (2**53 + 1, "é\n")}
    assert math.isnan(
        collect_by_key(portfolio.invoices, "invoice_number", "balance")["a"]
    )


def test_nothing_is_published_on_row_count_mismatch_or_missing_feeds(
    spark, tmp_path, monkeypatch
):
    store = FeedStore(Folder(spark, tmp_path / "feeds"))
    original_loaded = text_feeds._loaded
    with pytest.raises(FileNotFoundError, match="none of the folders"):
        store.take_in(Folder(spark, tmp_path))
    monkeypatch.setattr(
        text_feeds,
        "_loaded",
        lambda lines_df: original_loaded(lines_df).filter("copies = 1"),
    )
    with pytest.raises(OSError, match="changed while it was read"):
        store.take_in(
            write_feed_files(spark, tmp_path / "in", invoice_ledger=ACCEPTED_LINES)
        )
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        store.outcomes()


def test_rent_rolls_and_abstracts_prefer_ledger_feed_over_aggregated_invoices(
    spark, export, tmp_path
):
    export.letting(1, amount(100.0))
    export.deposit(1, refunds=[30.0])
    export.invoice(1, amount_paid=100.0, balance=5.0)
    ledger_totals = [
        {"lease_id": 1, "invoices": count, "amount_paid": 250.0 * count, "balance": 7.0}
        for count in (2, 1)
    ]
    input_folder = write_feed_files(
        spark, tmp_path / "in", lease_ledger=list(map(json.dumps, ledger_totals))
    )
    main(
        [
            "feed-intake",
            "--delivery",
            input_folder.path,
            "--output",
            str(tmp_path / "feeds"),
        ]
    )

    portfolio = FeedStore(Folder(spark, tmp_path / "feeds")).supplied_to(
        export.portfolio()
    )
    assert values(
        reports.DetailedRentRoll(portfolio, AS_OF).headings(), "deposit_held"
    ) == [470]
    assert values(
        reports.LeaseAbstract(portfolio, AS_OF).documents(),
        "ledger_paid",
        "ledger_balance",
    ) == [(500, 7)]
    path_args = [
        "--export",
        export.write(),
        "--feeds",
        str(tmp_path / "feeds"),
        "--output",
        str(tmp_path / "roll"),
    ]
    main(["report", "rent-roll", *path_args, "--company", "1", "--sections", "detail"])
    assert values(spark.read.parquet(f"{tmp_path}/roll/detail"), "deposit_held") == [
        470
    ]
