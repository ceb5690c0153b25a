"""File exports for downstream systems and users."""

from pyspark.sql import DataFrame

from leaseframe.analytics.audits import find_integrity_violations
from leaseframe.folders import Folder
from leaseframe.reports import AccountStatements, AnnualBudget, LeaseAbstract
from leaseframe.sinks.files import write_and_read_back
from leaseframe.sinks.publication import VersionedDataset
from leaseframe.sources.portfolio import Portfolio


def export_budget(budget: AnnualBudget, output: Folder) -> DataFrame:
    """Publish the `lines` table together with per-company CSV files under `import`, and return the lines.

    The accounting system loads the files listed in the published version, so it never sees a partial export. Rerunning
    the same budget into the same folder completes an interrupted export and leaves a completed one unchanged.
    """
    output.reserve_for_choices(budget.choices())
    dataset = VersionedDataset(output)
    if not dataset.latest():
        with dataset.drafting() as draft:
            draft.write("lines", budget.lines())
            draft.write(
                "import",
                budget.import_rows(draft.read("lines")),
                "csv",
                split_by="company_relation_id",
            )
    return dataset.current().read("lines")


def export_statements(statements: AccountStatements, output: Folder) -> DataFrame:
    """Publish the `statements` table, with its files sorted by lease and line order, and return it."""
    with VersionedDataset(output).drafting() as draft:
        draft.write("statements", statements.lines(), order=statements.order())
    return draft.read("statements")


def export_abstracts(
    abstract: LeaseAbstract, output: Folder, file_format: str = "parquet"
) -> DataFrame:
    """Write one document per lease to `<output>/documents`, as nested rows or JSON Lines, and return them."""
    return write_and_read_back(abstract.documents(), output / "documents", file_format)


def export_findings(portfolio: Portfolio, output: Folder) -> DataFrame:
    """Write the integrity violations to `<output>/findings`, partitioned by rule, and return them."""
    return write_and_read_back(
        find_integrity_violations(portfolio), output / "findings", split_by=["rule"]
    )
