"""A persisted rent roll snapshot that is updated incrementally for each reporting date."""

from pyspark.sql import DataFrame

from leaseframe.folders import Folder
from leaseframe.functions.numbers import round_to_cents
from leaseframe.reports import RentRoll
from leaseframe.sinks.keyed_table import IS_REMOVED, KeyedTable

_MERGE_KEYS = ["unit_id", "lease_id"]


class RentRollSnapshot:
    """Annual rent per unit and lease, as of the most recently merged rent roll."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(
            folder, "unit_id bigint, lease_id bigint, annual_rent double", _MERGE_KEYS
        )

    def merge(self, rent_roll: RentRoll) -> DataFrame:
        """Upsert and delete rows so the table matches `rent_roll`, and return the change type of each tenancy.

        Only changed rows are written, in a single atomic commit. Merging the same rent roll again produces no
        changes.
        """
        previous_snapshot = self.table.read()
        new_rents = rent_roll.tenancies().select(
            *_MERGE_KEYS, round_to_cents("annual_rent").alias("annual_rent")
        )
        changes = _diff_snapshots(previous_snapshot, new_rents).filter(
            "change <> 'unchanged'"
        )
        self.table.commit(
            changes.selectExpr(
                *_MERGE_KEYS,
                "new_rent AS annual_rent",
                f"change = 'ended' AS {IS_REMOVED}",
            ),
            version=max(self.table.versions(), default=0) + 1,
        )
        return _diff_snapshots(previous_snapshot, self.table.read())

    def changes_since(self, version: int) -> DataFrame:
        """Return the change type of each tenancy between the given version and the current one."""
        return _diff_snapshots(self.table.read(version), self.table.read())


def _diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_df = old_df.withColumnRenamed("annual_rent", "old_rent")
    new_df = new_df.withColumnRenamed("annual_rent", "new_rent")
    return old_df.join(new_df, _MERGE_KEYS, "full").selectExpr(
        "*",
        """CASE
            WHEN old_rent IS NULL THEN 'added'
            WHEN new_rent IS NULL THEN 'ended'
            WHEN old_rent <> new_rent THEN 'changed'
            ELSE 'unchanged'
        END AS change""",
    )
