"""User-selected report filters: the portfolio scope and lists of allowed values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName, as_column

TextFilter = Sequence[str | None] | None
FlagFilter = Sequence[bool] | None


def matches_filter(
    column: ColumnOrName, allowed_values: TextFilter | FlagFilter
) -> Column:
    """Return a predicate that is true where `column` is in `allowed_values`.

    Passing None disables the filter, and an empty list matches nothing. A None inside the list matches nulls.
    """
    if allowed_values is None:
        return F.lit(True)
    if isinstance(allowed_values, str):
        raise TypeError(f"expected a list of values, got the text {allowed_values!r}")
    column = as_column(column)
    non_null_values = [value for value in allowed_values if value is not None]
    is_allowed = column.isin(non_null_values) if non_null_values else F.lit(False)
    return is_allowed | column.isNull() if None in allowed_values else is_allowed


@dataclass(frozen=True)
class Scope:
    """The properties that a report covers. Defaults to all properties of all companies.

    Properties are selected by name. `entities`, `property_types` and `active_only` act as cascading filters on the
    selectable names, so a property that shares its name with a selected one is also in scope.
    """

    company_id: int | None = None
    property_names: TextFilter = None
    entities: TextFilter = None
    property_types: TextFilter = None
    active_only: bool = False

    def select(self, properties_df: DataFrame) -> DataFrame:
        """Return the company's properties that match a selected name."""
        return self._named(
            properties_df, ["company_relation_id", "property_name"]
        ).filter(self.owned())

    def namesakes(self, properties_df: DataFrame) -> DataFrame:
        """Return the properties that match a selected name, across all companies."""
        return self._named(properties_df, ["property_name"])

    def narrow(self, df: DataFrame, join_key: str, scoped_df: DataFrame) -> DataFrame:
        """Semi-join a large table to the keys of `scoped_df`, so a single-company run processes only its own rows.

        This is only an optimization and must not be relied on for correctness. It is a no-op for an unfiltered scope.
        """
        return (
            df
            if self == UNFILTERED_SCOPE
            else df.join(scoped_df.select(join_key).distinct(), join_key, "semi")
        )

    def owned(self) -> Column:
        """Return a predicate matching the company's properties, or all properties if no company is set."""
        return (
            F.lit(True)
            if self.company_id is None
            else F.col("company_relation_id") == self.company_id
        )

    def on_offer(self) -> Column:
        """Return a predicate matching the properties whose names are selectable under the cascading filters."""
        matches_status = matches_filter(
            "property_status", ["Active"] if self.active_only else None
        )
        return (
            self.owned()
            & matches_status
            & matches_filter("entity_id", self.entities)
            & matches_filter("property_type", self.property_types)
        )

    def _named(self, properties_df: DataFrame, join_keys: list[str]) -> DataFrame:
        matched_df = properties_df.filter(
            matches_filter("property_name", self.property_names)
        )
        if (
            self.entities is None
            and self.property_types is None
            and not self.active_only
        ):
            return matched_df
        return matched_df.join(
            properties_df.filter(self.on_offer()).select(*join_keys).distinct(),
            join_keys,
            "semi",
        )


UNFILTERED_SCOPE = Scope()
