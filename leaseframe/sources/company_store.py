"""Shard the export by company, so that a company's reports read only its own files.

Partitioning by owner alone would lose rows: a lease may include another company's unit, and a chain may be a tenant of
many companies. A company's *shard* therefore contains every row its reports can reference, including soft-deleted rows:

- its properties with their units and expenses, and its rows in the status feed;
- the leases of those properties, and leases tied to those units by a *link* (lease unit, charge, deposit or clause);
- the links of those leases and units, the charges' amounts, and the leases' sales, tiers, invoices and payments;
- the ledger rows and tenants referenced by those leases and deposits;
- the units referenced by links and the properties referenced by units and leases, which are not traversed further.

A row appears once in each shard that references it. Unreferenced rows go to the null company's shard.

Most companies are small, so writing one file per table for each would cause a small-files problem. Only large shards
get a partition in every table. The rest are *packed*: all of a shard's tables go in one partition, usually a single
file, with one struct column per table. No file contains rows from more than one shard.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.folders import Folder, materialize, materialize_partitioned
from leaseframe.functions.columns import is_true
from leaseframe.operators.joins import semi_join, splittable_join
from leaseframe.session import run_concurrently, using_settings
from leaseframe.sinks.publication import VersionedDataset
from leaseframe.sources.portfolio import Portfolio
from leaseframe.sources.schemas import SCHEMAS
from leaseframe.sources.staging import TableReader

SHARD_COLUMN = "share"
_IS_LARGE_COLUMN = "share_is_large"
_PACKED = "packed"
_LARGE_SHARD_MIN_LEASES = 2000
_MAX_LARGE_SHARDS = 1000
_LEASE_LINK_TABLES = (
    "lease_units",
    "lease_recurring_charges",
    "lease_deposits",
    "lease_options",
)
_LEASE_CHILD_TABLES = (
    "sales_entry",
    "percentage_rent_tiers",
    "rent_invoices",
    "rent_payments",
)
# Shuffle files are not reused across writes, and would otherwise accumulate until the driver runs garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each task writes one file for large shards and one for small shards. It only sorts if it reaches this many open files.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
# Only the DataSource V2 Parquet reader can push counts down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class CompanyStore:
    """The 16 export tables, partitioned by shard. Each build atomically publishes a new version."""

    def __init__(self, folder: Folder):
        self._publication = VersionedDataset(folder)

    def build(self, portfolio: Portfolio) -> None:
        """Write all shards, leaving values unchanged. A large shard is written by multiple tasks."""
        with using_settings(self._publication.folder.spark, _SHUFFLE_CLEANUP_SETTINGS):
            self._publish(portfolio)

    def portfolio(self, company_id: int | None) -> Portfolio:
        """Return a company's shard of the current version. Reports on it must be scoped to that company."""
        version = self._publication.current()
        if _PACKED in version.tables and version.files(_PACKED, parts=[company_id]):
            packed_df = version.read(_PACKED, parts=[company_id])
            return Portfolio(
                lambda table: packed_df.filter(F.col("table_name") == table).select(
                    f"{table}.*"
                )
            )
        return Portfolio(
            lambda table: version.read(table, parts=[company_id]).drop(SHARD_COLUMN)
        )

    def row_counts(self) -> DataFrame:
        """Return the `row_count` for each `company_relation_id` and `table_name` that has stored rows.

        Each file of a large shard holds a single table, so its count comes from the footer. Only packed rows are scanned.
        """
        version = self._publication.current()
        spark = version.folder.spark

        def count_rows(name: str) -> DataFrame:
            if name == _PACKED:
                return version.read(name).groupBy(SHARD_COLUMN, "table_name").count()
            return (
                version.read(name)
                .groupBy(SHARD_COLUMN)
                .count()
                .select(SHARD_COLUMN, F.lit(name), "count")
            )

        # The settings apply at execution time, so materialize the counts while they are active.
        with using_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            counts_df = reduce(
                DataFrame.union, run_concurrently(spark, count_rows, version.tables)
            )
            return materialize(
                counts_df.toDF("company_relation_id", "table_name", "row_count"),
                "row-counts",
            )

    def _publish(self, portfolio: Portfolio) -> None:
        spark = self._publication.folder.spark
        tables = assign_shards(portfolio.raw)
        small_shard_dfs = {
            table: df.filter(~F.col(_IS_LARGE_COLUMN)).drop(_IS_LARGE_COLUMN)
            for table, df in tables.items()
        }
        large_shard_dfs = {
            table: df.filter(F.col(_IS_LARGE_COLUMN)).drop(_IS_LARGE_COLUMN)
            for table, df in tables.items()
        }
        output_dfs = {_PACKED: _pack_tables(small_shard_dfs)} | large_shard_dfs
        with self._publication.drafting() as draft:
            run_concurrently(
                spark,
                lambda name: draft.write(name, output_dfs[name], split_by=SHARD_COLUMN),
                output_dfs,
            )


def assign_shards(read: TableReader) -> dict[str, DataFrame]:
    """Add `share` and `share_is_large` columns to every table, replicating each row once per shard it belongs to.

    Only narrow (key, shard) mappings are precomputed. Each table goes through a single join to a mapping, in which a hot
    key can be split. The result is materialized, partitioned into large and small shards, and its foreign keys are
    read from that copy.
    """
    owners_df = (
        read("properties")
        .selectExpr("id AS property_id", f"company_relation_id AS {SHARD_COLUMN}")
        .dropna()
    )
    owned_units_df = _materialize_shard_mapping(
        _join_shards(read("units"), owners_df), "id", "unit_id"
    )
    links_df = _union_all(
        read(table).select("lease_id", "unit_id") for table in _LEASE_LINK_TABLES
    ).distinct()
    link_owners_df = materialize(_join_shards(links_df, owned_units_df), "links")
    linked_leases_df = semi_join(
        link_owners_df.select("lease_id", SHARD_COLUMN),
        read("leases").selectExpr("id AS lease_id"),
        ["lease_id"],
    )
    lease_shards_df = _materialize_shard_mapping(
        linked_leases_df.union(
            _join_shards(read("leases"), owners_df).select("id", SHARD_COLUMN)
        ),
        "lease_id",
    )
    # Lease counts determine which shards are large, so leases are materialized first, without partitioning.
    leases_df = materialize(
        _join_shards(
            read("leases"), lease_shards_df.withColumnRenamed("lease_id", "id")
        ),
        "shared-rows",
    )
    is_large = is_true(F.col(SHARD_COLUMN).isin(_find_large_shards(leases_df))).alias(
        _IS_LARGE_COLUMN
    )
    spark = leases_df.sparkSession
    tables = {
        "leases": leases_df.select(*read("leases").columns, SHARD_COLUMN, is_large)
    }

    def materialize_tables(joined_dfs: dict[str, DataFrame]) -> None:
        flagged_dfs = [
            df.select(*read(table).columns, SHARD_COLUMN, is_large)
            for table, df in joined_dfs.items()
        ]
        # Run one job per table. A single job would hold the broadcasts of all joins in memory at once.
        with using_settings(spark, _CONCURRENT_WRITER_SETTINGS):
            materialized_dfs = run_concurrently(
                spark,
                lambda df: materialize_partitioned(df, "shared-rows", _IS_LARGE_COLUMN),
                flagged_dfs,
            )
        tables.update(zip(joined_dfs, materialized_dfs))

    def get_referenced_ids(table: str, foreign_key: str) -> DataFrame:
        return tables[table].select(F.col(foreign_key).alias("id"), SHARD_COLUMN)

    direct_dfs = {
        table: _join_shards(read(table), lease_shards_df)
        for table in _LEASE_CHILD_TABLES
    }
    # A lease is already in the shard of each of its units' owners, so fall back to the unit only for links with no lease.
    sharded_links_df = _join_shards(
        link_owners_df.withColumnRenamed(SHARD_COLUMN, "owner"), lease_shards_df
    ).withColumn(SHARD_COLUMN, F.coalesce(SHARD_COLUMN, "owner"))
    # Wrap the ids in a struct to make the composite join key null-safe.
    link_key = F.struct("lease_id", "unit_id").alias("link")
    link_shards_df = materialize(
        sharded_links_df.select(link_key, SHARD_COLUMN), "link-shares"
    )
    direct_dfs |= {
        table: _join_shards(read(table).select("*", link_key), link_shards_df)
        for table in _LEASE_LINK_TABLES
    }
    referenced_units_df = link_shards_df.select("link.unit_id", SHARD_COLUMN)
    direct_dfs |= {
        "units": _join_shards(
            read("units"),
            _distinct_non_null(
                owned_units_df.union(referenced_units_df).toDF("id", SHARD_COLUMN)
            ),
        ),
        "operating_expenses": _join_shards(read("operating_expenses"), owners_df),
        "unit_status_feed": read("unit_status_feed").withColumn(
            SHARD_COLUMN, F.col("company_relation_id")
        ),
    }
    materialize_tables(direct_dfs)

    tenant_shards_df = get_referenced_ids("leases", "primary_tenant_id").union(
        get_referenced_ids("lease_deposits", "tenant_id")
    )
    charge_shards_df = tables["lease_recurring_charges"].selectExpr(
        "id AS recurring_charge_id", SHARD_COLUMN
    )
    property_shards_df = _union_all(
        [
            get_referenced_ids("units", "property_id"),
            get_referenced_ids("leases", "property_id"),
            owners_df,
        ]
    )
    indirect_dfs = {
        "lease_recurring_charge_amounts": _join_shards(
            read("lease_recurring_charge_amounts"), charge_shards_df
        ),
        "invoice_ledger": _assign_ledger_shards(
            read("invoice_ledger"), lease_shards_df, tables["lease_deposits"]
        ),
        "tenants": _join_shards(read("tenants"), _distinct_non_null(tenant_shards_df)),
        "properties": _join_shards(
            read("properties"), _distinct_non_null(property_shards_df)
        ),
    }
    materialize_tables(indirect_dfs)
    return tables


def _find_large_shards(leases_df: DataFrame) -> list[int]:
    """Return the shard with the most leases, plus the next largest that are big enough to justify a file per table."""
    counts_df = (
        leases_df.filter(F.col(SHARD_COLUMN).isNotNull()).groupBy(SHARD_COLUMN).count()
    )
    largest_shards = counts_df.orderBy(F.desc("count"), SHARD_COLUMN).take(
        _MAX_LARGE_SHARDS
    )
    return [
        shard
        for rank, (shard, lease_count) in enumerate(largest_shards)
        if rank == 0 or lease_count >= _LARGE_SHARD_MIN_LEASES
    ]


def _pack_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union all tables. Each row has `share`, `table_name`, and its values in a struct column named after its table."""
    struct_dfs = (
        df.select(
            SHARD_COLUMN,
            F.lit(table).alias("table_name"),
            F.struct(*df.drop(SHARD_COLUMN).columns).alias(table),
        )
        for table, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def _assign_ledger_shards(
    ledger_df: DataFrame, lease_shards_df: DataFrame, deposits_df: DataFrame
) -> DataFrame:
    """Assign ledger rows to shards by lease id or invoice number, using a struct of both as a null-safe join key."""
    keyed_df = ledger_df.withColumn(
        "ledger_key", F.struct("lease_id", "invoice_number")
    )
    keys_df = keyed_df.select("ledger_key", "lease_id", "invoice_number").distinct()
    mapping_dfs = (
        lease_shards_df,
        _distinct_non_null(deposits_df.select("invoice_number", SHARD_COLUMN)),
    )
    return _join_shards(
        keyed_df,
        _distinct_non_null(
            _union_all(
                _join_shards(keys_df, mapping_df).select("ledger_key", SHARD_COLUMN)
                for mapping_df in mapping_dfs
            )
        ),
    )


def _join_shards(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Left join `df` to a distinct (key, shard) mapping. Unmatched rows appear once, with a null shard."""
    return splittable_join(df, mapping_df, mapping_df.columns[:1], "left")


def _materialize_shard_mapping(
    df: DataFrame, key: str, key_alias: str | None = None
) -> DataFrame:
    return materialize(
        _distinct_non_null(df.select(F.col(key).alias(key_alias or key), SHARD_COLUMN)),
        "shares",
    )


def _distinct_non_null(df: DataFrame) -> DataFrame:
    return df.dropna().distinct()


_union_all = partial(reduce, DataFrame.union)
