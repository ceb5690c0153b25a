"""Ingestion and validation of the accounting service's JSON Lines feeds.

No line is silently dropped or repaired. Each is assigned the first outcome that applies:

- `malformed`: the line is not exactly one complete JSON object;
- `bad_value`: a value does not match its column's type. Null and missing values are valid; unknown keys are ignored;
- `no_key`: the key column is null or empty;
- `repeated`: the line duplicates a loaded line in every column;
- `loaded`.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leaseframe.folders import Folder
from leaseframe.functions.numbers import round_to_cents, deterministic_sum
from leaseframe.session import run_concurrently
from leaseframe.sinks.publication import DatasetVersion, VersionedDataset
from leaseframe.sources.portfolio import Portfolio
from leaseframe.sources.schemas import FEED_SCHEMAS, LEASE_LEDGER, LEASE_LEDGER_SCHEMA

QUARANTINE = "quarantine"
FEED_KEYS = {
    "invoice_ledger": "invoice_number",
    "unit_status_feed": "name",
    LEASE_LEDGER: "lease_id",
}
_SCHEMAS = FEED_SCHEMAS | {LEASE_LEDGER: LEASE_LEDGER_SCHEMA}
# JSON has no numeric literals for these values, so they are encoded as strings.
_SPECIAL_NUMBERS = ("NaN", "Infinity", "-Infinity")


class FeedStore:
    """Stores loaded feeds as typed tables, plus quarantined lines. Each ingestion publishes a new version of all."""

    def __init__(self, folder: Folder):
        self._publication = VersionedDataset(folder)

    def take_in(self, delivery: Folder) -> None:
        """Ingest each feed that has a folder of text files under `delivery`, such as `<delivery>/invoice_ledger`.

        Input lines are counted as they are read. Nothing is published unless the stored counts reconcile with them.
        """
        spark = delivery.spark
        feeds = [feed for feed in FEED_KEYS if (delivery / feed).exists()]
        if not feeds:
            raise FileNotFoundError(
                f"{delivery.path} has none of the folders {list(FEED_KEYS)}"
            )
        lines_by_feed = {
            feed: validate_lines(spark.read.text((delivery / feed).path), feed)
            for feed in feeds
        }
        observation = Observation()
        count_exprs = (F.count_if(F.col("feed") == feed).alias(feed) for feed in feeds)
        all_lines_df = reduce(
            DataFrame.union, (df.drop("record") for df in lines_by_feed.values())
        ).observe(observation, *count_exprs)
        tables = {feed: _loaded(df) for feed, df in lines_by_feed.items()}
        tables[QUARANTINE] = all_lines_df.filter("reason IS NOT NULL")
        with self._publication.drafting() as draft:
            run_concurrently(
                spark, lambda name: draft.write(name, tables[name]), tables
            )
            stored_counts = dict.fromkeys(feeds, 0) | dict(
                _summarize_outcomes(draft).groupBy("feed").sum("lines").collect()
            )
            if stored_counts != observation.get:
                raise OSError(
                    f"{delivery.path} changed while it was read: {observation.get} lines, but {stored_counts} stored"
                )

    def outcomes(self) -> DataFrame:
        """Return the number of `lines` per `feed` and `outcome`, with total `amount_paid` for loaded ledger lines."""
        return _summarize_outcomes(self._publication.current())

    def quarantine(self) -> DataFrame:
        """Return each rejected raw `line` with its `feed`, rejection `reason` and `bad_columns`."""
        return self._publication.current().read(QUARANTINE)

    def supplied_to(self, portfolio: Portfolio) -> Portfolio:
        """Return the portfolio with its feeds replaced by the loaded ones."""
        version = self._publication.current()
        feed_dfs = {
            feed: version.read(feed).drop("copies")
            for feed in FEED_KEYS
            if feed in version.tables
        }
        return portfolio.replace(
            read=lambda table: (
                feed_dfs[table] if table in feed_dfs else portfolio.raw(table)
            ),
            supplied_ledger=feed_dfs.get(LEASE_LEDGER, portfolio.supplied_ledger),
        )


def validate_lines(text: DataFrame, feed: str) -> DataFrame:
    """Validate each text `value`, returning it as `line` with its `feed`, typed `record` and any rejection `reason`."""
    # The parser stops after the first value, so wrap the line in an array with a sentinel to detect trailing content.
    wrapped_json = F.try_parse_json(F.concat(F.lit("[["), "value", F.lit('],"end"]')))
    parsed_df = text.select(
        "value", F.when(F.is_valid_utf8("value"), wrapped_json).alias("json")
    )

    def extract(path: str, data_type: str = "variant") -> Column:
        return F.try_variant_get("json", f"${path}", data_type)

    schema = StructType.fromDDL(_SCHEMAS[feed])
    is_single_value = extract("[0][1]").isNull() & (extract("[1]", "string") == "end")
    is_object = is_single_value & extract("[0][0]", "map<string, variant>").isNotNull()
    record = F.struct(
        *(
            extract(f"[0][0].{field.name}", field.dataType.simpleString()).alias(
                field.name
            )
            for field in schema
        )
    )
    bad_columns = F.array_compact(
        F.array(
            *(
                F.when(~_matches_field_type(extract, field), field.name)
                for field in schema
            )
        )
    )
    typed_df = parsed_df.select(
        "value",
        is_object.alias("is_object"),
        record.alias("record"),
        bad_columns.alias("bad_columns"),
    )
    reason_sql = f"""CASE
        WHEN is_object IS NOT TRUE THEN 'malformed'
        WHEN size(bad_columns) > 0 THEN 'bad_value'
        WHEN coalesce(string(record.{FEED_KEYS[feed]}), '') = '' THEN 'no_key'
    END"""
    return typed_df.selectExpr(
        f"'{feed}' AS feed",
        f"{reason_sql} AS reason",
        "bad_columns",
        "value AS line",
        "record",
    )


def _matches_field_type(extract: Callable[..., Column], field: StructField) -> Column:
    """Check that a value is null or of the field's type; return null if it is missing. Ids like 12.0 are accepted."""
    path = f"[0][0].{field.name}"
    variant_type = F.substring_index(F.schema_of_variant(extract(path)), "(", 1)
    is_number = variant_type.isin("BIGINT", "DECIMAL", "DOUBLE")
    return (variant_type == "VOID") | {
        "string": variant_type == "STRING",
        "boolean": variant_type == "BOOLEAN",
        "double": is_number | extract(path, "string").isin(*_SPECIAL_NUMBERS),
        "bigint": is_number
        & extract(path, "bigint").eqNullSafe(extract(path, "double")),
    }[field.dataType.simpleString()]


def _loaded(lines: DataFrame) -> DataFrame:
    valid_df = lines.filter("reason IS NULL").select("record.*")
    return valid_df.groupBy(*valid_df.columns).agg(F.count("*").alias("copies"))


def _summarize_outcomes(version: DatasetVersion) -> DataFrame:
    def summarize_accepted(feed: str) -> DataFrame:
        df = version.read(feed)
        total_paid = round_to_cents(
            deterministic_sum(
                "amount_paid" if "amount_paid" in df.columns else F.lit(None)
            )
        )
        totals_df = df.select(
            F.count("*").alias("loaded"),
            F.sum("copies").alias("copies"),
            total_paid.alias("paid"),
        )
        return totals_df.selectExpr(
            f"'{feed}'",
            "stack(2, 'loaded', loaded, paid, 'repeated', copies - loaded, NULL)",
        )

    rejected_df = (
        version.read(QUARANTINE)
        .groupBy("feed", "reason")
        .count()
        .withColumn("paid", F.lit(None))
    )
    counts_df = reduce(
        DataFrame.union,
        (summarize_accepted(feed) for feed in FEED_KEYS if feed in version.tables),
        rejected_df,
    )
    return counts_df.toDF("feed", "outcome", "lines", "amount_paid").filter("lines > 0")
