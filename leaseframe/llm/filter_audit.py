"""Measure what each filter in a cleaning pipeline removes, under every possible filter order.

The texts are scanned once. Each document is reduced to a bitmask of the filters it fails, and each part of the corpus
to a count per bitmask. These counts determine the metrics for every edge in the lattice of filter orders. Weighting
each edge by the number of orders that pass through it gives each filter's Shapley value, and the metrics for any
individual order come from the same edges.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.llm.order_lattice import OrderLattice
from leaseframe.llm.tasks import document_id_columns, text_column
from leaseframe.operators.joins import splittable_join

MAX_FILTERS = 12
MAX_ENUMERATED_ORDERS = 50_000


class ExactDuplicateFilter:
    """Filter that rejects a document if one with a smaller `doc_id`, in any part of the corpus, has the same text."""


@dataclass(frozen=True)
class FilterAudit:
    """Audits named `filters`, each either a predicate that is true for failing documents or `ExactDuplicateFilter()`.

    Metrics are grouped by `part`: the value of `part_column` cast to a string, with null as the empty string. Each
    entry in `losses` is a predicate on a labels table, and counts the removed documents with at least one matching
    label row. Each pair of names in `precedence` excludes the orders in which the second filter runs before the first.

    Null text is treated as empty, and a document passes a predicate that evaluates to null. Texts are compared by
    SHA-256 digest. Every row is a document, so repeated rows are each counted, but rows with the same ID are not
    duplicates of each other. A row with a null ID has no label and is excluded from duplicate detection. Empty input
    produces an empty result. Columns that no predicate references are ignored.
    """

    filters: Mapping[str, Column | ExactDuplicateFilter]
    part_column: str = "lang"
    losses: Mapping[str, Column] = field(default_factory=dict)
    precedence: Sequence[tuple[str, str]] = ()

    def __post_init__(self) -> None:
        if not 1 <= len(self.filters) <= MAX_FILTERS:
            raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
        if unknown := {name for pair in self.precedence for name in pair} - set(
            self.filters
        ):
            raise ValueError(
                f"precedence names filters that do not exist: {sorted(unknown)}"
            )

    @cached_property
    def lattice(self) -> OrderLattice:
        """The lattice of filter orders allowed by `precedence`."""
        bits = {name: 1 << index for index, name in enumerate(self.filters)}
        return OrderLattice(
            [
                sum(
                    {bits[before] for before, after in self.precedence if after == name}
                )
                for name in bits
            ]
        )

    def steps(
        self, docs: DataFrame, labels: DataFrame | None = None, separator: str = ""
    ) -> DataFrame:
        """Return one row per `part`, `filter_order` and 1-based `step`, with the step's `filter` and document counts.

        `kept` counts the documents remaining after the step and `removed` those it drops; each loss column counts the
        dropped documents that match that loss. `redundant` counts documents that fail this filter but were dropped
        earlier, and `unique_fails` those that fail only this filter. `shapley` is the filter's `removed` summed over
        all orders.
        """
        if self.lattice.orders > MAX_ENUMERATED_ORDERS:
            raise ValueError(
                f"{self.lattice.orders} orders are too many to list; `contributions` sums them instead"
            )
        names = list(self.filters)
        steps_by_edge = {edge: [] for edge in self.lattice.edges}
        for path in self.lattice.paths():
            order = separator.join(names[edge.filter] for edge in path)
            for step, edge in enumerate(path, 1):
                steps_by_edge[edge].append({"filter_order": order, "step": step})
        steps_lookup = _nested_literal(
            list(steps_by_edge.values()),
            "array<array<struct<filter_order: string, step: int>>>",
        )
        shapley = F.sum(F.col("orders") * F.col("removed")).over(
            Window.partitionBy("part", "filter")
        )
        edges = self._edges(self.patterns(docs, labels)).withColumn("shapley", shapley)
        output_cols = (
            "filter",
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *self.losses,
            "shapley",
        )
        return edges.select("part", F.inline(steps_lookup[F.col("edge")]), *output_cols)

    def contributions(
        self, docs: DataFrame, labels: DataFrame | None = None
    ) -> DataFrame:
        """Return the Shapley values (means over all orders) of `removed` and each loss, per `part` and `filter`."""
        means = (
            F.sum(F.col("orders") * F.col(name)) / self.lattice.orders
            for name in ("removed", *self.losses)
        )
        shapley_values = (
            self._edges(self.patterns(docs, labels))
            .groupBy("part", "filter")
            .agg(*means)
        )
        return shapley_values.toDF("part", "filter", "removed", *self.losses)

    def patterns(self, docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
        """Count all `documents` and those matching each loss, per `part` and bitmask of `failed` filters."""
        evaluated = self._judged(docs)
        if self.losses:
            if labels is None:
                raise ValueError("losses need a table of labels")
            loss_flags = labels.groupBy(*document_id_columns()).agg(
                *(F.bool_or(cond).alias(name) for name, cond in self.losses.items())
            )
            evaluated = splittable_join(evaluated, loss_flags, ["doc_id"], "left")
        loss_counts = (F.count_if(name).alias(name) for name in self.losses)
        return evaluated.groupBy("part", "failed").agg(
            F.count("*").alias("documents"), *loss_counts
        )

    def _judged(self, docs: DataFrame) -> DataFrame:
        """Evaluate the filters, returning each document's `doc_id`, `part` and bitmask of `failed` filters."""
        filters_by_bit = {
            1 << index: rule for index, rule in enumerate(self.filters.values())
        }
        dedup_mask = sum(
            bit
            for bit, rule in filters_by_bit.items()
            if isinstance(rule, ExactDuplicateFilter)
        )
        predicate_bits = (
            rule.eqNullSafe(True).cast("int") * bit
            for bit, rule in filters_by_bit.items()
            if not bit & dedup_mask
        )
        evaluated = docs.withColumn(
            "text", F.coalesce(text_column(), F.lit(""))
        ).select(
            *document_id_columns(),
            F.coalesce(F.col(self.part_column).cast("string"), F.lit("")).alias("part"),
            reduce(operator.add, predicate_bits, F.lit(0)).alias("failed"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
        if not dedup_mask:
            return evaluated.drop("digest")
        evaluated = materialize(evaluated, "verdicts")
        id_ranges = evaluated.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        with_first_id = splittable_join(
            evaluated, id_ranges.filter("first < last"), ["digest"], "left"
        )
        return with_first_id.selectExpr(
            "doc_id", "part", f"failed | if(doc_id > first, {dedup_mask}, 0) AS failed"
        )

    def _edges(self, patterns: DataFrame) -> DataFrame:
        """Aggregate metrics per `part` and lattice `edge`, with its `filter` and the number of `orders` that use it."""
        names = list(self.filters)
        edges = [
            {
                "state": edge.state,
                "bit": 1 << edge.filter,
                "filter": names[edge.filter],
                "orders": num_orders,
            }
            for edge, num_orders in zip(
                self.lattice.edges, map(self.lattice.orders_through, self.lattice.edges)
            )
        ]
        edges_literal = _nested_literal(
            edges, "array<struct<state: int, bit: int, filter: string, orders: long>>"
        )
        exploded = patterns.select(
            "*", F.posexplode(edges_literal).alias("edge", "step")
        ).select("*", "step.*")
        passes_previous = F.expr("failed & state = 0")
        fails = F.expr("failed & bit <> 0")

        def sum_if(column: str, condition: Column) -> Column:
            return F.sum(F.when(condition, F.col(column)).otherwise(0))

        return exploded.groupBy("part", "edge", "filter", "orders").agg(
            sum_if("documents", passes_previous & ~fails).alias("kept"),
            sum_if("documents", passes_previous & fails).alias("removed"),
            sum_if("documents", ~passes_previous & fails).alias("redundant"),
            sum_if("documents", F.expr("failed = bit")).alias("unique_fails"),
            *(
                sum_if(name, passes_previous & fails).alias(name)
                for name in self.losses
            ),
        )


def is_too_short(min_words: int) -> Column:
    """True for texts with fewer than `min_words` words, split on ASCII whitespace."""
    return F.array_size(_words()) < min_words


def is_too_repetitive(min_percent: int) -> Column:
    """True for texts whose percentage of distinct words is below `min_percent`. Case-sensitive."""
    num_distinct, num_words = (
        F.array_size(words).cast("long")
        for words in (F.array_distinct(_words()), _words())
    )
    return 100 * num_distinct < min_percent * num_words


def has_too_many_capitals(max_percent: int) -> Column:
    """True for texts in which more than `max_percent` percent of the characters are uppercase A-Z."""
    return 100 * F.regexp_count("text", F.lit("[A-Z]")).cast(
        "long"
    ) > max_percent * F.length("text").cast("long")


def contains_any(characters: str) -> Column:
    """True for texts that contain any of `characters`."""
    return reduce(operator.or_, map(F.col("text").contains, characters), F.lit(False))


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal column. Encoding it as JSON keeps it to a single query plan node, regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), schema)
