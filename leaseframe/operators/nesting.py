"""Nest child rows as sorted arrays in one row per parent."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort key expression per data type. Nulls map to the type's maximum value; valid UTF-8 never contains the byte FF.
_NULLS_LAST_TEMPLATES = {
    "bigint": "coalesce({}, 9223372036854775807)",
    "int": "coalesce({}, 2147483647)",
    "date": "coalesce(unix_date({}), 2147483647)",
    "double": "coalesce({}, double('NaN'))",
    "string": "coalesce(binary({}), X'FF')",
}


class NestedListSpec(NamedTuple):
    """The struct `fields` of a nested array, and the subset to `order` it by (ascending, nulls last)."""

    fields: Sequence[str]
    order: Sequence[str]


def nest_children(
    parents: DataFrame,
    key: str,
    children: Mapping[str, DataFrame],
    specs: Mapping[str, NestedListSpec],
    required: str | None = None,
) -> DataFrame:
    """Add one sorted array per child type to each parent. Parents with no child of the `required` type are dropped.

    A child with a `copies` column is replicated that many times, but only after sorting. All child types are unioned
    and aggregated in one shuffle, which avoids fan-out between arrays and sorting whole documents for a join. Child
    types given the same DataFrame share its rows. Each entry stays packed in a struct behind a short sort key.
    """

    def build_sortable_struct(name: str) -> str:
        types, (fields, order) = dict(children[name].dtypes), specs[name]
        sort_key = [
            _NULLS_LAST_TEMPLATES[types[field]].format(field) for field in order
        ]
        entry = [
            f"struct({', '.join(fields)}) AS entry",
            *["int(copies) AS copies"] * ("copies" in types),
        ]
        return f"struct({', '.join(sort_key + entry)})"

    def align_schema(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        return df.selectExpr(
            key,
            *(
                f"{exprs.get(name, 'NULL')} AS {name}"
                for name in ("_parent", *children)
            ),
        )

    def expand_entries(name: str) -> Column:
        items = F.col(f"{name}.entry")
        copies = F.col(f"{name}.copies")
        if "copies" not in children[name].columns:
            return items
        return F.when(
            F.array_max(copies) > 1,
            F.flatten(F.zip_with(items, copies, F.array_repeat)),
        ).otherwise(items)

    child_dfs = [
        align_schema(
            df,
            {
                name: build_sortable_struct(name)
                for name in children
                if children[name] is df
            },
        )
        for df in dict.fromkeys(children.values())
    ]
    parent_fields = ", ".join(name for name in parents.columns if name != key)
    array_aggs = (F.sort_array(F.collect_list(name)).alias(name) for name in children)
    return (
        reduce(
            DataFrame.union,
            child_dfs,
            align_schema(parents, {"_parent": f"struct({parent_fields})"}),
        )
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.any_value("_parent", True).alias("_parent"), *array_aggs)
        .filter(
            f"_parent IS NOT NULL AND size({required}) > 0"
            if required
            else "_parent IS NOT NULL"
        )
        .select(
            key, "_parent.*", *(expand_entries(name).alias(name) for name in children)
        )
    )


def with_distinct_values(
    parents: DataFrame, children: DataFrame, key: str, name: str, value_col: str
) -> DataFrame:
    """Add the column `name`, a sorted array of the distinct non-null `value_col` values of each parent's children."""
    value_sets = (
        children.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.collect_set(value_col).alias(name))
    )
    return parents.join(value_sets, key, "left").withColumn(
        name, sorted_distinct(F.col(name))
    )


def sorted_distinct(values: Column) -> Column:
    """Return the distinct non-null values of an array in ascending order. A null array yields an empty one."""
    return F.coalesce(
        F.sort_array(F.array_distinct(F.array_compact(values))), F.array()
    )


def select_struct_fields(array_col: str, fields: Sequence[str]) -> Column:
    """Project an array of structs to the given fields."""
    return F.expr(
        f"arrays_zip({', '.join(f'{array_col}.{field}' for field in fields)})"
    )
