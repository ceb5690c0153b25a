"""Tests for reading source tables and building staging views."""

from functools import partial

import pytest

from leaseframe import Portfolio
from leaseframe.sources.schemas import SCHEMAS
from leaseframe.sources.staging import VIEWS
from tests.building import DELETED_AT, create_df
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_dicts,
    values,
)
from tests.flattening import flat_table


def test_views_exclude_soft_deleted_rows_but_keep_their_children(spark, export):
    export.unit(
        1,
        floorplan=None,
        utilities=[{"name": "Gas"}, {"name": "Steam", "deleted_at": DELETED_AT}],
    )
    export.unit(2, deleted_at=DELETED_AT, utilities=[{"name": "Water"}])
    export.portfolio().staging.publish()

    assert values(spark.table("stg_units"), "unit_id", "unit_name", "floor_plan") == [
        (1, "U1", " ")
    ]
    assert sorted(
        values(spark.table("stg_unit_utilities"), "unit_id", "utility_name")
    ) == [(1, "Gas"), (2, "Water")]

    export.unit(3)
    export.portfolio().staging.publish()
    assert sorted(values(spark.table("stg_units"), "unit_id")) == [1, 3]


def test_row_counts_include_empty_views(export):
    export.tenant(2, deleted_at=DELETED_AT)
    counts = {
        name: tuple(row_counts)
        for name, *row_counts in export.portfolio().staging.counts().collect()
    }
    non_empty_counts = {
        "stg_properties": (1, 1, 0),
        "stg_property_charge_controls": (2, 2, 0),
        "stg_tenants": (2, 1, 1),
    }
    assert counts == dict.fromkeys(VIEWS, (0, 0, 0)) | non_empty_counts
    assert len(counts) == 23


def test_scan_uses_predicate_pushdown_and_column_pruning(export):
    plan = get_physical_plan(
        export.portfolio().leases.filter("status = 'current'").select("lease_id")
    )
    assert (
        "PushedFilters: [IsNotNull(status), IsNull(deleted_at), EqualTo(status,current)]"
        in plan
    )
    assert (
        "ReadSchema: struct<id:bigint,status:string,deleted_at:timestamp_ntz>" in plan
    )


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_other_file_formats_return_same_rows(
    spark, rough_export, tmp_path, file_format
):
    original = Portfolio.from_export(spark, rough_export)
    original.raw("leases").write.format(file_format).save(
        f"{tmp_path}/leases.{file_format}"
    )
    assert_same_rows(
        collect_dicts(Portfolio.from_export(spark, str(tmp_path), file_format).leases),
        collect_dicts(original.leases),
    )


def test_nesting_flat_application_tables_reproduces_export(spark, sample_exports):
    exported = Portfolio.from_export(spark, str(sample_exports / "sf0.001"))

    def normalize(value):
        if isinstance(value, list):
            return sorted(map(normalize, value), key=repr) or None
        return (
            {name: normalize(item) for name, item in value.items()}
            if isinstance(value, dict)
            else value
        )

    nested = Portfolio.from_application(partial(flat_table, exported))
    for table in SCHEMAS:
        assert normalize(collect_dicts(nested.raw(table))) == normalize(
            collect_dicts(exported.raw(table))
        ), table


def test_flat_tables_keep_orphaned_child_rows(spark):
    rows = [
        (1, "Gas", None, None),
        (404, "Water", None, None),
        (None, "Steam", None, None),
        (1, "Oil", None, DELETED_AT),
    ]
    utilities_df = create_df(
        spark,
        "unitId int, name string, description string, deleted_at timestamp_ntz",
        rows,
    )
    staged_df = Portfolio.from_application(
        {"unit_utilities": utilities_df}.get
    ).staging.view("stg_unit_utilities")
    assert collect_by_key(staged_df, "utility_name", "unit_id") == {
        "Gas": 1,
        "Water": 404,
        "Steam": None,
    }
