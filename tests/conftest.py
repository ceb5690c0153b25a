"""Shared fixtures for the Spark session and test exports."""

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leaseframe.folders import SHARED_FOLDER_CONF_KEY
from leaseframe.session import build_session
from leaseframe.sources.schemas import SCHEMAS
from tests.building import ExportBuilder
from tests.odd_rows import populate_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        SHARED_FOLDER_CONF_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so the tests use one with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseSerialGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_exports() -> Path:
    """The directory containing the sample exports `sf0.001`, `sf0.01` and `sf0.1`."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(sample_exports) -> str:
    """A realistic export of about a thousand units."""
    return str(sample_exports / "sf0.01")


@pytest.fixture(scope="session")
def rough_export(spark, sample_export, tmp_path_factory) -> str:
    """The sample export plus edge cases: nulls, duplicates, ties, dangling foreign keys and report boundary dates."""
    builder = ExportBuilder(spark, tmp_path_factory.mktemp("rough"))
    populate_edge_case_rows(builder, seed=7)
    export_path = builder.write()
    for table in SCHEMAS:
        shutil.copyfile(
            f"{sample_export}/{table}.parquet",
            f"{export_path}/{table}.parquet/sample.parquet",
        )
    return export_path


@pytest.fixture
def export(spark, tmp_path) -> ExportBuilder:
    """An export builder seeded with property 1 of company 1, and tenant 1."""
    builder = ExportBuilder(spark, tmp_path / "export")
    builder.property(1)
    builder.tenant(1)
    return builder
