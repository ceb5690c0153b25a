"""Base class for streaming jobs, providing a file source, checkpointing and upserts into a stored table."""

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leaseframe.folders import Folder
from leaseframe.session import SETTINGS, STATE_STORE_SETTING
from leaseframe.sinks.keyed_table import KeyedTable
from leaseframe.sources.export import stream_table
from leaseframe.sources.portfolio import Portfolio


class TableStream(ABC):
    """Incrementally updates `<output>/table` from the files that arrive in an export folder.

    Offsets and state are stored in `<output>/checkpoint`, so a restarted job resumes where it stopped. Commits are
    keyed by batch id, so replays are idempotent. There is no watermark, because late rows must always be included.
    State therefore grows with the number of keys, and is kept in RocksDB unless the session configures a state store.
    """

    SCHEMA: ClassVar[str]
    KEYS: ClassVar[list[str]]

    def __init__(
        self,
        spark: SparkSession,
        export: str,
        output: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.export = export
        self.output = Folder(spark, output)
        self._files_per_batch = files_per_batch
        self.table = KeyedTable(self.output / "table", self.SCHEMA, self.KEYS)

    @abstractmethod
    def updates(self, source: Portfolio) -> DataFrame:
        """Build the streaming aggregation over `source`. Each micro-batch contains the groups that changed."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert into the table for a micro-batch."""
        return batch_df

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "5 minutes") or, if omitted, with `availableNow`."""
        checkpoint = self.output / "checkpoint"
        if self.table.versions() and not checkpoint.exists():
            raise FileNotFoundError(
                f"{self.table.folder.path} cannot be continued without {checkpoint.path}"
            )
        session = _ensure_state_store(self.spark)
        source = Portfolio(
            partial(
                stream_table,
                session,
                self.export,
                files_per_batch=self._files_per_batch,
            )
        )
        writer = (
            self.updates(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint.path)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(self._apply).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the table."""
        self.start().awaitTermination()
        return self.table.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.commit(self.changes(batch_df, batch_id), batch_id):
            # Spark only commits a batch's state when its rows are consumed, so write a replayed batch to the noop sink.
            batch_df.write.format("noop").mode("append").save()


def _ensure_state_store(spark: SparkSession) -> SparkSession:
    """Return `spark` if it configures a state store, otherwise a copy that does, so other streams are unaffected."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        return spark
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {STATE_STORE_SETTING: SETTINGS[STATE_STORE_SETTING]}
    ).items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    return new_session
