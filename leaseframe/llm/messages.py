"""Route small records between numbered tasks in batched, compressed messages.

In a direct all-to-all exchange between many blocks, each message would hold a single record and its overhead would
dominate. Records are therefore routed through a butterfly network: each hop resolves the next digit of the target ID.
This bounds each task's fan-out and keeps messages large at any corpus size.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from leaseframe.llm.arrays import lengths_to_offsets, find_runs
from leaseframe.llm.tasks import to_record_batch

MESSAGE_SCHEMA = "target int, kind string, payload binary"
_ARROW_SCHEMA = pa.schema(
    {"target": pa.int32(), "kind": pa.string(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class MessageRouter:
    """Routes records between `size` tasks. `kinds` maps each kind to a NumPy structured dtype with a `target` field."""

    size: int
    kinds: Mapping[str, np.dtype]
    fan_out: int = 512

    @property
    def strides(self) -> list[int]:
        """The place value of the target ID digit resolved at each hop."""
        num_hops = next(n for n in range(1, 64) if self.fan_out**n >= self.size)
        base = min(math.ceil(self.size ** (1 / num_hops)), self.fan_out)
        return [base**hop for hop in reversed(range(num_hops))]

    def pack(
        self, kind: str, records: np.ndarray, sender: int, hop: int = 0
    ) -> pa.Table:
        """Serialize the records into one compressed message per next-hop task."""
        stride = self.strides[hop]
        targets = records["target"] // stride * stride + sender % stride
        order = np.argsort(targets, kind="stable")
        run_starts, _ = find_runs(targets[order])
        fields = _get_field_byte_views(records[order])
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            compressor.compress(
                b"".join(field[start:stop].tobytes(layout) for field, layout in fields)
            )
            for start, stop in pairwise([*run_starts.tolist(), len(order)])
        ]
        return pa.table(
            to_record_batch(
                [targets[order[run_starts]], [kind] * len(payloads), payloads],
                _ARROW_SCHEMA,
            )
        )

    def unpack(self, messages: pa.Table, kind: str) -> np.ndarray:
        """Deserialize the records from all messages of the given kind."""
        payloads = (
            messages["payload"].filter(pc.equal(messages["kind"], kind)).to_pylist()
        )
        dtype = self.kinds[kind]
        counts = np.array(
            [
                zstandard.frame_content_size(payload) // dtype.itemsize
                for payload in payloads
            ],
            np.int64,
        )
        records = np.empty(counts.sum(), dtype)
        decompressor = zstandard.ZstdDecompressor()
        fields = _get_field_byte_views(records)
        for payload, (start, stop) in zip(
            payloads, pairwise(lengths_to_offsets(counts).tolist())
        ):
            content = np.frombuffer(decompressor.decompress(payload), np.uint8)
            for field, layout in fields:
                view = field[start:stop]
                view[:], content = (
                    content[: view.size].reshape(view.shape, order=layout),
                    content[view.size :],
                )
        return records

    def relay(self, messages: pa.Table, hop: int) -> pa.Table:
        """Repack the messages received by one task for the given hop."""
        task_id = messages["target"][0].as_py()
        return pa.concat_tables(
            self.pack(kind, self.unpack(messages, kind), task_id, hop)
            for kind in self.kinds
        )

    def carry(self, messages_df: DataFrame) -> DataFrame:
        """Route newly packed messages through all but the last hop, leaving them addressed to their final targets."""
        for hop in range(1, len(self.strides)):
            messages_df = self._relayed(messages_df, hop)
        return messages_df

    def _relayed(self, messages_df: DataFrame, hop: int) -> DataFrame:
        def relay_group(received: pa.Table) -> pa.Table:
            return self.relay(received, hop)

        return messages_df.groupBy("target").applyInArrow(relay_group, MESSAGE_SCHEMA)


def _get_field_byte_views(records: np.ndarray) -> list[tuple[np.ndarray, str]]:
    """Return (byte view, layout) pairs: column-major for numeric fields, to aid compression, and row-major for text."""
    matrix = records.view(np.uint8).reshape(len(records), records.dtype.itemsize)
    numeric_width = min(
        (offset for dtype, offset in records.dtype.fields.values() if dtype.shape),
        default=matrix.shape[1],
    )
    return [(matrix[:, :numeric_width], "F"), (matrix[:, numeric_width:], "C")]
