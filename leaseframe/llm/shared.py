"""Memory-mapped models and indexes, so that all workers on a machine share a single copy."""

import mmap
import pickle
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from leaseframe.llm.tasks import distribute_file

_ALIGNMENT = 8


@dataclass(frozen=True)
class Shared:
    """A handle to a value of bounded size stored in the shared directory. The value's arrays are read-only."""

    name: str

    @classmethod
    def of(cls, spark: SparkSession, purpose: str, value: object) -> "Shared":
        """Distribute a value to all executors, including any that start later."""
        return cls.of_packed(spark, purpose, serialize(value))

    @classmethod
    def of_packed(cls, spark: SparkSession, purpose: str, payload: bytes) -> "Shared":
        """Distribute a value that a task has already built and encoded with `serialize`."""
        return cls(distribute_file(spark, purpose, payload))

    @property
    def value(self) -> Any:
        """The deserialized value. Workers cache only the most recent values, so earlier jobs do not leak memory."""
        return _load_memory_mapped(self.name)


def serialize(value: object) -> bytes:
    """Serialize a value as a header of sizes, followed by its pickle and its out-of-band array buffers."""
    buffers: list[pickle.PickleBuffer] = []
    parts = [
        pickle.dumps(value, protocol=5, buffer_callback=buffers.append),
        *(buffer.raw() for buffer in buffers),
    ]
    header = np.array([len(parts), *map(len, parts)], "<i8").tobytes()
    return b"".join(
        [
            header,
            *(
                chunk
                for part in parts
                for chunk in (part, bytes(-len(part) % _ALIGNMENT))
            ),
        ]
    )


def deserialize(payload: bytes | mmap.mmap) -> Any:
    """Deserialize the output of `serialize`. Arrays in the result are zero-copy views of `payload`."""
    num_parts = int(np.frombuffer(payload, "<i8", 1)[0])
    parts, offset = [], 8 * (num_parts + 1)
    for size in np.frombuffer(payload, "<i8", num_parts, 8).tolist():
        parts.append(memoryview(payload)[offset : offset + size])
        offset += size + -size % _ALIGNMENT
    return pickle.loads(parts[0], buffers=parts[1:])


@lru_cache(maxsize=2)
def _load_memory_mapped(name: str) -> Any:
    with open(SparkFiles.get(name), "rb") as file:
        return deserialize(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
