"""Bloom filters of fixed size, built by many tasks and merged.

A filter pair records which hashes were seen at least once and which at least
twice.  Its size does not depend on the data: a fuller filter lets more hashes
through and never misses one, so callers always confirm what passes exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalflow.llm.staging import Staging

CHUNK = 1 << 16  # bytes that travel as one row
LOG_BITS = 26    # 8 MB a filter


def _places(hashes: np.ndarray, log_bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << log_bits) - 1)
    return hashes & mask, (hashes >> np.uint64(64 - log_bits)) & mask


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the filter; those that are in it always pass."""
    found = np.ones(len(hashes), bool)
    for place in _places(hashes, int(len(bits) * 8).bit_length() - 1):
        found &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


def _add(bits: np.ndarray, hashes: np.ndarray) -> None:
    for place in _places(hashes, int(len(bits) * 8).bit_length() - 1):
        np.bitwise_or.at(bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))


def seen(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
         log_bits: int = LOG_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(seen once or more, seen twice or more) over all rows of `df`, as bit arrays of 2**log_bits bits."""
    size = (1 << log_bits) // 8
    chunk = min(CHUNK, size)

    def scan(batches):
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for hashes in hashes_of(batch):
                distinct, n = np.unique(hashes, return_counts=True)
                _add(twice, distinct[(n > 1) | contains(once, distinct)])
                _add(once, distinct)
        yield from pack({k: (once[k * chunk:(k + 1) * chunk], twice[k * chunk:(k + 1) * chunk])
                         for k in range(size // chunk)})

    def pack(chunks):
        rows = [(k, *(zlib.compress(x.tobytes(), 1) for x in pair)) for k, pair in chunks.items() if pair[0].any()]
        for at in range(0, len(rows), 32):
            part = list(zip(*rows[at:at + 32]))
            yield pa.RecordBatch.from_arrays([pa.array(part[0], pa.int32()), *(pa.array(p, pa.binary()) for p in part[1:])],
                                             ["chunk", "once", "twice"])

    def merge(batches):
        chunks = {}
        for batch in batches:
            for k, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
                if k in chunks:
                    had_once, had_twice = chunks[k]
                    had_twice |= twice | (had_once & once)
                    had_once |= once
                else:
                    chunks[k] = once.copy(), twice.copy()
        yield from pack(chunks)

    schema = "chunk int, once binary, twice binary"
    merged = Staging(df.sparkSession, "filters").write(
        df.mapInArrow(scan, schema).repartition(max(2, min(64, size // chunk)), "chunk").mapInArrow(merge, schema))
    once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    for row in merged.toLocalIterator():
        at = slice(row.chunk * chunk, (row.chunk + 1) * chunk)
        once[at], twice[at] = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (row.once, row.twice))
    return once, twice
