"""Cutting Arrow record batches into blocks of bounded text size."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000


def return_memory() -> None:
    """Give freed memory back to the system.

    A worker process outlives its task and otherwise keeps all that it ever used, beside an
    executor that may need it for steps without Python.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of glibc only
    if trim:
        trim(0)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with their texts, null read as empty.

    A slice holds at most ``max_bytes`` of text, or one longer row, so what a worker
    keeps in memory follows neither the batch size nor the number of rows.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, length in enumerate([*lengths, max_bytes + 1]):
            if row > start and (held + length > max_bytes or row == len(lengths)):
                part = batch.slice(start, row - start)
                yield part, [x or "" for x in part.column(column).to_pylist()]
                start, held = row, 0
            held += length
    batch = part = None
    return_memory()
