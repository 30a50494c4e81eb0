"""Keeping reused Python workers small."""

from __future__ import annotations

import ctypes
import ctypes.util
from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release() -> None:
    """Give freed memory back to the system, where the C library can do that on request."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(ctypes.util.find_library("c")), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(task: Task) -> Task:
    """A ``mapInArrow`` function that leaves no freed memory behind.

    Spark reuses a Python worker for the tasks of later steps, and what one step has
    freed but still holds would add to what the next one needs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release()
    return run
