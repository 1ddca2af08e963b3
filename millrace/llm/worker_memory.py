"""Manage the Python worker heap, which outlives tasks and counts toward the executor's limit."""

import ctypes
import platform
from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(task: ArrowTask) -> ArrowTask:
    """Wrap a ``mapInArrow`` function to reuse memory across batches and release it on exit.

    Otherwise every worker, even an idle one, retains the peak memory of its largest task.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _configure_allocator()
        try:
            yield from task(batches)
        finally:
            if libc := _load_glibc():
                libc.malloc_trim(0)

    return wrapper


def _configure_allocator() -> None:
    """Make Arrow and NumPy share one heap that retains freed pages for the next batch."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    if libc := _load_glibc():
        trim_threshold, mmap_threshold = -1, -3
        libc.mallopt(trim_threshold, 2**28)
        libc.mallopt(mmap_threshold, 2**25)


def _load_glibc() -> ctypes.CDLL | None:
    return ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None
