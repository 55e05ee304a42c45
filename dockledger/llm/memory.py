"""Reduce the memory footprint of Python workers.

Spark reuses workers across tasks, and allocators retain freed memory. An idle worker would therefore stay at the
peak usage of its largest task, while a later stage needs that memory for the executor's heap.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory from Arrow's pool and, where supported, the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task's generator function to release unused memory once the generator is exhausted."""

    @wraps(task)
    def wrapper(*args: object, **kwargs: object) -> Iterator:
        yield from task(*args, **kwargs)
        release_memory()

    return wrapper
