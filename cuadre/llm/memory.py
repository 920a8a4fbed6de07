"""Reduce memory use in Python workers, which are reused across tasks and share executor memory."""

import ctypes
import sys

import pyarrow as pa

_MALLOC_TRIM = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def release_unused_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators back to the OS."""
    pa.default_memory_pool().release_unused()
    if _MALLOC_TRIM:
        _MALLOC_TRIM(0)
