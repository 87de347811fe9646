"""Memory of the Python processes that Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable

import pyarrow as pa

SLICE_ROWS = 500


def free_memory() -> None:
    """Give unused memory back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def in_slices(work: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``work`` to a few rows of a batch at a time, then free what it took.

    Rows as Python objects take several times the memory of their payloads, and a worker
    process would keep the most that it ever took.
    """
    if not gc.get_freeze_count():
        gc.freeze()  # a garbage collection would copy every page that the worker shares with its parent
    starts = range(0, max(len(columns[0]), 1), SLICE_ROWS)
    done = pa.concat_arrays([work(*(column.slice(at, SLICE_ROWS) for column in columns)) for at in starts])
    free_memory()
    return done
