"""Memory allocator and garbage collector tuning for kernels that create many short-lived arrays."""

from __future__ import annotations

import gc
from functools import cache

import numpy as np


@cache
def reuse_freed_memory() -> None:
    """Make the allocator retain tens of megabytes of freed memory for reuse by later arrays in this process.

    The C allocator returns a freed array's pages to the OS unless a larger block has already been freed, so the
    next array incurs new page faults. Those faults can cost as much as the computation itself.
    """
    np.empty(30 << 20, np.uint8)


@cache
def settle_loaded_objects() -> None:
    """Freeze the objects loaded so far to exclude them from future garbage collections.

    Python workers run the collector after every task, and scanning all loaded libraries takes as long as a
    short task.
    """
    gc.collect()
    gc.freeze()
