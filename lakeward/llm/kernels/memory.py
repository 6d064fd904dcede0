"""Memory management for Python workers, whose usage counts against the executor's memory."""

from __future__ import annotations

import pyarrow as pa


def release_unused_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and would otherwise hold their peak usage in later jobs.

    Arrow has its own allocator, so NumPy and the tokenizer cannot reuse the memory it frees, and vice versa.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
