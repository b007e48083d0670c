"""Helpers for applying a kernel to a text column in batches of roughly equal byte size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscore.llm.columns import sanitize_text
from reelscore.llm.kernels.text import balanced_batches

Kernel = Callable[[pa.Array], pa.Array]

BATCH_BYTES = 2**20


def map_texts(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Map ``text`` values through a kernel in size-balanced batches, creating it once per task."""

    @F.arrow_udf(return_type)
    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in arrays:
            kernel = kernel or kernel_factory()
            yield from map(kernel, balanced_batches(texts, batch_bytes))

    return apply_kernel(sanitize_text())


def release_memory() -> None:
    """Release unused memory from Arrow's pool, which NumPy could not otherwise reuse."""
    pa.default_memory_pool().release_unused()
