"""Wrap Python text functions as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeward.llm.kernels.memory import release_unused_memory


def text_udf(func: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. Null text is passed as an empty string, and invalid UTF-8 as U+FFFD."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def to_python_values(column: pa.Array):
        if column.type not in (pa.string(), pa.large_string()):
            return column.to_pylist()
        return (
            (text.as_py() or b"").decode(errors="replace")
            for text in column.cast(pa.large_binary())
        )

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = pa.array(list(map(func, *map(to_python_values, columns))), arrow_type)
        release_unused_memory()
        return results

    # Mark as nondeterministic so the optimizer cannot inline the UDF into a filter and evaluate it twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()
