"""Column functions that NumPy computes over slices of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from newsdesk.llm.arrays import (
    flatten_values,
    to_list_array,
    releasing_memory,
    chunk_by_text_bytes,
)


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array], sql_type: str, text: Column | str
) -> Column:
    """Apply ``compute`` to a few megabytes of text at a time. Other columns stay in the JVM."""

    @releasing_memory
    def over_slices(texts: pa.Array) -> pa.Array:
        spans = list(chunk_by_text_bytes(texts)) or [(0, 0)]
        return pa.concat_arrays([compute(texts[low:high]) for low, high in spans])

    over_slices.__name__ = compute.__name__
    return arrow_udf(over_slices, sql_type)(text)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return flatten_values(rows).reshape(-1, width)
