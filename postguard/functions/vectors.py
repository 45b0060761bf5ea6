"""Turn Spark ML sparse vectors into long-form rows.

Spark ML keeps term counts and TF-IDF weights in sparse vectors, which SQL
cannot look inside. Reports want them as ``(key, bucket, value)`` rows. The
conversion runs per Arrow batch on the executors, with vectorised Arrow
compute and no per-row Python, and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def explode_sparse(
    df: DataFrame,
    keys: list[str],
    vector_col: str,
    index_name: str = "bucket",
    value_name: str = "value",
) -> DataFrame:
    """One row per stored entry of ``vector_col``: the key columns, index and value.

    The vector must be sparse, as HashingTF and IDF produce. Entries are kept
    as stored, so an explicit 0.0 weight (a bucket with zero inverse document
    frequency) keeps its row. Empty vectors give no rows.
    """
    src = df.select(*keys, vector_col)
    fields = [f for f in src.schema.fields if f.name in keys]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    out_schema = f"{ddl}, `{index_name}` int, `{value_name}` double"

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vec = batch.column(vector_col)
            indices = pc.struct_field(vec, "indices")
            values = pc.struct_field(vec, "values")
            parents = pc.list_parent_indices(indices)
            cols = [pc.take(batch.column(k), parents) for k in keys]
            cols.append(pc.list_flatten(indices).cast(pa.int32()))
            cols.append(pc.list_flatten(values).cast(pa.float64()))
            yield pa.RecordBatch.from_arrays(cols, names=[*keys, index_name, value_name])

    return src.mapInArrow(explode, out_schema)
