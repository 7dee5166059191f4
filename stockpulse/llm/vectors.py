"""Embedding vectors with whole-number components, so that results are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame, scale: int, limit: int, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``id, label, vector``: each component ``x`` becomes ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are
    left out.  Components beyond ``limit`` either way are set to it, so that sums
    of products stay exact; normalised embeddings come nowhere near it.
    """
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(F.col(vector_col), lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(x.cast("double") * scale))).cast("int"))
    return df.filter(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), whole.alias("vector"))


def widest(vectors: DataFrame) -> int:
    """The largest number of components of a vector, at least one."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 1


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; those with fewer components end in zeros."""
    sizes = np.asarray(column.value_lengths(), np.int64)
    values = np.asarray(column.flatten(), np.int64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
