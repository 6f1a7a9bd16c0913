"""Helpers shared by the corpus operators: text bytes of an Arrow batch and written intermediate tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as one byte array, and where each begins (one offset more than texts).

    A null text counts as an empty one.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if large else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    The written table ends the lineage: a lost executor repeats only the work
    since the last saved table.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
