"""Word counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from opinio.llm import words


def add_word_count(docs: DataFrame, name: str = "n_words", separators: np.ndarray = words.SPACED) -> DataFrame:
    """Replace the column ``text`` by its number of words, called ``name``; NULL counts 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            counts = [np.diff(block.first) for block in words.blocks(batch.column(at), separators)]
            counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
            left = [c for i, c in enumerate(batch.columns) if i != at]
            names = [c for i, c in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays([*left, pa.array(counts, pa.int64())], [*names, name])

    schema = StructType([f for f in docs.schema if f.name != "text"]).add(name, LongType())
    return docs.mapInArrow(run, schema)
