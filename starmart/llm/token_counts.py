"""Counting the tokens of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import ByteBpe


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text under the byte-level vocabulary in the JSON
    file ``vocabulary``, as its library counts them without adding special
    tokens. Special strings inside a text count as one token each. NULL and
    empty texts have none. Huge texts are encoded chunk by chunk.

    The file is read once, where the job is defined, and sent to the tasks.
    """
    definition = Path(vocabulary).read_text()

    def counts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(definition)
        for column in columns:
            yield pa.array([len(bpe.encode(value.as_py())) for value in column], pa.int64())

    return F.arrow_udf(counts, "long")(F.coalesce(text.cast("string"), F.lit("")))
