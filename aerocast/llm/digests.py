"""Digests of many rows' joined text, without holding the text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def joined_sha256(rows: DataFrame, key: str, line: str, separator: str, name: str = "sha256") -> DataFrame:
    """Per ``key``: the SHA-256 (hex) of its ``line`` texts in UTF-8, joined by ``separator``.

    The rows of a key must follow each other in one partition, in the wanted order. They pass one by
    one, so a key may have any number of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = current = None
        for batch in batches:
            done = []
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is not None and own == current:
                    state.update(separator.encode())
                else:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    state, current = hashlib.sha256(), own
                state.update(text.encode())
            yield table(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if state is not None:
            yield table([(current, state.hexdigest())], kind)

    def table(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())], [key, name])

    return rows.select(key, line).mapInArrow(digest, f"`{key}` {rows.schema[key].dataType.simpleString()}, `{name}` string")
