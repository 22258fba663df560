"""Digests of long texts whose parts are spread over rows."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from flowcast.llm.columns import ship_package

EMPTY = hashlib.sha256().hexdigest()


def joined_sha256(parts: DataFrame, key: str, order: str, separator: str) -> DataFrame:
    """``key, sha256``: the lower-case SHA-256 of each key's ``text`` values, joined in ``order``.

    The parts of a key pass through one task in sorted order and only the state of its hash is
    held, so a key may have any number of parts. Null texts count as empty.
    """
    ship_package(parts.sparkSession)
    joint = separator.encode()

    def run(batches):
        current = state = None
        for batch in batches:
            done = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or name != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                else:
                    state.update(joint)
                state.update((text or "").encode())
            yield rows_of(done, batch.schema.field(0).type)
        if state is not None:
            yield rows_of([(current, state.hexdigest())], batch.schema.field(0).type)

    def rows_of(done, key_type):
        names, digests = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(names, key_type), pa.array(digests, pa.string())], names=[key, "sha256"])

    sorted_parts = parts.select(key, order, "text").repartition(key).sortWithinPartitions(key, order)
    return sorted_parts.select(key, "text").mapInArrow(run, f"{key} {parts.schema[key].dataType.simpleString()}, sha256 string")
