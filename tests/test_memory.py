"""Batches are worked through in slices, with the rows in their order."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F

from landfall.functions import avro
from landfall.functions.memory import SLICE_ROWS, in_slices

SCHEMA = json.dumps({"type": "record", "name": "r", "fields": [{"name": "x", "type": "int"}]})


def test_slices_are_small_and_in_order():
    sizes = []

    def doubled(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes.append(len(left))
        return pa.array([a + b for a, b in zip(left.to_pylist(), right.to_pylist())], pa.int64())

    numbers = pa.array(range(2 * SLICE_ROWS + 3))
    assert in_slices(doubled, numbers, numbers).to_pylist() == [2 * n for n in range(2 * SLICE_ROWS + 3)]
    assert sizes == [SLICE_ROWS, SLICE_ROWS, 3]
    assert in_slices(doubled, numbers[:0], numbers[:0]).to_pylist() == []


def test_a_long_batch_never_decodes_at_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(avro, "_converted", lambda rows, kind: seen.append(len(rows)) or pa.array(rows, kind))
    made = []
    monkeypatch.setattr(avro.F, "arrow_udf", lambda work, kind: made.append(work) or F.udf(lambda v: v))
    avro.decode_avro("value", SCHEMA)
    decoded = made[0](pa.array([b"\x02"] * 3 * SLICE_ROWS))
    assert decoded.to_pylist() == [{"x": 1}] * 3 * SLICE_ROWS
    assert max(seen) <= SLICE_ROWS
