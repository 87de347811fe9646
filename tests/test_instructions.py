"""Instruction parsing, labelling and replay against a plain-Python reading of the log."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from landfall.operators import instructions as ins

from conftest import normal


def control_rows(folder):
    rows = pq.read_table(f"{folder}/control_messages.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return sorted(seen.values(), key=lambda r: r["offset"])


def parse_py(value):
    empty = (False, None, None, None, None, None, None)
    if value is None:
        return empty
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty

    def s(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    data_map = None
    if s("data") is not None:
        try:
            d = json.loads(s("data"))
        except ValueError:
            d = None
        if isinstance(d, dict):
            data_map = {
                k: (v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":")))
                for k, v in d.items()
            }
    return (True, s("instruction-type"), s("topic"), s("target_path"), s("source_path"), s("schema"), data_map)


def label_py(p):
    parsed, kind, topic, target, source, schema, data_map = p
    if not parsed or kind is None:
        return "invalid"
    kind = kind.lower()
    if kind == "movement":
        return "movement" if topic is not None and target is not None and schema is not None else "invalid"
    if kind == "transform":
        return "transform" if source is not None and target is not None and data_map is not None else "invalid"
    if kind == "stop":
        return "stop"
    return "ignored"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def control_df(spark, folder):
    return spark.read.parquet(f"{folder}/control_messages.parquet")


def test_parse_matches_python(spark, folder):
    got = {r["offset"]: tuple(normal(v) for v in r[1:]) for r in ins.parse_instructions(control_df(spark, folder)).collect()}
    want = {r["offset"]: tuple(normal(v) for v in parse_py(r["value"])) for r in control_rows(folder)}
    assert got == want


def test_labels_match_python(spark, folder):
    got = {r["offset"]: r["label"] for r in ins.classify_instructions(control_df(spark, folder)).collect()}
    want = {r["offset"]: label_py(parse_py(r["value"])) for r in control_rows(folder)}
    assert got == want


def test_acted_instructions(spark, folder):
    got = sorted(tuple(r) for r in ins.acted_instructions(control_df(spark, folder)).collect())
    want = []
    for r in control_rows(folder):
        p = parse_py(r["value"])
        label = label_py(p)
        if label in ("movement", "transform", "stop"):
            want.append((
                r["offset"],
                label,
                p[2] if label == "movement" else None,
                p[3] if label != "stop" else None,
                p[4] if label == "transform" else None,
            ))
    assert got == sorted(want)


def test_schema_history(spark, folder):
    got = sorted(tuple(r) for r in ins.schema_history(control_df(spark, folder)).collect())
    groups = {}
    for r in control_rows(folder):
        p = parse_py(r["value"])
        if label_py(p) == "movement":
            groups.setdefault((p[2], p[5]), []).append(r["offset"])
    want = sorted((t, s, min(o), max(o), len(o)) for (t, s), o in groups.items())
    assert got == want


def test_transform_filters(spark, folder):
    got = sorted(tuple(r) for r in ins.transform_filters(control_df(spark, folder)).collect())
    want = []
    for r in control_rows(folder):
        p = parse_py(r["value"])
        if label_py(p) == "transform":
            want += [(r["offset"], p[4], p[3], k, v) for k, v in p[6].items()]
    assert got == sorted(want)


def make_log(spark, events):
    """A control log made up for the test: (offset, JSON object or raw bytes)."""
    schema = json.dumps({"type": "record", "name": "r", "fields": [{"name": "a", "type": "string"}]})
    rows = []
    for offset, ev in events:
        if ev == "M":
            value = json.dumps({"instruction-type": "movement", "topic": f"t{offset}", "target_path": "/x", "schema": schema})
        elif ev == "B":
            value = json.dumps({"instruction-type": "Movement", "topic": f"t{offset}", "target_path": "/x", "schema": "{}"})
        else:
            value = json.dumps({"instruction-type": "STOP"})
        rows.append((value.encode(), "job_instructions", 0, offset))
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")


def test_json_is_read_strictly(spark):
    # Instructions made up for the test.
    values = [
        b'{"instruction-type": "stop"} xyz',
        b'{"instruction-type": "movement", "instruction-type": "stop"}',
        b'{"instruction-type": "stop", "topic": NaN}',
        b'{"instruction-type": "transform", "source_path": "/a", "target_path": "/b",'
        b' "data": "{\\"x\\": 1.50, \\"y\\": 1e3, \\"z\\": [1.0, null], \\"n\\": null}"}',
        b'{"instruction-type": 5}',
        b'{"instruction-type": "\\ud800"}',
        b"",
        None,
    ]
    rows = [(v, "job_instructions", 0, i) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    labels = [r["label"] for r in ins.classify_instructions(log).orderBy("offset").collect()]
    assert labels == ["invalid", "stop", "invalid", "transform", "invalid", "ignored", "invalid", "invalid"]
    filters = {r["filter_key"]: r["filter_value"] for r in ins.transform_filters(log).collect()}
    assert filters == {"x": "1.50", "y": "1e3", "z": "[1.0,null]", "n": None}
