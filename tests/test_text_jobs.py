"""Submissions, labels and JSON envelopes against direct Python versions."""

import json

import pytest

from fleetalloc.functions.text import parse_priority
from fleetalloc.plans import queries
from tests import brute


def test_parse_examples(spark):
    # Made-up form entries covering each rule of the integer parse.
    cases = {
        "7": 7, "007": 7, "3.9": 3, "-2.7": -2, "1e3": 1, ".5": None, "0x1A": 26, "2 5": 2, "- 5": None,
        "+-3": None, "-0": 0, "\t2": 2, "": None, None: None, "+2": 2, "high": None, " 2": 2,
        " 2": 2, "　2": 2, "﻿4": 4, " 4": 4, "٣": None, "３": None,
        "9223372036854775807": 9223372036854775807, "-9223372036854775808": -9223372036854775808,
        "9223372036854775808": None, "0x": None, "0xg": None, "0x8000000000000000": None,
        "-0x8000000000000000": -9223372036854775808, "0x00000000000000000001": 1, "0": 0,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", parse_priority("t").alias("p")).collect()}
    assert got == cases
    assert all(brute.js_parse_int(k) == v for k, v in cases.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_submissions_parse(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = {r["seq"]: (r["priority_text"], r["priority"]) for r in queries.submissions_parse(spark, d).collect()}
    raw = brute.load(d, "submissions")
    assert len(got) == len(raw)
    for r in raw.to_dict("records"):
        text = brute._py(r["priority_text"])
        assert got[r["seq"]] == (text, brute.js_parse_int(text)), repr(text)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_and_listing(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    raw = [{k: brute._py(v) for k, v in r.items()} for r in brute.load(d, "submissions").to_dict("records")]
    batches = {}
    for r in raw:
        r["priority"] = brute.js_parse_int(r["priority_text"])
        r["label"] = (r["task_id"] or "") + " - Priority: " + ("NaN" if r["priority"] is None else str(r["priority"]))
        batches.setdefault(r["batch_id"], []).append(r)
    expected_intake, expected_listing = {}, {}
    for rows in batches.values():
        for i, r in enumerate(sorted(rows, key=lambda r: r["seq"]), 1):
            expected_intake[r["seq"]] = (r["batch_id"], i, r["task_id"], r["priority"], r["label"])
        key = lambda r: (r["priority"] is None, -(r["priority"] or 0), -r["seq"])
        for i, r in enumerate(sorted(rows, key=key), 1):
            expected_listing[r["seq"]] = (r["batch_id"], i, r["task_id"], r["priority"], r["label"])
    cols = ["batch_id", "position", "task_id", "priority", "label"]
    got = {r["seq"]: tuple(r[c] for c in cols) for r in queries.submission_intake(spark, d).collect()}
    assert got == expected_intake
    got = {r["seq"]: tuple(r[c] for c in cols) for r in queries.submission_priority_listing(spark, d).collect()}
    assert got == expected_listing


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batches_write_is_exact_and_round_trips(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    raw = [{k: brute._py(v) for k, v in r.items()} for r in brute.load(d, "submissions").to_dict("records")]
    batches = {}
    for r in sorted(raw, key=lambda r: r["seq"]):
        batches.setdefault(r["batch_id"], []).append((r["task_id"], brute.js_parse_int(r["priority_text"])))
    got = {r["batch_id"]: r["json"] for r in queries.task_batches_write(spark, d).collect()}
    assert got == {b: brute.envelope(items) for b, items in batches.items()}
    for b, text in got.items():
        assert [(t["task_id"], t["priority"]) for t in json.loads(text)["tasks"]] == batches[b]


def _expected_items(d):
    out, bad = {}, set()
    for r in brute.load(d, "envelopes").to_dict("records"):
        b = r["batch_id"]
        if b in out or b in bad:
            continue
        items = brute.read_envelope(brute._py(r["body"]))
        if items is None:
            bad.add(b)
        else:
            out[b] = items
    return out, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batches_read(spark, data_root, scale):
    from fleetalloc.sources.envelopes import read_batches
    from fleetalloc.sources.tables import read_input

    d = f"{data_root}/{scale}"
    items, bad = _expected_items(d)
    rows, quarantine = read_batches(read_input(spark, d, "envelopes"))
    expected = sorted((b, i, t, p) for b, its in items.items() for i, (t, p) in enumerate(its))
    got = sorted((r["batch_id"], r["seq"], r["task_id"], r["priority"]) for r in rows.collect())
    assert got == expected
    assert {r["batch_id"] for r in quarantine.collect()} == bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_envelope_priority_sort(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    items, _ = _expected_items(d)
    expected = {}
    for b, its in items.items():
        indexed = list(enumerate(its))
        indexed.sort(key=lambda x: (x[1][1] is None, -(x[1][1] or 0), -x[0]))
        expected[b] = brute.envelope([it for _, it in indexed])
    got = {r["batch_id"]: r["json"] for r in queries.envelope_priority_sort(spark, d).collect()}
    assert got == expected


def test_numbers_of_any_length_are_read(spark):
    from fleetalloc.sources.envelopes import read_batches

    long = "7" * 1500
    bodies = {
        1: '{"tasks": [{"task_id": "a", "priority": %s}, {"task_id": "b", "priority": 3}]}' % long,
        2: '{"n": -%s.%se-%s, "tasks": [{"task_id": "%s", "priority": 1}]}' % (long, long, "0" * 1200 + "5", long),
        3: '{"tasks": [{"task_id": "%s\\"%s", "priority": 0.%s}]}' % ("\\\\" * 50_000, long, long),
        4: '{"tasks": [{"task_id": "a", "priority": 0%s}]}' % long,  # no number in JSON
        5: '{"tasks": [], "s": "%s}' % long,
    }
    rows, quarantine = read_batches(spark.createDataFrame(list(bodies.items()), "batch_id long, body string"))
    got = {(r.batch_id, r.seq): (r.task_id, r.priority) for r in rows.collect()}
    assert got == {(1, 0): ("a", None), (1, 1): ("b", 3), (2, 0): (long, 1), (3, 0): ("\\" * 50_000 + '"' + long, None)}
    assert {r.batch_id for r in quarantine.collect()} == {4, 5}
