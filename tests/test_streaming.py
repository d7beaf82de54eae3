"""Streaming jobs equal their batch counterparts, also when stopped and restarted."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetalloc.operators import backlog as bl
from fleetalloc.operators import capacity as cap
from fleetalloc.operators import ledger as led
from fleetalloc.operators.allocation import allocate
from fleetalloc.operators.ranking import rank_within
from fleetalloc.operators.submissions import intake
from fleetalloc.plans import queries
from fleetalloc.sources.tables import read_input, stream_input
from fleetalloc.streaming import jobs


def _split(src: str, dest, name: str, column: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files of ascending ``column`` ranges, one folder each."""
    table = pq.read_table(src)
    values = sorted(v for v in table.column(column).to_pylist() if v is not None)
    cuts = [values[len(values) * i // parts] for i in range(1, parts)]
    folders = []
    for i in range(parts):
        lo = cuts[i - 1] if i else None
        hi = cuts[i] if i < parts - 1 else None
        mask = pc.is_valid(table.column(column))
        if lo is not None:
            mask = pc.and_(mask, pc.greater_equal(table.column(column), lo))
        if hi is not None:
            mask = pc.and_(mask, pc.less(table.column(column), hi))
        part = dest / f"part{i}"
        part.mkdir()
        pq.write_table(table.filter(mask), part / f"{name}.parquet")
        folders.append(part)
    return folders


def _feed(folders, inbox):
    """Move the next prepared file into the folder the stream watches."""
    for f in folders:
        for p in f.iterdir():
            p.rename(inbox / f"{f.name}-{p.name}")


def _by_key(df, key=("pool_id", "seq")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("policy", ["best_fit", "least_loaded"])
def test_stream_placement_equals_batch_and_survives_restart(spark, data_root, tmp_path, policy):
    d = f"{data_root}/sf0.01"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    parts = _split(f"{d}/task_records.parquet", tmp_path, "task_records", "arrived_at", 3)
    room = queries.room(spark, d)
    work = str(tmp_path / "work")

    _feed(parts[:1], inbox)
    jobs.allocate_stream(spark, stream_input(spark, str(inbox), "task_records"), room, policy, work)
    _feed(parts[1:], inbox)
    got = jobs.allocate_stream(spark, stream_input(spark, str(inbox), "task_records", 1), room, policy, work)

    # Batch equivalent: each pool's tasks in ascending (arrived_at, seq).
    ordered = rank_within(queries.backlog(spark, d), ["pool_id"], [("arrived_at", "asc_nulls_last")], "seq")
    expected = allocate(ordered, room, policy, order="position", keep=["arrived_at"])
    assert got.count() == expected.count()
    assert _by_key(got) == _by_key(expected)


def test_submission_stream_writes_each_row_once(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    parts = _split(f"{d}/submissions.parquet", tmp_path, "submissions", "seq", 2)
    work = str(tmp_path / "work")
    _feed(parts[:1], inbox)
    jobs.submission_stream(spark, stream_input(spark, str(inbox), "submissions"), work)
    _feed(parts[1:], inbox)
    got = jobs.submission_stream(spark, stream_input(spark, str(inbox), "submissions"), work)
    expected = intake(read_input(spark, d, "submissions")).drop("position")
    assert got.count() == expected.count()
    assert _by_key(got, ("seq",)) == _by_key(expected, ("seq",))


def test_tasks_append_stream_equals_batch(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    parts = _split(f"{d}/task_arrivals.parquet", tmp_path, "task_arrivals", "arrival_seq", 3)
    backlog = queries.backlog(spark, d)
    work = str(tmp_path / "work")
    _feed(parts[:1], inbox)
    jobs.tasks_append_stream(spark, backlog, stream_input(spark, str(inbox), "task_arrivals"), work)
    _feed(parts[1:], inbox)
    got = jobs.tasks_append_stream(spark, backlog, stream_input(spark, str(inbox), "task_arrivals", 1), work)
    expected = queries.tasks_append(spark, d)
    assert got.count() == expected.count()
    assert _by_key(got) == _by_key(expected)


def test_ledger_headroom_stream_equals_batch(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    parts = _split(f"{d}/decisions.parquet", tmp_path, "decisions", "seq", 3)
    inv = read_input(spark, d, "server_inventory")
    work = str(tmp_path / "work")
    _feed(parts[:2], inbox)
    jobs.ledger_headroom_stream(spark, inv, stream_input(spark, str(inbox), "decisions"), work)
    _feed(parts[2:], inbox)
    got = jobs.ledger_headroom_stream(spark, inv, stream_input(spark, str(inbox), "decisions"), work)
    servers, ledger = cap.unnest_servers(inv)
    expected = cap.headroom_from_ledger(servers, led.assign_tasks(ledger, read_input(spark, d, "decisions")))
    assert _by_key(got, ("server_id",)) == _by_key(expected, ("server_id",))


def test_arrivals_without_pool_and_copies_are_dropped(spark, data_root):
    d = f"{data_root}/odd"
    raw = read_input(spark, d, "task_arrivals")
    clean = bl.clean_arrivals(raw)
    assert clean.where(F.col("pool_id").isNull()).count() == 0
    assert clean.count() == raw.where(F.col("pool_id").isNotNull()).select("arrival_seq").distinct().count()
