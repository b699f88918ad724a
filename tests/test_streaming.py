"""Streaming jobs give the batch answer for any split of the input into
arrivals, in any order, across restarts, and ignore replays."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ticketscope.plans import jobs
from ticketscope.plans.reference import reference_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

SOURCE = "sf0.001"


def _landing(tables: list[str]) -> str:
    """A landing folder with copies of the given whole tables."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for t in tables:
        shutil.copy(os.path.join(data_dir(SOURCE), f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return folder


def _parts(table: str, n: int, seed: int) -> list[pa.Table]:
    """The rows of a table shuffled and cut into n arrival files."""
    t = pq.read_table(os.path.join(data_dir(SOURCE), f"{table}.parquet"))
    df = t.to_pandas().sample(frac=1.0, random_state=seed)
    size = -(-len(df) // n)
    return [pa.Table.from_pandas(df.iloc[i * size:(i + 1) * size], schema=t.schema, preserve_index=False)
            for i in range(n)]


def _land(folder: str, table: str, part: pa.Table, i: int) -> None:
    pq.write_table(part, os.path.join(folder, f"{table}-{i:03d}.parquet"))


def test_upsert_any_split_and_restart(spark):
    folder = _landing(["support_tickets"])
    root = tempfile.mkdtemp(prefix="upsert-")
    parts = _parts("ticket_updates", 4, seed=7)
    for i, p in enumerate(parts):
        _land(folder, "ticket_updates", p, i)
        result = jobs.stream_ticket_upsert(spark, folder, root)
    want = reference_sql("apply_ticket_updates")
    assert_same(result, duck(data_dir(SOURCE)), want)
    # The whole feed delivered again changes nothing.
    _land(folder, "ticket_updates", pa.concat_tables(parts), 99)
    again = jobs.stream_ticket_upsert(spark, folder, root)
    assert_same(again, duck(data_dir(SOURCE)), want)


def test_team_csat_stream(spark):
    folder = _landing(["support_tickets", "agents"])
    root = tempfile.mkdtemp(prefix="csat-")
    for i, p in enumerate(_parts("survey_responses", 3, seed=5)):
        _land(folder, "survey_responses", p, i)
        result = jobs.stream_team_csat(spark, folder, root)
    assert_same(result, duck(data_dir(SOURCE)), reference_sql("stream_team_csat"))


@pytest.mark.parametrize("responses_first", [True, False])
def test_incremental_wide_table(spark, responses_first):
    folder = _landing(["agents", "members"])
    root = tempfile.mkdtemp(prefix="incremental-")
    tickets = _parts("support_tickets", 2, seed=11)
    surveys = _parts("survey_responses", 2, seed=13)
    order = [("survey_responses", surveys), ("support_tickets", tickets)]
    if not responses_first:
        order.reverse()
    for i in range(2):
        for table, parts in order:
            _land(folder, table, parts[i], i)
        result = jobs.incremental_dashboard_append(spark, folder, root)
    assert_same(result, duck(data_dir(SOURCE)), reference_sql("dashboard_data"))
