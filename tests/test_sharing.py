"""The dashboard extract answers its reports, and the shared export identifies nobody."""

from __future__ import annotations

import hashlib
import hmac
import pathlib
from collections import defaultdict

import pytest

from tests.compare import rows_of
from tests.conftest import data_dir
from ticketscope.plans import extract, jobs
from ticketscope.plans.deidentify import GROUP, keyed_id
from ticketscope.sources import export


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_read_from_the_extract(spark, folder):
    path = data_dir(folder)
    table = jobs.dashboard_extract(spark, path)
    for report in extract.REPORTS:
        original, own = getattr(jobs, report.__name__)(spark, path), report(table)
        assert [(f.name, f.dataType) for f in own.schema] == [(f.name, f.dataType) for f in original.schema], report.__name__
        assert rows_of(map(tuple, own.collect())) == rows_of(map(tuple, original.collect())), report.__name__


def test_keys_are_keyed_hashes(spark):
    # A secret made up for the test.
    ids = spark.createDataFrame([("M1",), ("é",), (None,)], "member_id string")
    got = [r[0] for r in ids.select(keyed_id("member_id", "made-up")).collect()]
    assert got == [hmac.new(b"made-up", i.encode(), hashlib.sha256).hexdigest() for i in ("M1", "é")] + [None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_shows_only_common_combinations(spark, scratch_dir, folder):
    path, k = data_dir(folder), 10
    rows = jobs.deidentified_export(spark, path, f"{scratch_dir}/out", secret="made-up", k=k).collect()
    facts = jobs.dashboard_data(spark, path)
    assert len(rows) == facts.count()
    members, shown = defaultdict(set), 0
    for r in rows:
        members[tuple(r[c] for c in GROUP)].add(r.member_key)
    for combination, keys in members.items():
        if combination != (None, None, None):
            assert len(keys - {None}) >= k
            shown += 1
    assert shown
    again = jobs.deidentified_export(spark, path, f"{scratch_dir}/out", secret="made-up", k=k).collect()
    assert rows_of(map(tuple, again)) == rows_of(map(tuple, rows))
    other = jobs.deidentified_export(spark, path, f"{scratch_dir}/other", k=k)
    assert not {r.ticket_key for r in rows} & {r.ticket_key for r in other.collect()}


def test_large_export_has_files_of_bounded_length(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(export, "ROWS_PER_FILE", 100, raising=False)
    rows = jobs.deidentified_export(spark, data_dir("sf0.001"), f"{scratch_dir}/out").count()
    files = list(pathlib.Path(scratch_dir, "out").glob("*.csv"))
    assert rows > 500 and len(files) >= rows / 100
