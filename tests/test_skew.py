"""The busiest agent and member are split by adaptive execution when the wide
table is joined by shuffle, and the split changes no result."""

from __future__ import annotations

from ticketscope.operators.enrich import build_facts
from ticketscope.plans import reports
from ticketscope.sources.desk import read_desk
from tests.conftest import data_dir

# Thresholds scaled down to the test tables, and no broadcasts, so the joins
# shuffle the way they do on large inputs.
SHUFFLE_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.shuffle.partitions": "64",
}


def test_hot_keys_are_split_without_changing_results(spark, capsys):
    d = read_desk(spark, data_dir("sf0.01"))
    want = sorted(map(tuple, reports.agent_leaderboard(
        build_facts(d.tickets, d.agents, d.members, d.surveys)).collect()), key=str)
    old = {k: spark.conf.get(k, None) for k in SHUFFLE_JOINS}
    try:
        for k, v in SHUFFLE_JOINS.items():
            spark.conf.set(k, v)
        # Many input splits, as a large table has: skewed partitions are split by map output.
        facts = build_facts(d.tickets.repartition(16), d.agents, d.members, d.surveys)
        report = reports.agent_leaderboard(facts)
        got = sorted(map(tuple, report.collect()), key=str)
        capsys.readouterr()
        report.explain()
        plan = capsys.readouterr().out
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan
    assert got == want
