"""Model quality on held-out tickets, split integrity, and the effects fit
against an exact dense solve of the same least-squares problem."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketscope.operators import models
from ticketscope.operators.effects import fit_effects
from ticketscope.plans import jobs
from ticketscope.plans.reference import reference_sql
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csat_model_beats_mean(spark, folder):
    path = data_dir(folder)
    held = jobs.csat_rating_model(spark, path, tempfile.mkdtemp()).toPandas()
    facts = jobs.dashboard_data(spark, path)
    ex = models.csat_features(facts).withColumn("_u", models.hash_uniform(42))
    train_ids = {r[0] for r in ex.where(F.col("_u") < 0.8).select("ticket_id").distinct().collect()}
    train_mean = ex.where(F.col("_u") < 0.8).agg(F.avg("label")).first()[0]
    assert not train_ids & set(held.ticket_id)
    assert held.predicted.between(1, 5).all()
    assert held.actual.between(1, 5).all()
    rmse = np.sqrt(((held.predicted - held.actual) ** 2).mean())
    base = np.sqrt(((train_mean - held.actual) ** 2).mean())
    assert rmse <= 0.9 * base, (rmse, base)


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = np.argsort(scores, kind="mergesort")
    s, y = scores[order], labels[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_breach_model_auc(spark, folder):
    held = jobs.sla_breach_model(spark, data_dir(folder), tempfile.mkdtemp()).toPandas()
    assert held.ticket_id.is_unique
    assert held.probability.between(0, 1).all()
    assert _auc(held.breach.values, held.probability.values) >= 0.75


def test_split_is_repeatable_and_partition_independent(spark):
    t = spark.read.parquet(data_dir("sf0.001") + "/support_tickets.parquet")
    a = t.select("ticket_id", models.hash_uniform(7).alias("u")).collect()
    b = t.repartition(13).select("ticket_id", models.hash_uniform(7).alias("u")).collect()
    assert dict(a) == dict(b)


def _exact_effects(rows, lam):
    agents = sorted({r[0] for r in rows})
    members = sorted({r[1] for r in rows})
    ai = np.array([agents.index(r[0]) for r in rows])
    mi_map = {m: i for i, m in enumerate(members)}
    mi = np.array([mi_map[r[1]] for r in rows])
    r = np.array([float(x[2]) for x in rows])
    J, K, N = len(agents), len(members), len(r)
    # Dense normal equations for x = [mu, a, b]; the penalty covers a and b only.
    X = np.zeros((N, 1 + J + K))
    X[:, 0] = 1.0
    X[np.arange(N), 1 + ai] = 1.0
    X[np.arange(N), 1 + J + mi] = 1.0
    P = lam * np.eye(1 + J + K)
    P[0, 0] = 0.0
    x = np.linalg.solve(X.T @ X + P, X.T @ r)
    return x[0], dict(zip(agents, x[1:1 + J])), dict(zip(agents, np.bincount(ai, minlength=J)))


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_effects_match_exact_minimiser(spark, folder):
    path = data_dir(folder)
    got = {r.agent_id: r for r in jobs.agent_csat_adjusted(spark, path, 5.0).collect()}
    rows = duck(path).sql(
        "SELECT agent_id, member_id, csat_rating FROM (" + reference_sql("dashboard_data") + ") d "
        "WHERE agent_id IS NOT NULL AND member_id IS NOT NULL AND csat_rating BETWEEN 1 AND 5").fetchall()
    mu, effects, counts = _exact_effects(rows, 5.0)
    assert set(got) == set(effects)
    for agent, e in effects.items():
        assert got[agent].ratings == counts[agent]
        assert abs(got[agent].effect - e) <= 1e-3
        assert abs(got[agent].adjusted_csat - (mu + e)) <= 1e-3 * abs(mu + e)


def test_a_round_of_the_effects_fit_has_few_jobs(spark):
    # Made-up ratings of 20 agents by 50 members.
    ratings = spark.createDataFrame([(f"A{k % 20}", f"M{k * k % 50}", 1 + k * 7 % 5) for k in range(400)], "agent_id string, member_id string, rating long")
    spark.sparkContext.setJobGroup("effects", "effects")
    rounds = fit_effects(ratings).iterations
    spark.sparkContext.setJobGroup("others", "others")
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("effects"))
    assert jobs_run <= 9 * (rounds + 2)
