"""Agent satisfaction adjusted for member leniency: a ridge two-way effects fit.

Minimises  sum (rating - mu - a[agent] - b[member])^2 + lam * (sum a^2 + sum b^2)
over all ratings, with mu unpenalised. The fit alternates two exact block
solves: (mu, b) given a, then (mu, a) given b. Each solve minimises the
objective over its block, so the objective falls at every step and the
iteration converges to the unique minimiser.

Ratings are first summed per (agent, member) pair, so every round reads the
pair table, never the raw ratings. A member's effect depends on the agents'
effects, its own pairs and mu alone, so a round solves both blocks in one pass
that shuffles the pairs once. Only a few scalars per round reach the driver: sums for the two means, and the largest change of an agent effect.
A member effect moves by at most the change of mu plus the largest change
of an agent effect, so those bound the convergence of both vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Up to so many agents, each task gets all their effects; more are joined by shuffle.
BROADCAST_AGENTS = 1_000_000


@dataclass(frozen=True)
class EffectsFit:
    mu: float
    agents: DataFrame  # agent_id, ratings, effect
    iterations: int


def _solve_agents(pairs: DataFrame, agents: DataFrame | None, lam: float) -> tuple[float, float, DataFrame]:
    """Exact mu and agent effects given the member effects that are best for those of `agents` (all 0 without it).

    Returns mu, the largest change of an effect, and (agent_id, n, a). With u and v of its
    pairs, a member's effect is u - v * (mean of the member solve).
    """
    if agents is None:
        rows = pairs.withColumns({c: F.lit(0.0) for c in ("a", "u", "v", "share")})
    else:
        own = Window.partitionBy("member_id")
        rows = (pairs.join(agents.select("agent_id", "a"), "agent_id")
                .withColumns({"rated": F.sum("c").over(own), "left": F.sum(F.col("s") - F.col("c") * F.col("a")).over(own)})
                .withColumns({"u": F.col("left") / (F.col("rated") + lam), "v": F.col("rated") / (F.col("rated") + lam),
                              "share": F.col("c") / F.col("rated")}))
    sums = rows.groupBy("agent_id").agg(
        F.sum("c").alias("n"), F.first("a").alias("before"), F.sum(F.col("s") - F.col("c") * F.col("u")).alias("r"),
        F.sum(F.col("c") * F.col("v")).alias("w"), F.sum(F.col("share") * F.col("u")).alias("us"),
        F.sum(F.col("share") * F.col("v")).alias("vs")).checkpoint()
    total = sums.agg(F.sum("us").alias("us"), F.sum("vs").alias("vs"),
                     *[F.sum(F.col(c) / (F.col("n") + lam)).alias(c) for c in ("r", "w", "n")]).first()
    of_members = total.us / total.vs if total.vs else 0.0
    mu = (total.r + of_members * total.w) / total.n
    effect = (F.col("r") + F.col("w") * of_members - F.col("n") * mu) / (F.col("n") + lam)
    solved = sums.select("agent_id", "n", effect.alias("a"), "before")
    moved = solved.agg(F.max(F.abs(F.col("a") - F.col("before")))).first()[0]
    return mu, moved, solved.drop("before")


def fit_effects(examples: DataFrame, lam: float = 5.0, tol: float = 1e-9, max_iter: int = 5000) -> EffectsFit:
    """Fit mu and agent and member effects from rows of (agent_id, member_id, rating).

    Groups of agents that share few members need many rounds. A fit that hasn't
    settled after `max_iter` raises an error. Without ratings there are no
    effects and mu is 0.
    """
    pairs = (examples.groupBy("agent_id", "member_id")
             .agg(F.count(F.lit(1)).alias("c"), F.sum(F.col("rating").cast("double")).alias("s"))
             .checkpoint())
    if pairs.isEmpty():
        return EffectsFit(0.0, pairs.select("agent_id", F.col("c").alias("ratings"), F.col("s").alias("effect")), 0)
    mu, _, agents = _solve_agents(pairs, None, lam)
    few = agents.count() <= BROADCAST_AGENTS
    for it in range(2, max_iter + 1):
        last = mu
        mu, moved, agents = _solve_agents(pairs, F.broadcast(agents) if few else agents, lam)
        if max(moved, abs(mu - last)) < tol:
            break
    else:
        raise RuntimeError(f"the agent effects still moved after {max_iter} rounds")
    # A last exact solve against the final member effects keeps mu and a consistent.
    mu, _, agents = _solve_agents(pairs, F.broadcast(agents) if few else agents, lam)
    return EffectsFit(mu, agents.select("agent_id", F.col("n").cast("long").alias("ratings"), F.col("a").alias("effect")), it)


def agent_csat_adjusted(facts: DataFrame, lam: float = 5.0) -> DataFrame:
    """Per agent: ratings, effect and mu + effect, from wide rows with ratings 1-5."""
    examples = (facts.where(F.col("agent_id").isNotNull() & F.col("member_id").isNotNull()
                            & F.col("csat_rating").between(1, 5))
                .select("agent_id", "member_id", F.col("csat_rating").alias("rating")))
    fit = fit_effects(examples, lam)
    return fit.agents.select("agent_id", "ratings", "effect",
                             (F.lit(fit.mu) + F.col("effect")).alias("adjusted_csat"))
