"""The wide ticket table without data that identifies a member or an agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.columns import age_band, calendar_date, trim_space
from ticketscope.operators.quality import gender_code

_BLOCK = 64
GROUP = ["age_band", "gender", "state"]


def keyed_id(column: str, secret: str) -> Column:
    """A one-way key of an id: its HMAC-SHA256 under the secret, as lower-case hex; NULL stays NULL.

    Equal ids get equal keys. Without the secret nobody can tell which id a key belongs to,
    not even by trying all ids.
    """
    key = secret.encode("utf-8")
    padded = [F.lit(bytes(b ^ pad for b in key.ljust(_BLOCK, b"\0"))) for pad in (0x36, 0x5C)]
    inner = F.unhex(F.sha2(F.concat(padded[0], F.encode(column, "UTF-8")), 256))
    return F.sha2(F.concat(padded[1], inner), 256)


def deidentified(facts: DataFrame, secret: str, k: int = 10) -> DataFrame:
    """One row per wide row, with keys for ids and age, gender and state only where `k` members share them.

    A combination of age band, gender and state that fewer than `k` different members
    have in the table is left out (all three NULL). Names, comments and exact times are
    never exported. The secret has 1 to 64 bytes.
    """
    if not 0 < len(secret.encode("utf-8")) <= _BLOCK:
        raise ValueError(f"the secret needs 1 to {_BLOCK} bytes")
    age = F.when(F.col("age").between(1, 120), F.col("age"))
    rows = facts.withColumns({"age_band": age_band(age), "gender": gender_code(), "state": F.upper(trim_space("state"))})
    common = (rows.groupBy(*[F.col(c).alias(f"_{c}") for c in GROUP]).agg(F.count_distinct("member_id").alias("_members"))
              .where(F.col("_members") >= k))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    shown = F.col("_members").isNotNull()
    return rows.join(common, same, "left").select(
        *[keyed_id(f"{c}_id", secret).alias(f"{c}_key") for c in ("ticket", "member", "agent")],
        calendar_date("created_at").alias("created_on"), "channel", "priority", "status", "resolution_time_min", "sla_met",
        "team", "location", *[F.when(shown, F.col(c)).alias(c) for c in GROUP], "csat_rating")
