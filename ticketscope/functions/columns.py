"""Column expressions shared by every ticket job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default service-level target, in minutes.
SLA_MINUTES = 60

# White space as the desk's exports contain it: ASCII space, tab and line
# breaks plus every Unicode space separator (non-breaking space included).
WHITE_SPACE = r"[\s\x{0B}\x{85}\p{Z}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, fraction dropped.

    For TIMESTAMP_NTZ the value is the wall clock: no zone or daylight-saving
    shift applies.
    """
    return F.unix_timestamp(_col(ts))


def resolution_seconds(start: str | Column = "created_at", end: str | Column = "closed_at") -> Column:
    """Whole seconds from start to end, each truncated to its second; NULL if either is NULL."""
    return epoch_seconds(end) - epoch_seconds(start)


def resolution_minutes(start: str = "created_at", end: str = "closed_at") -> Column:
    """Resolution time in minutes as a double; negative when closed before created."""
    return F.expr(f"(unix_timestamp({end}) - unix_timestamp({start})) / 60")


def seconds_from_minutes(minutes: str | Column) -> Column:
    """Recover the whole seconds behind a minutes value made by resolution_minutes.

    Aggregating integers keeps means exact and independent of partitioning.
    """
    return F.round(_col(minutes) * 60).cast("long")


def sla_flag(minutes: str | Column, threshold_min: int = SLA_MINUTES) -> Column:
    """1 when the time is at or under the threshold (negative passes), else 0; NULL gives 0."""
    if isinstance(minutes, str):
        return F.expr(f"CAST(CASE WHEN {minutes} <= {int(threshold_min)} THEN 1 ELSE 0 END AS INT)")
    return F.when(minutes <= F.lit(threshold_min), F.lit(1)).otherwise(F.lit(0)).cast("int")


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 1, places: int = 2) -> Column:
    """scale * num / den rounded half away from zero to `places` decimals, as a double.

    Computed with exact integer arithmetic, so results do not depend on the
    order in which partial sums were added. NULL when den is 0 or NULL.
    """
    m = 10**places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(n) * F.lit(2 * scale * m) + d, d * F.lit(2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(m))


def rounded_ratio_sql(num: str, den: str, scale: int = 1, places: int = 2) -> str:
    """SQL text of rounded_ratio over SQL expressions `num` and `den`.

    Parsed once in the JVM, so a measure costs one call to build instead of
    one per operator.
    """
    m = 10**places
    n, d = f"CAST(({num}) AS DECIMAL(38,0))", f"CAST(({den}) AS DECIMAL(38,0))"
    q = f"(abs({n}) * {2 * scale * m} + {d}) div ({d} * 2)"
    return (f"CASE WHEN {d} > 0 THEN CAST(CASE WHEN {n} < 0 THEN -({q}) ELSE {q} END AS DOUBLE) / {m} END")


def iso_week(ts: str | Column) -> Column:
    """ISO week number 1-53 of a timestamp, without the year."""
    return F.weekofyear(_col(ts)).cast("int")


def iso_year(ts: str | Column) -> Column:
    """ISO week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def trim_space(c: str | Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def squeeze_space(c: str | Column) -> Column:
    """Trim, and turn every inner run of white space into one space."""
    return F.regexp_replace(trim_space(c), rf"{WHITE_SPACE}+", " ")


def folded(c: str | Column) -> Column:
    """Trimmed and lower-cased text, for case- and padding-blind comparison."""
    return F.lower(trim_space(c))


def canonical_label(c: str | Column, spellings: Sequence[str]) -> Column:
    """Map a label to its listed spelling ignoring case and padding; NULL if none matches."""
    key = folded(c)
    out = None
    for s in spellings:
        out = (F.when(key == F.lit(s.lower()), F.lit(s)) if out is None
               else out.when(key == F.lit(s.lower()), F.lit(s)))
    return out


def label_is_bad(c: str | Column, spellings: Sequence[str]) -> Column:
    """True when a non-NULL label matches none of the listed spellings."""
    return _col(c).isNotNull() & ~folded(c).isin([s.lower() for s in spellings])


def title_words(c: str | Column) -> Column:
    """Trim, then give each word an upper-case first letter and lower-case rest."""
    return F.initcap(trim_space(c))


def age_band(age: str | Column) -> Column:
    """'<30', '30-44', '45-59' or '60+'; NULL stays NULL (a stored 0 falls in '<30')."""
    a = _col(age)
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a < 30, F.lit("<30"))
            .when(a < 45, F.lit("30-44"))
            .when(a < 60, F.lit("45-59"))
            .otherwise(F.lit("60+")))


def tenure_band(days: str | Column) -> Column:
    """'before_hire', '<1y', '1-3y' or '3y+' from whole days employed; NULL stays NULL."""
    d = _col(days)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d < 0, F.lit("before_hire"))
            .when(d < 365, F.lit("<1y"))
            .when(d < 1095, F.lit("1-3y"))
            .otherwise(F.lit("3y+")))


def parse_date(c: str | Column, *patterns: str) -> Column:
    """First pattern that parses the text as a date; NULL when none does."""
    pats = patterns or ("yyyy-MM-dd",)
    return F.coalesce(*[F.try_to_date(_col(c), p) for p in pats])
