"""Comment words and waiting times on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

from tests import fixtures
from ticketscope.operators.enrich import build_facts
from ticketscope.plans.satisfaction import comment_words_by_rating, csat_by_waiting_time
from ticketscope.sources.schemas import SURVEYS


def test_words_with_accents_emoji_and_digits(spark):
    """Made-up comments; the first is submitted twice, and the last three don't count."""
    comments = [("Très LENT, très lent!", 1), ("Très LENT, très lent!", 1), ("été 😀slow😀 2nd 22", 2), ("slow-ish", 5), ("😀 42 ...", 4),
                ("", 3), (None, 1), ("slow", 9), ("slow", None)]
    rows = [("T1", "M1", rating, text, dt.datetime(2025, 1, 1)) for text, rating in comments]
    got = {r.word: r for r in comment_words_by_rating(spark.createDataFrame(rows, SURVEYS)).collect()}
    assert {w: (r.responses, r.unhappy) for w, r in got.items()} == {
        "très": (1, 1), "lent": (1, 1), "été": (1, 1), "slow": (2, 1), "2nd": (1, 1), "ish": (1, 0)}
    assert math.isclose(got["slow"].log_odds, math.log((1.5 / 1.5) / (1.5 / 2.5)))


def test_falling_curve(spark):
    """Made-up waits in seconds with ratings; 61 seconds are two minutes, and a rise is levelled out by weight."""
    waits = [(0, 5), (60, 3), (61, 4), (120, 5), (180, 1), (181, 2), (-60, 5)]
    start = dt.datetime(2024, 1, 1)
    tickets = [(f"T{k}", str(start), str(start + dt.timedelta(seconds=s)), "A1", "M1") for k, (s, _) in enumerate(waits)]
    desk = fixtures.desk(spark, tickets, [(f"T{k}", "M1", rating) for k, (_, rating) in enumerate(waits)])
    got = csat_by_waiting_time(build_facts(*desk)).collect()
    assert [(r.minutes, r.responses, r.avg_csat, round(r.fitted_csat, 9)) for r in got] == [
        (0, 1, 5.0, 5.0), (1, 1, 3.0, 4.0), (2, 2, 4.5, 4.0), (3, 1, 1.0, 1.5), (4, 1, 2.0, 1.5)]


def test_no_responses(spark):
    desk = fixtures.desk(spark, surveys=[])
    assert csat_by_waiting_time(build_facts(*desk)).collect() == []
    assert comment_words_by_rating(desk[3]).collect() == []
