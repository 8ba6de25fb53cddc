"""Previous-action labels, transitions and point-in-time history against a
brute-force pandas version on random actions built here, with same-day
actions, NULL and off-scale ratings and one company holding most rows."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from creditlens.functions.scale import RATING_SCALE
from creditlens.operators import history

RATINGS = RATING_SCALE[:8] + [None, "NR", "bbb+", " BBB"]


def _actions(seed: int = 3, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for action_id in rng.sample(range(1, 10 * n), n):
        company = "HOT" if rng.random() < 0.6 else f"C{rng.randint(1, 12)}"
        date = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
        rows.append((action_id, company, date, rng.choice(RATINGS), "kept"))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "action_id long, company_id string, date date, "
                                       "rating string, rationale string")


def _expected_previous(rows):
    pdf = pd.DataFrame(rows, columns=["action_id", "company_id", "date", "rating", "rationale"])
    pdf = pdf.sort_values(["company_id", "date", "action_id"])
    pdf["previous_rating"] = pdf.groupby("company_id")["rating"].shift(1)
    pdf["first"] = pdf.groupby("company_id").cumcount() == 0
    return pdf


def test_previous_action_matches_bruteforce(spark):
    rows = _actions()
    got = {r["action_id"]: (r["previous_rating"], r["review_type"])
           for r in history.rating_actions(_frame(spark, rows)).collect()}
    pdf = _expected_previous(rows)
    want = {int(r.action_id): (None if pd.isna(r.previous_rating) else r.previous_rating,
                               "Regular Review" if r.first else "Rating Action")
            for r in pdf.itertuples()}
    assert got == want


def test_transitions_match_bruteforce(spark):
    rows = _actions(seed=5)
    pdf = _expected_previous(rows)
    ok = pdf["rating"].isin(RATING_SCALE) & pdf["previous_rating"].isin(RATING_SCALE)
    want = pdf[ok].groupby(["previous_rating", "rating"]).size().to_dict()
    got = {(r["from_rating"], r["to_rating"]): r["transitions"]
           for r in history.rating_transitions(_frame(spark, rows)).collect()}
    assert got == want


def test_history_before_matches_bruteforce(spark):
    rows = _actions(seed=9)
    points = [("HOT", dt.date(2025, 1, 20)), ("HOT", dt.date(2025, 1, 1)), ("C1", dt.date(2025, 2, 5)),
              ("NONE", dt.date(2025, 1, 10))]
    pts = spark.createDataFrame(points, "company_id string, date date")
    got = {(r["company_id"], r["date"]): (r["rating_updates"], r["unique_ratings"],
                                          r["first_rating_date"], r["prior_rating"])
           for r in history.history_before(pts, _frame(spark, rows)).collect()}
    pdf = pd.DataFrame(rows, columns=["action_id", "company_id", "date", "rating", "rationale"])
    for company, point in points:
        sub = pdf[(pdf.company_id == company) & (pdf.date < point)]
        rated = sub[sub.rating.notna()].sort_values(["date", "action_id"])
        want = (int(sub.rating.notna().sum()), int(sub.rating.dropna().nunique()),
                sub.date.min() if len(sub) else None,
                rated.rating.iloc[-1] if len(rated) else None)
        assert got[(company, point)] == want
