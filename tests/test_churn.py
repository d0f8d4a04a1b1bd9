"""Churn risk on made-up listeners whose habits are known."""

from __future__ import annotations

import datetime as dt

import numpy as np

from encore.operators.churn import churn_risk

START = dt.datetime(2024, 1, 1)


def made_up_plays(seed=2, listeners=800, days=42):
    """Listeners who play between once in three weeks and daily."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(listeners):
        for at in rng.uniform(0, days, rng.poisson(days * rng.choice([0.05, 0.15, 0.5, 1]))):
            rows.append((f" L{i}@example.org" if len(rows) % 2 else f"l{i}@Example.org", START + dt.timedelta(days=float(at))))
    return rows


def test_risk_ranks_and_matches_those_who_stop(spark):
    rows = made_up_plays()
    df = spark.createDataFrame(rows + [(None, START), (" ", START), ("x@example.org", None)], "user_email string, played_at timestamp")
    got = churn_risk(df).collect()
    end = max(at for _, at in rows) - dt.timedelta(days=7)
    before, after = ({e.strip().lower() for e, at in rows if (at <= end) == early} for early in (True, False))
    assert {r.email: r.stopped for r in got} == {e: e not in after for e in before}
    gone, stay = (np.array([r.risk for r in got if r.stopped == s]) for s in (True, False))
    assert min(len(gone), len(stay)) >= 100
    assert abs(np.r_[gone, stay].mean() - len(gone) / len(got)) < 0.05
    assert (gone[:, None] > stay).mean() + (gone[:, None] == stay).mean() / 2 > 0.7


def test_later_plays_change_no_risk(spark):
    rows, cutoff = made_up_plays(3, 200), START + dt.timedelta(days=30)
    schema = "user_email string, played_at timestamp"
    whole, early = ({r.email: (r.stopped, round(r.risk, 9)) for r in churn_risk(spark.createDataFrame(part, schema), cutoff=cutoff).collect()}
                    for part in (rows, [r for r in rows if r[1] <= cutoff]))
    assert {e: risk for e, (_, risk) in whole.items()} == {e: risk for e, (_, risk) in early.items()}
    assert all(stopped is None for stopped, _ in early.values()) and None not in {s for s, _ in whole.values()}


def test_few_plays(spark):
    schema = "user_email string, played_at timestamp"
    assert churn_risk(spark.createDataFrame([], schema)).count() == 0
    one = churn_risk(spark.createDataFrame([("a@example.org", START)], schema), cutoff=START).collect()
    assert [(r.email, r.stopped, r.risk) for r in one] == [("a@example.org", None, 0.5)]


def test_scoring_sends_no_model_to_tasks(spark, capsys):
    risk = churn_risk(spark.createDataFrame(made_up_plays(4, 200), "user_email string, played_at timestamp"))
    risk.explain("extended")
    assert "UDF" not in capsys.readouterr().out
    assert all(0 < r.risk < 1 for r in risk.collect())
