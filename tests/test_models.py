"""Models: held-out quality, one-class input, planted outliers, schedule replay and bundle round trip."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from logtide.operators.backtest import backtest_bot_classifier, rank_quality
from logtide.operators.features import engineer_features
from logtide.sources.tables import RAW_EVENT_SCHEMA

# Rows built below (including planted outliers) are made up for these tests.


def test_rank_quality_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = [(day, float(rng.random() < share), rng.choice([0.0, 0.2, 0.7, 0.7004, 0.9, 1.0, round(rng.random(), 3)]))
            for day, share, n in (("a", 0.3, 200), ("b", 0.0, 20), ("c", 1.0, 5)) for _ in range(n)]
    found = {r.day: r for r in rank_quality(spark.createDataFrame(rows, "day string, label double, bot_score double"), "day").collect()}
    for day, got in found.items():
        bots, others = ([s for d, label, s in rows if d == day and label == kind] for kind in (1.0, 0.0))
        wins = [(b > o) + (b == o) / 2 for b in bots for o in others]
        hits, flagged = (sum(s >= 0.7 for s in side) for side in (bots, bots + others))
        expected = (len(bots + others), len(bots), sum(wins) / len(wins) if wins else None, hits / flagged if flagged else None, hits / len(bots) if bots else None)
        assert (got.test_rows, got.test_bots, got.auc, got.precision, got.recall) == pytest.approx(expected)


def test_backtest_learns_from_earlier_days_only(spark):
    # Made-up traffic: bots are told by how many requests an address makes, from the second day on.
    rows = [(f"2026-11-{day:02}T{hour:02}:{m:02}:{s:02}", f"10.0.{day}.{hour}" if bot else f"10.1.{hour}.{m}", bot)
            for day in (3, 4, 6) for hour in range(2) for m in range(4) for s in range(0, 60, 5) for bot in ((1, 0) if s == 0 else (1,))]
    events = spark.createDataFrame(rows, "timestamp string, ip string, is_bot int").withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in RAW_EVENT_SCHEMA if f.name not in ("timestamp", "ip", "is_bot")})
    found = backtest_bot_classifier(engineer_features(events).persist()).orderBy("day").collect()
    assert [(str(r.day), r.training_rows, r.test_rows, r.test_bots) for r in found] == [("2026-11-04", 104, 104, 96), ("2026-11-06", 208, 104, 96)]
    assert all(r.auc > 0.99 for r in found)
