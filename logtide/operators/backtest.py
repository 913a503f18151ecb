"""Testing the bot classifier as it would have run: each day scored by a model of all days before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators import models

BUCKETS = 1024  # of scores from 0 to 1, so that no window holds all scores of a group


def rank_quality(scored: DataFrame, group: str, threshold: float = models.BOT_THRESHOLD) -> DataFrame:
    """``test_rows``, ``test_bots``, ``auc``, ``precision`` and ``recall`` of each group of ``(group, label, bot_score)`` rows.

    ``auc`` is the share of pairs of a bot and another row in which the bot scores higher, ties counting half. It is exact:
    rows are first added up by score, then scores are ranked within their bucket and buckets within the group. What would
    divide by zero is null.
    """
    by_score = scored.groupBy(group, "bot_score").agg(F.count_if(F.col("label") == 1).alias("bots"), F.count_if(F.col("label") != 1).alias("others"))
    by_score = by_score.withColumn("bucket", F.floor(F.col("bot_score") * BUCKETS))
    lower = Window.rowsBetween(Window.unboundedPreceding, -1)
    buckets = by_score.groupBy(group, "bucket").agg(F.sum("others").alias("all_others"))
    buckets = buckets.select(group, "bucket", F.sum("all_others").over(lower.partitionBy(group).orderBy("bucket")).alias("before"))
    within = F.sum("others").over(lower.partitionBy(group, "bucket").orderBy("bot_score"))
    ranked = by_score.withColumn("within", within).join(buckets, [group, "bucket"])
    below = F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))
    flagged = F.col("bot_score") >= threshold

    def total(n: Column) -> Column:
        return F.coalesce(F.sum(n), F.lit(0))

    sums = ranked.groupBy(group).agg(
        F.sum(F.col("bots") + F.col("others")).alias("test_rows"), F.sum("bots").alias("test_bots"),
        F.sum(F.col("bots") * (below + F.col("others") / 2)).alias("wins"), total(F.when(flagged, F.col("bots"))).alias("hits"),
        total(F.when(flagged, F.col("bots") + F.col("others"))).alias("flagged"))
    return sums.select(group, "test_rows", "test_bots", F.try_divide("wins", F.col("test_bots") * (F.col("test_rows") - F.col("test_bots"))).alias("auc"),
                       F.try_divide("hits", "flagged").alias("precision"), F.try_divide("hits", "test_bots").alias("recall"))


def backtest_bot_classifier(engineered: DataFrame) -> DataFrame:
    """Quality of the bot classifier for each day but the first, trained on all rows of the days before it.

    ``engineered`` is read once a day and should be persisted. Categories are indexed by earlier days only, too.
    """
    events = engineered.withColumn("day", F.to_date("event_time"))
    per_day = {r.day: r["count"] for r in events.groupBy("day").count().collect()}
    tested, earlier = [], 0
    for day in sorted(per_day):
        if earlier:
            train, test = events.where(F.col("day") < day), events.where(F.col("day") == day)
            pre = models.fit_preprocessing(train)
            learned = pre.transform(train).withColumns({"label": F.col("is_bot"), "held_out": F.lit(False)})
            scored = models.score_bots(pre.transform(test), models.train_bot_classifier(learned))
            tested.append(scored.select("day", F.lit(earlier).cast("bigint").alias("training_rows"), F.col("is_bot").alias("label"), "bot_score"))
        earlier += per_day[day]
    if not tested:
        scored = events.limit(0).select("day", F.lit(0).cast("bigint").alias("training_rows"), F.col("is_bot").alias("label"), F.lit(0.0).alias("bot_score"))
    else:
        scored = reduce(DataFrame.unionByName, tested)
    scored = scored.checkpoint()
    sizes = scored.groupBy("day").agg(F.first("training_rows").alias("training_rows"))
    return rank_quality(scored, "day").join(sizes, "day").select("day", "training_rows", "test_rows", "test_bots", "auc", "precision", "recall")
