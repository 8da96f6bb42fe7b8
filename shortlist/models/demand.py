"""Predict which dataset names will be requested again."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, log, to_date, when

from shortlist.functions.times import clock_time
from shortlist.models.classifier import INTERCEPT, fit_probability
from shortlist.operators.probing import select_named_probes
from shortlist.sources.tables import Tables
from shortlist.workspace import materialize

HORIZON = timedelta(days=7)
FEATURES = ("log_probes", "log_days")
# The prior assumes the odds of a repeat grow with the square roots of a name's probe count and active day count.
PRIOR_WEIGHTS = {INTERCEPT: -1.0, **dict.fromkeys(FEATURES, 0.5)}


def _build_examples(probes: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features as of ``cutoff`` for each name probed by then; ``label`` is whether it is probed again later."""
    time = col("appended_at")
    is_past = col("is_past")
    daily_counts = probes.groupBy(
        "clean_name", (time <= clock_time(cutoff)).alias("is_past"), to_date(time)
    ).count()
    name_stats = daily_counts.groupBy("clean_name").agg(
        F.sum(when(is_past, col("count"))).alias("n_past"),
        count_if(is_past).alias("n_days"),
        bool_or(~is_past).alias("label"),
    )
    return name_stats.filter("n_past > 0").withColumns(
        {"log_probes": log("n_past"), "log_days": log("n_days")}
    )


def predict_repeats(probes: DataFrame, start: datetime, cutoff: datetime) -> DataFrame:
    """Predict the ``probability`` that each name probed from ``start`` to ``cutoff`` is probed in the next week.

    The model is trained with a cutoff one week earlier, so its labels are known at ``cutoff``. The training window
    is a week shorter, so counts are scaled down to that length before scoring.
    """
    history = probes.filter(col("appended_at") <= clock_time(cutoff))
    examples = materialize(_build_examples(history, cutoff - HORIZON), "examples")
    train_window, scoring_window = (
        max(end - start, timedelta(days=1)) for end in (cutoff - HORIZON, cutoff)
    )
    log_scale = log(lit(train_window / scoring_window))
    scaled = _build_examples(probes, cutoff).withColumns(
        {feature: col(feature) + log_scale for feature in FEATURES}
    )
    return scaled.withColumn("probability", fit_probability(examples, PRIOR_WEIGHTS))


def predict_repeat_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict which names will be probed again within a week, to decide what to keep or prefetch.

    The last week of the topic is held out, and ``probed_again`` is the actual outcome for that week.
    """
    messages = Tables(spark, tables_dir).probes()
    start, end = messages.agg(F.min("appended_at"), F.max("appended_at")).first()
    probes = materialize(
        select_named_probes(messages).select("clean_name", "appended_at"), "probes"
    )
    now = datetime.now()
    predictions = predict_repeats(probes, start or now, (end or now) - HORIZON)
    return predictions.selectExpr(
        "clean_name", "n_past", "label AS probed_again", "probability"
    )
