"""The score feed: validation, calibration, separation and score-based lift.

Most analyses use the *kept* rows: typed score rows without their file
position, de-duplicated, with a household, a 0/1 exposure status and p1 in
[0, 1].
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from ..session import materialize
from ..sources.feeds import SCORE_COLUMNS

NUMERIC = ["estimated_hh_income", "household_size", "number_adults", "number_children"]
FLAGS = ["tvonly", "webonly", "tvandweb"]


def without_position(scanned: DataFrame) -> DataFrame:
    return scanned.select(*SCORE_COLUMNS)


def complete_rows(scanned: DataFrame) -> DataFrame:
    """Rows with all twelve fields present (unreadable values are NULL); repeats kept."""
    rows = without_position(scanned)
    cond: Column = F.lit(True)
    for c in SCORE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def kept_rows(scanned: DataFrame) -> DataFrame:
    """Distinct rows with a household, status 0 or 1 and p1 in [0, 1]."""
    return (without_position(scanned).distinct()
            .where(F.col(KEY).isNotNull() & F.col("exposurestatus").isin(0, 1)
                   & F.col("p1").between(0.0, 1.0)))


def consistency(scanned: DataFrame) -> DataFrame:
    """Rows breaking each rule that links probabilities, class, flags and status."""
    p0, p1, pred, status = F.col("p0"), F.col("p1"), F.col("predict"), F.col("exposurestatus")
    in_range = p1.isNotNull() & p1.between(0.0, 1.0)
    flags_ok = F.lit(True)
    for f in FLAGS:
        flags_ok = flags_ok & F.coalesce(F.col(f).isin("0", "1"), F.lit(False))
    any_flag = F.lit(False)
    for f in FLAGS:
        any_flag = any_flag | (F.col(f) == "1")
    rules = {
        "p1_range": ~in_range,
        "p0_p1_sum": p0.isNotNull() & p1.isNotNull() & (F.abs(p0 + p1 - 1.0) > 1e-9),
        "predict_threshold": in_range & pred.isNotNull()
        & (pred != F.when(p1 >= 0.5, 1).otherwise(0)),
        "flag_values": ~flags_ok,
        "status_vs_flags": flags_ok & F.coalesce(
            status != F.when(any_flag, 1).otherwise(0), F.lit(True)),
        "attribute_null": F.lit(False),
    }
    null_attr = F.lit(False)
    for c in NUMERIC:
        null_attr = null_attr | F.col(c).isNull()
    rules["attribute_null"] = null_attr
    one = scanned.agg(F.count(F.lit(1)).alias("checked"),
                      *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', {name}" for name in rules)
    return one.select(F.col("checked"), F.expr(f"stack({len(rules)}, {stack}) as (check, failing)")) \
        .select("check", "checked", "failing")


def calibration(kept: DataFrame) -> DataFrame:
    """Per tenth of p1: rows, mean p1, observed exposure rate and the gap."""
    b = F.least(F.floor(F.col("p1") * 10), F.lit(9)).cast("int")
    return (kept.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("p1").alias("mean_p1"),
                 F.avg("exposurestatus").alias("exposed_rate"))
            .withColumn("gap", F.col("exposed_rate") - F.col("mean_p1")))


def common_support(kept: DataFrame) -> DataFrame:
    """Per status: rows, p1 range, and rows outside the other group's p1 range."""
    stats = kept.groupBy("exposurestatus").agg(
        F.count(F.lit(1)).alias("rows"), F.min("p1").alias("min_p1"), F.max("p1").alias("max_p1"))
    other = stats.select(F.col("exposurestatus").alias("_other"),
                         F.col("min_p1").alias("_omin"), F.col("max_p1").alias("_omax"))
    tagged = kept.select("exposurestatus", "p1", (1 - F.col("exposurestatus")).alias("_other"))
    outside = (tagged.join(F.broadcast(other), "_other", "left")
               .groupBy("exposurestatus")
               .agg(F.max(F.col("_omin").isNotNull().cast("int")).alias("_has_other"),
                    F.count_if((F.col("p1") < F.col("_omin")) | (F.col("p1") > F.col("_omax")))
                    .alias("_outside")))
    return (stats.join(outside, "exposurestatus")
            .select("exposurestatus", "rows", "min_p1", "max_p1",
                    F.when(F.col("_has_other") == 1, F.col("_outside")).alias("outside")))


def confusion(kept_any: DataFrame) -> DataFrame:
    """Label by prediction counts, all four cells present, with shares."""
    rows = kept_any.where(F.col("exposurestatus").isin(0, 1) & F.col("predict").isin(0, 1))
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    one = rows.agg(F.count(F.lit(1)).alias("_total"), *[
        F.count_if((F.col("exposurestatus") == a) & (F.col("predict") == b)).alias(f"c{a}{b}")
        for a, b in cells])
    stack = ", ".join(f"{a}, {b}, c{a}{b}" for a, b in cells)
    long = one.select("_total", F.expr(f"stack(4, {stack}) as (label, prediction, rows)"))
    return long.select(F.col("label").cast("int"), F.col("prediction").cast("int"), "rows",
                       F.when(F.col("_total") > 0, F.col("rows") / F.col("_total")).alias("share"))


def exact_auc(df: DataFrame, score: str, label: str) -> tuple[int, int, float | None]:
    """Positives, negatives and the tie-corrected area under the ROC curve.

    Rows are first reduced to (score, class, count) with a partial aggregate,
    so the evaluator sorts distinct scores, not rows. The evaluator with
    ``numBins=0`` builds the curve from every distinct score with counts as
    weights, so tied scores count one half, the Mann-Whitney definition.
    """
    return exact_auc_by(df, score, label, None).get(None, (0, 0, None))


def exact_auc_by(df: DataFrame, score: str, label: str,
                 group: str | None) -> dict[object, tuple[int, int, float | None]]:
    """:func:`exact_auc` for each value of ``group`` (or the whole input when None).

    One grouped, checkpointed table of (group, score, class, count) serves
    every group's count and curve.
    """
    keys = [F.col(group).alias("_group")] if group else [F.lit(None).cast("string").alias("_group")]
    cells = materialize(
        df.select(*keys, F.col(score).cast("double").alias("_score"),
                  F.col(label).cast("double").alias("_label"))
        .where(F.col("_label").isin(0.0, 1.0))
        .groupBy("_group", "_score", "_label").agg(F.count(F.lit(1)).cast("double").alias("_weight")))
    counts = cells.groupBy("_group").agg(
        F.sum(F.when(F.col("_label") == 1, F.col("_weight"))).alias("p"),
        F.sum(F.when(F.col("_label") == 0, F.col("_weight"))).alias("n")).collect()
    out: dict[object, tuple[int, int, float | None]] = {}
    ev = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label", weightCol="_weight",
                                       metricName="areaUnderROC", numBins=0)
    for row in counts:
        pos, neg = int(row["p"] or 0), int(row["n"] or 0)
        key = row["_group"]
        if pos == 0 or neg == 0:
            out[key] = (pos, neg, None)
            continue
        part = cells.where(F.col("_group").eqNullSafe(F.lit(key)))
        out[key] = (pos, neg, float(ev.evaluate(part)))
    return out


def strata(kept: DataFrame, responders: DataFrame, n_strata: int = 5) -> DataFrame:
    """Lift within equal-width strata of p1, exposed against unexposed response."""
    r = responders.select(KEY).distinct().withColumn("_r", F.lit(1))
    rows = kept.select(KEY, "exposurestatus", "p1").join(r, KEY, "left") \
        .withColumn("response", F.coalesce("_r", F.lit(0)))
    s = (F.least(F.floor(F.col("p1") * n_strata), F.lit(n_strata - 1)) + 1).cast("int")
    e, u = F.col("exposurestatus") == 1, F.col("exposurestatus") == 0
    per = rows.groupBy(s.alias("stratum")).agg(
        F.count_if(e).alias("exposed_rows"), F.count_if(u).alias("unexposed_rows"),
        F.avg(F.when(e, F.col("response"))).alias("exposed_rate"),
        F.avg(F.when(u, F.col("response"))).alias("unexposed_rate"))
    lift = F.when(F.col("unexposed_rate") != 0,
                  (F.col("exposed_rate") - F.col("unexposed_rate")) / F.col("unexposed_rate"))
    return per.withColumn("lift", lift)


def inverse_probability_lift(rows: DataFrame, responders: DataFrame, trim: float = 0.01) -> DataFrame:
    """Lift from inverse-probability-weighted response rates, one row."""
    r = responders.select(KEY).distinct().withColumn("_r", F.lit(1))
    data = rows.join(r, KEY, "left").withColumn("response", F.coalesce("_r", F.lit(0)))
    p1 = F.col("p1")
    used = p1.isNotNull() & (p1 >= trim) & (p1 <= 1 - trim)
    e, u = used & (F.col("exposurestatus") == 1), used & (F.col("exposurestatus") == 0)
    we, wu = F.when(e, 1 / p1), F.when(u, 1 / (1 - p1))
    one = data.agg(
        F.count_if(used).alias("rows_used"), F.count_if(~used).alias("rows_trimmed"),
        (F.sum(we * F.col("response")) / F.sum(we)).alias("exposed_rate"),
        (F.sum(wu * F.col("response")) / F.sum(wu)).alias("unexposed_rate"))
    lift = F.when(F.col("unexposed_rate") != 0,
                  (F.col("exposed_rate") - F.col("unexposed_rate")) / F.col("unexposed_rate"))
    return one.withColumn("lift", lift)


# Distinct scores in one range of the nearest-score search.
RANGE_ROWS = 100_000


def nearest_controls(exposed: DataFrame, controls: DataFrame, score: str = "p1",
                     caliper: float = 0.01, buckets: int | None = None) -> DataFrame:
    """For each exposed row, the control with the nearest score within the caliper.

    Ties go to the smaller household id, then the smaller score; controls may
    serve many exposed rows. Only distinct scores matter for the search: the
    exposed side is reduced to its distinct scores and the control side to
    the smallest id per score, so repeated scores never pile up in one task.
    Both are cut into equal-count score ranges (bounds from an approximate
    quantile sketch); within a range a window finds the nearest control below
    and above each score, and a per-range carry (one row per range) supplies
    neighbours that sit in earlier or later ranges. No pairs are enumerated.
    """
    spark = exposed.sparkSession
    xs = exposed.select(F.col(score).alias("s")).distinct().withColumn("kind", F.lit(1))
    cs = (controls.groupBy(F.col(score).alias("s")).agg(F.min(KEY).alias("c_id"))
          .withColumn("kind", F.lit(0)))
    both = materialize(xs.withColumn("c_id", F.lit(None).cast("string")).unionByName(cs))
    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), both.count() // RANGE_ROWS)
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(both.approxQuantile("s", probs, 0.001))) if n > 1 else []
    splits = [-float("inf"), *bounds, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="s", outputCol="_b").transform(both) \
        if len(splits) > 2 else both.withColumn("_b", F.lit(0.0))
    ctrl = F.when(F.col("kind") == 0, F.struct(F.col("s").alias("cs"), F.col("c_id").alias("cid")))
    # Both frames end at the current row: a frame that ends with the range would be read anew for each row.
    up = Window.partitionBy("_b").orderBy("s", "kind").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("_b").orderBy(F.desc("s"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    scanned = bucketed.select(
        "_b", "s", "kind",
        F.last(ctrl, ignorenulls=True).over(up).alias("below"),
        F.last(ctrl, ignorenulls=True).over(down).alias("above"))
    # Neighbours across ranges: the last control of earlier ranges, the first of later ones.
    ends = bucketed.where(F.col("kind") == 0).groupBy("_b").agg(
        F.max_by(F.struct(F.col("s").alias("cs"), F.col("c_id").alias("cid")), "s").alias("_hi"),
        F.min_by(F.struct(F.col("s").alias("cs"), F.col("c_id").alias("cid")), "s").alias("_lo"))
    wb = Window.orderBy("_b")
    all_b = bucketed.select("_b").distinct()
    hi_by_b = ends.select("_b", "_hi", "_lo")
    full = (all_b.join(hi_by_b, "_b", "left")
            .select("_b",
                    F.last("_hi", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
                    F.first("_lo", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing)).alias("_next")))
    xs_found = (scanned.where(F.col("kind") == 1)
                .join(F.broadcast(full), "_b", "left")
                .select(F.col("s"), F.coalesce("below", "_prev").alias("b"),
                        F.coalesce("above", "_next").alias("a")))
    db = F.col("s") - F.col("b.cs")
    da = F.col("a.cs") - F.col("s")
    take_below = F.col("a").isNull() | (F.col("b").isNotNull() & (
        (db < da) | ((db == da) & (F.col("b.cid") <= F.col("a.cid")))))
    best = F.when(take_below, F.col("b")).otherwise(F.col("a"))
    matched = xs_found.select("s", best.alias("m")).where(F.col("m").isNotNull()) \
        .select("s", F.col("m.cs").alias("control_score"), F.col("m.cid").alias("control_id"),
                F.abs(F.col("s") - F.col("m.cs")).alias("distance")) \
        .where(F.col("distance") <= F.lit(caliper))
    return (exposed.join(matched, exposed[score] == matched["s"])
            .drop("s"))


def matched_sets(pairs: DataFrame, responders: DataFrame, control: str) -> DataFrame:
    """One row per control: its pairs, the exposed responders among them, and its own response.

    ``pairs`` has the exposed side's 0/1 ``response``. Pairs are counted per control
    before the control's response is looked up, so a control of many pairs is one row by then.
    """
    answered = responders.select(F.col(KEY).alias(control), F.lit(1).alias("_r")).distinct()
    return (pairs.groupBy(control).agg(F.count(F.lit(1)).alias("pairs"),
                                       F.sum("response").cast("bigint").alias("exposed_responders"))
            .join(answered, control, "left")
            .select(control, "pairs", "exposed_responders",
                    F.coalesce("_r", F.lit(0)).cast("bigint").alias("control_response")))


def matched_rates(sets: DataFrame) -> DataFrame:
    """One row: pairs and the response rates of both sides; the rates are NULL without pairs."""
    pairs = F.sum("pairs")
    return sets.agg(F.coalesce(pairs, F.lit(0)).alias("pairs"),
                    (F.sum("exposed_responders") / pairs).alias("exposed_rate"),
                    (F.sum(F.col("pairs") * F.col("control_response")) / pairs).alias("control_rate"))
