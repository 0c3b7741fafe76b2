"""Jobs on Monte Carlo lift results: scans, summaries, audits and the bootstrap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lift as lift_ops
from ..session import output_path
from ..sources import feeds, sinks
from . import inputs

BOOTSTRAP_COLUMNS = ["itr_idx", "exposed_response_rate", "nonexposed_response_rate", "lift"]


def lift_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed usable lift lines; rejected lines are stored aside with a reason."""
    lines = inputs.lift_lines(spark, data_dir)
    sinks.write_table(feeds.lift_rejects(lines), "lift_feed_rejects")
    return feeds.scan_lift(lines)


def lift_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: five-number summary, mean, 90% and 95% intervals, last iteration."""
    return lift_ops.lift_summary(inputs.lift_lines(spark, data_dir))


def lift_iteration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: usable and rejected lines, repeated and missing iterations."""
    return lift_ops.iteration_audit(inputs.lift_lines(spark, data_dir))


def lift_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: approximate quartiles and 95% interval ends of lift."""
    return lift_ops.lift_quantiles_approx(inputs.lift_lines(spark, data_dir))


def bootstrap_lift(spark: SparkSession, data_dir: str, iterations: int = 2000,
                   seed: int = 7) -> DataFrame:
    """Bootstrap lift iterations over the response labels, also written as lift lines.

    The lines land in a run folder under the output root, in the same
    pipe-delimited layout the lift summary reads.
    """
    labelled = inputs.labelled(spark, data_dir)
    its = lift_ops.bootstrap_iterations(labelled, iterations, seed)
    folder = output_path(spark, "lift_runs", "bootstrap", f"monte_carlo_{iterations}_{seed}")
    sinks.write_pipe_lines(its, folder, BOOTSTRAP_COLUMNS)
    return its


RUN_SETTING = r"monte_carlo_([0-9]+)_([0-9]+)$"


def lift_interval_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Monte Carlo setting (iterations, sample size from the run folder name):
    runs, mean lift and mean widths of the 95% and 90% intervals.

    Shows how the interval narrows as the sample grows, the comparison made
    across settings when runs are repeated with more iterations or larger samples.
    """
    per_run = lift_ops.lift_summary(inputs.lift_lines(spark, data_dir))
    setting = per_run.select(
        F.regexp_extract("run", RUN_SETTING, 1).try_cast("bigint").alias("iterations"),
        F.regexp_extract("run", RUN_SETTING, 2).try_cast("bigint").alias("sample_size"),
        "average", (F.col("hi95") - F.col("lo95")).alias("w95"), (F.col("hi90") - F.col("lo90")).alias("w90"))
    return (setting.groupBy("iterations", "sample_size")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("average").alias("mean_lift"),
                 F.avg("w95").alias("mean_width_95"), F.avg("w90").alias("mean_width_90")))
