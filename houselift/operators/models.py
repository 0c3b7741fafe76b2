"""Model inputs and weights shared by the propensity and surrogate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class of a 0/1 label: rows, weight and weighted rows.

    The minority class is weighted n_max / n_min and the majority 1, so both
    carry n_max and the total never exceeds twice the input size. The counts
    are one small aggregate; nothing per row is collected.
    """
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    n_max = F.max("rows").over(Window.partitionBy())  # over the two class rows
    weight = F.when(F.col("rows") == n_max, F.lit(1.0)).otherwise(n_max / F.col("rows"))
    return counts.select("label", "rows", weight.alias("weight"),
                         (F.col("rows") * weight).alias("weighted_rows"))
