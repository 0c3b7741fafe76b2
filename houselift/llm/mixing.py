"""Mixing sources to target weights by repeating documents.

The target of a source over the words it has is its repetition rate. Each
document is taken floor(rate) times, and once more with probability equal to the
fraction, decided by a seeded hash of the document, so that reruns agree and no
step has to see a source as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houselift.llm.tables import stored, table, unused

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: columns source, source_size, target, rate.

    Sources in order of code points, null last, weigh `weights` in turn and
    divide `share` times all words. No source gives more than `most` times its
    words; what it can't give goes to the others by weight. Both windows run
    over one row per source, not over documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), nth % len(weights))
    limit = F.col("source_size") * F.lit(float(most))
    # Filling up: in order of limit over weight, the sources met first reach their limit. The level at which
    # the others share the rest is the largest that any source would see as the first without a limit.
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    from_here = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("weight", weight)
            .withColumn("all_words", F.sum("source_size").over(everything))
            .withColumn("level", (F.col("all_words") * share - before) / from_here)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")))


def draw_key() -> Column:
    """Identifies a document in the draw."""
    return F.xxhash64("doc_id", "text")


def copies(rate: Column, *key: Column, seed: int = 0) -> Column:
    """How often a document is taken at a repetition rate; the key identifies it."""
    uniform = F.xxhash64(F.lit(seed), *key).cast("double") / 2.0**64 + 0.5
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("bigint")).cast("int")


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns.

    A null text has no words and is taken at its source's rate; a null source
    is a source. Documents without any word in the whole source are not taken.
    Equal rows draw alike. An empty table stays empty.
    """
    names = docs.columns
    source, rate, copy = unused(docs, "of_source", "rate", "copy")
    rates = stored(source_targets(docs.select(F.col("source"), text_size(F.col("text")).alias("size")))).select(F.col("source").alias(source), F.col("rate").alias(rate))
    return (docs.join(rates, F.col("source").eqNullSafe(F.col(source)))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies(F.col(rate), draw_key(), seed=seed))))
            .select(*names))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words the mix takes from it."""
    docs = table(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), draw_key().alias("draw")))
    rates = stored(source_targets(sizes)).withColumnRenamed("source", "__source")
    return (sizes.join(rates, F.col("source").eqNullSafe(F.col("__source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("rate"), F.col("draw"))).alias("taken"), "source"))
