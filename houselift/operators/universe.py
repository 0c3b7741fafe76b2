"""The household universe: merging the demographic sources.

Both sources describe households with the same seven text columns. The
universe is the bag union of both, restricted to complete rows (all six
attributes present) and de-duplicated on whole rows. A household whose
sources disagree therefore keeps one row per differing version; that is
reported by :func:`conflicts` rather than silently resolved.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import ATTRIBUTES, KEY, NUMERIC_ATTRIBUTES
from ..functions.parsing import int_from_text

COLUMNS = [KEY, *ATTRIBUTES]


def union_sources(sources: Sequence[DataFrame], columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Bag union of the sources after the same projection; repeats are kept."""
    projected = [s.select(*columns) for s in sources]
    out = projected[0]
    for s in projected[1:]:
        out = out.unionByName(s)
    return out


def complete_cases(df: DataFrame, columns: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Rows whose listed columns are all non-NULL (empty text counts as a value)."""
    cond: Column = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def build_universe(sources: Sequence[DataFrame]) -> DataFrame:
    """Distinct complete rows of all sources, values exactly as delivered.

    One shuffle: the distinct is a hash aggregate on all seven columns with a
    map-side partial aggregate, so repeated rows collapse before the exchange.
    """
    return complete_cases(union_sources(sources)).distinct()


def tagged_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """All source rows with a ``source`` column naming their source."""
    parts = [df.select(F.lit(name).alias("source"), *COLUMNS) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """One row per input row and attribute: (attribute, value)."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                      for a in attributes])
    keep = [c for c in df.columns if c not in attributes]
    return df.select(*keep, F.inline(pairs))


def attribute_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct households per source, attribute and raw value (NULL included)."""
    long = _long_attributes(tagged_sources(sources), ATTRIBUTES)
    return (long.groupBy("source", "attribute", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("households")))


def cast_audit(sources: dict[str, DataFrame]) -> DataFrame:
    """Raw numeric attribute values whose text is not the plain form of their int reading."""
    long = _long_attributes(tagged_sources(sources).select("source", *NUMERIC_ATTRIBUTES),
                            NUMERIC_ATTRIBUTES)
    typed = int_from_text("value")
    unclean = F.col("value").isNotNull() & (typed.isNull() | (typed.cast("string") != F.col("value")))
    return (long.where(unclean)
            .groupBy("source", "attribute", F.col("value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("source", "attribute", "raw_value",
                    int_from_text("raw_value").alias("typed_value"), "rows"))


def conflicts(universe: DataFrame) -> DataFrame:
    """Households with several universe rows and the attributes that differ.

    An attribute differs when its minimum and maximum over the household's
    rows differ, which needs constant state per household.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [(F.min(a) != F.max(a)).alias(f"_d_{a}") for a in ATTRIBUTES]
    per = universe.groupBy(KEY).agg(*aggs).where(F.col("rows") > 1)
    names = F.array(*[F.when(F.col(f"_d_{a}"), F.lit(a)) for a in sorted(ATTRIBUTES)])
    return per.select(KEY, "rows", F.filter(names, lambda x: x.isNotNull()).alias("differing"))


def source_overlap(a: DataFrame, b: DataFrame, universe: DataFrame) -> DataFrame:
    """Households only in the first source, only in the second, or in both.

    Ids are tagged 1 (first source) and 2 (second) and OR-ed per id, so one
    aggregation classifies every id; a left join adds universe membership.
    """
    ids = (a.select(KEY, F.lit(1).alias("tag"))
           .unionByName(b.select(KEY, F.lit(2).alias("tag")))
           .groupBy(KEY).agg(F.bit_or("tag").alias("tag")))
    in_universe = universe.select(KEY).distinct().withColumn("in_u", F.lit(1))
    joined = ids.join(in_universe, KEY, "left")
    counts = joined.agg(*[
        x for tag, name in [(1, "a_only"), (2, "b_only"), (3, "both")]
        for x in (F.count_if(F.col("tag") == tag).alias(f"{name}_h"),
                  F.count_if((F.col("tag") == tag) & F.col("in_u").isNotNull()).alias(f"{name}_u"))
    ])
    return counts.select(F.expr(
        "stack(3, 'a_only', a_only_h, a_only_u, 'b_only', b_only_h, b_only_u, "
        "'both', both_h, both_u) as (membership, households, in_universe)"))


def household_master(sources: dict[str, DataFrame]) -> DataFrame:
    """One record per household: each attribute takes the value that most of its differing rows hold.

    Codes are compared without outer spaces and in upper case; empty ones count as missing. Among values held
    by equally many rows, those of the first source go first, then the smallest. ``conflicts`` counts the attributes with
    several values. Most attributes have one value at most, which their smallest and largest show; only the others are put to
    the vote. There, values are counted per household and attribute, so no household's rows are held together.
    """
    letters = "abcdefghijklmnopqrstuvwxyz"

    def value(a: str) -> Column:
        if a in NUMERIC_ATTRIBUTES:
            return int_from_text(a)
        code = F.translate(F.trim(F.col(a)), letters, letters.upper())
        return F.when(code != "", code)

    # a bit for each source, the lowest for the first
    tag = F.coalesce(*[F.when(F.col("source") == name, F.lit(1 << i).cast("bigint")) for i, name in enumerate(sources)])
    rows = (tagged_sources(sources).select(F.col(KEY).alias("_id"), tag.alias("_in"), *[value(a).alias(a) for a in ATTRIBUTES])
            .groupBy("_id", *ATTRIBUTES).agg(F.bit_or("_in").alias("_in")))
    settled = rows.groupBy(F.col("_id").alias(KEY)).agg(*[F.min(a).alias(a) for a in ATTRIBUTES],
                                                        *[F.coalesce(F.min(a) != F.max(a), F.lit(False)).alias(f"_{a}") for a in ATTRIBUTES])

    disputed = settled.select(KEY, *[f"_{a}" for a in ATTRIBUTES]).where(reduce(Column.__or__, [F.col(f"_{a}") for a in ATTRIBUTES]))
    number, code = F.lit(None).cast("int"), F.lit(None).cast("string")
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), (F.col(f"_{a}") & F.col(a).isNotNull()).alias("open"), F.struct(
        (F.col(a) if a in NUMERIC_ATTRIBUTES else number).alias("number"), (code if a in NUMERIC_ATTRIBUTES else F.col(a)).alias("code")).alias("value"))
        for a in ATTRIBUTES])
    held = (rows.join(disputed, F.col("_id").eqNullSafe(F.col(KEY))).select("_id", "_in", F.inline(pairs)).where("open")
            .groupBy("_id", "attribute", "value").agg(F.sum(F.bit_count("_in")).alias("n"), F.max(F.col("_in") % 2 == 1).alias("in_first")))
    # the smallest is the best: most rows, then the first source, then the value itself
    rank = F.struct((-F.col("n")).alias("n"), (~F.col("in_first")).alias("later"), "value")
    best = held.groupBy("_id").agg(*[F.min(F.when(F.col("attribute") == a, rank))["value"]["number" if a in NUMERIC_ATTRIBUTES else "code"].alias(f"_best_{a}")
                                     for a in ATTRIBUTES])
    return settled.join(best, F.col(KEY).eqNullSafe(F.col("_id")), "left").select(
        KEY, *[F.coalesce(f"_best_{a}", a).alias(a) for a in ATTRIBUTES],
        sum((F.col(f"_{a}").cast("bigint") for a in ATTRIBUTES), F.lit(0).cast("bigint")).alias("conflicts"))
