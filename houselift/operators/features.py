"""Categorical encoding of household attributes.

Every attribute, numeric ones included, is a categorical factor. Levels are
indexed by frequency over the model rows (0 the most common; ties by level
text in binary order, so "10" precedes "2"), then one-hot encoded keeping
every level, and the blocks are concatenated in attribute order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import ATTRIBUTES, KEY
from ..operators.response import type_attributes


def model_rows(flagged: DataFrame, label: str) -> DataFrame:
    """Typed, complete, distinct rows of key, six attributes and the label."""
    typed = type_attributes(flagged.select(KEY, *ATTRIBUTES, label))
    cond = F.lit(True)
    for a in ATTRIBUTES:
        cond = cond & F.col(a).isNotNull()
    return typed.where(cond).distinct()


def level_counts(rows: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Rows per attribute and level (level = typed value as text)."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("level"))
                      for a in attributes])
    return (rows.select(F.inline(pairs)).groupBy("attribute", "level")
            .agg(F.count(F.lit(1)).alias("rows")))


def level_index(rows: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Frequency rank of each level within its attribute, from 0.

    The window runs per attribute over its distinct levels only, a table
    bounded by the number of levels rather than by the number of rows.
    """
    w = Window.partitionBy("attribute").orderBy(F.desc("rows"), F.asc("level"))
    return level_counts(rows, attributes).withColumn(
        "level_index", (F.row_number().over(w) - 1).cast("int"))


def feature_layout(index: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Position of each level in the concatenated one-hot vector, and the width."""
    order = F.create_map(*[x for i, a in enumerate(attributes) for x in (F.lit(a), F.lit(i))])
    sizes = index.groupBy("attribute").agg(F.count(F.lit(1)).alias("_levels")) \
        .withColumn("_order", order[F.col("attribute")])
    w = Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("attribute", F.coalesce(F.sum("_levels").over(w), F.lit(0)).alias("_offset"),
                           F.sum("_levels").over(Window.partitionBy()).alias("width"))
    return (index.join(F.broadcast(offsets), "attribute")
            .select("attribute", "level", (F.col("_offset") + F.col("level_index")).cast("int")
                    .alias("position"), F.col("width").cast("int").alias("width")))


def text_names(attributes: Sequence[str]) -> list[str]:
    return [f"{a}_text" for a in attributes]


def index_names(attributes: Sequence[str]) -> list[str]:
    return [f"{a}_idx" for a in attributes]


def onehot_names(attributes: Sequence[str]) -> list[str]:
    return [f"{a}_vec" for a in attributes]


def with_text(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Add each attribute as text (``<name>_text``), the form the encoder reads."""
    return df.withColumns({t: F.col(a).cast("string") for a, t in zip(attributes, text_names(attributes))})


def fit_encoder(rows: DataFrame, attributes: Sequence[str] = ATTRIBUTES,
                features: str = "features") -> PipelineModel:
    """Fit index, one-hot and assembler stages on all model rows.

    One multi-column StringIndexer counts every attribute's levels in a
    single pass. The vector has one slot per level, as :func:`feature_layout`
    states: the indexer keeps an index for unseen levels after all others, and
    ``dropLast`` leaves that one without a slot, so a new level sets none and
    the row can still be scored. The stages read the ``<name>_text`` columns added by :func:`with_text`.
    """
    text = with_text(rows.select(*attributes), attributes)
    indexer = StringIndexer(inputCols=text_names(attributes), outputCols=index_names(attributes),
                            stringOrderType="frequencyDesc", handleInvalid="keep").fit(text)
    encoder = OneHotEncoder(inputCols=index_names(attributes), outputCols=onehot_names(attributes),
                            dropLast=True).fit(indexer.transform(text))
    assembler = VectorAssembler(inputCols=onehot_names(attributes), outputCol=features)
    return PipelineModel(stages=[indexer, encoder, assembler])
