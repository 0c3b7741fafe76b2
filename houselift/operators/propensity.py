"""Propensity of exposure: categorical logistic regression on household attributes.

All features are categories, so the likelihood depends on the data only
through the counts of each (attribute combination, label) cell. The fit runs
on those cells with the count as ``weightCol``: the optimiser's passes read
a table bounded by the number of occupied cells, not by the number of
households, and give the same maximum-likelihood fit as the row-level data.
Scoring is a narrow ``transform`` of the fitted pipeline over every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import ATTRIBUTES, KEY
from ..functions.hashing import uniform
from ..session import materialize
from .features import fit_encoder, index_names, onehot_names, text_names, with_text
from .models import class_weights

TRAIN_FRACTION = 0.8
MEAN_COL = "_fitted_mean"
# Smallest distance from 0 and 1 a reported probability keeps: margins of
# separated levels can grow until the logistic function rounds to 0 or 1 in
# double precision, and a fitted probability is never exactly 0 or 1.
PROBABILITY_FLOOR = 1e-15


@dataclass
class PropensityFit:
    model: PipelineModel
    label: str
    attributes: list[str]


def cells(rows: DataFrame, label: str, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Counts per (attribute combination, label): the sufficient statistics of the fit."""
    return (rows.groupBy(*attributes, F.col(label).cast("double").alias("label"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def fit_cells(encoder: PipelineModel, cell_table: DataFrame,
              attributes: Sequence[str] = ATTRIBUTES, max_iter: int = 100,
              tol: float = 1e-6) -> PipelineModel:
    """Fit the regression on weighted cells (``label``, ``weight``) behind an encoder.

    The encoded cells are checkpointed once, since the optimiser reads them
    on every iteration.
    """
    encoded = materialize(encoder.transform(with_text(cell_table, attributes))
                          .select("features", "label", "weight"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=0.0, fitIntercept=True, standardization=False,
                            maxIter=max_iter, tol=tol)
    return PipelineModel(stages=[*encoder.stages, lr.fit(encoded)])


def fit_propensity(rows: DataFrame, label: str, attributes: Sequence[str] = ATTRIBUTES,
                   train: DataFrame | None = None, max_iter: int = 100,
                   tol: float = 1e-6, balance_classes: bool = False) -> PropensityFit:
    """Fit P(label = 1 | attributes) with intercept and no penalty.

    Optimiser settings are Spark's defaults (100 iterations, tolerance 1e-6):
    the score equations of every level then hold to about 1e-5 of the level's
    rows, while coefficients of separated levels stay finite. The encoder is
    fitted on all ``rows`` so level indexes follow overall
    frequencies; the regression is fitted on ``train`` (default: all rows)
    collapsed to weighted cells. With ``balance_classes`` each cell's count
    is multiplied by its class weight (minority up-weighted to the
    majority's total, at most twice the input size in all).
    """
    encoder = fit_encoder(rows, attributes)
    source = train if train is not None else rows
    data = cells(source, label, attributes)
    if balance_classes:
        w = class_weights(source, label).select(F.col("label").cast("double").alias("label"),
                                                F.col("weight").alias("_cw"))
        data = (data.join(F.broadcast(w), "label")
                .withColumn("weight", F.col("weight") * F.col("_cw")).drop("_cw"))
    return PropensityFit(fit_cells(encoder, data, attributes, max_iter, tol), label, list(attributes))


def score(fit: PropensityFit | PipelineModel, rows: DataFrame, output: str = "probability_1",
          attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Add the fitted probability of class 1 to every row (a narrow transform, no shuffle)."""
    model = fit.model if isinstance(fit, PropensityFit) else fit
    original = rows.columns
    scored = model.transform(with_text(rows, attributes))
    p = vector_to_array("probability")[1] if "probability" in scored.columns else F.col(MEAN_COL)
    return scored.select(*original, bounded(p).alias(output))


def bounded(p: Column) -> Column:
    """A probability kept PROBABILITY_FLOOR away from 0 and 1."""
    return F.least(F.greatest(p, F.lit(PROBABILITY_FLOOR)), F.lit(1.0 - PROBABILITY_FLOOR))


def training_flag(seed: int, fraction: float = TRAIN_FRACTION) -> Column:
    """1 for a seeded ~``fraction`` of rows, by hash of key and attributes."""
    return (uniform(seed, [KEY, *ATTRIBUTES]) < F.lit(fraction)).cast("int")


def separated_levels(rows: DataFrame, label: str,
                     attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """(attribute, level) pairs whose rows all share one label."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("level"))
                      for a in attributes])
    long = rows.select(F.col(label).alias("_y"), F.inline(pairs))
    return (long.groupBy("attribute", "level")
            .agg(F.min("_y").alias("_lo"), F.max("_y").alias("_hi"))
            .where(F.col("_lo") == F.col("_hi")).select("attribute", "level"))


def has_separated_level(rows: DataFrame, separated: DataFrame,
                        attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Rows with a ``_separated`` flag: some attribute's level is in ``separated``."""
    out = rows
    for a in attributes:
        lv = (separated.where(F.col("attribute") == F.lit(a))
              .select(F.col("level").alias(f"_sl_{a}"), F.lit(True).alias(f"_s_{a}")))
        out = out.join(lv, F.col(a).cast("string") == F.col(f"_sl_{a}"), "left").drop(f"_sl_{a}")
    flag = F.lit(False)
    for a in attributes:
        flag = flag | F.coalesce(F.col(f"_s_{a}"), F.lit(False))
    return out.withColumn("_separated", flag).drop(*[f"_s_{a}" for a in attributes])


def maximum_likelihood(rows: DataFrame, label: str, attributes: Sequence[str] = ATTRIBUTES,
                       max_iter: int = 1000, tol: float = 1e-14) -> DataFrame:
    """Maximum-likelihood probability for every row, separated levels at their limit.

    A level whose rows all share one label has no finite estimate; in the
    limit its rows take their label exactly and contribute nothing to the
    other levels' equations. Such rows are peeled off (repeatedly, since
    removing them can separate further levels) on the weighted cells, and
    the remaining cells are fitted to convergence.
    """
    cell_rows = materialize(cells(rows, label, attributes).withColumnRenamed("label", "_y"))
    resolved = cell_rows.limit(0).withColumn("probability_1", F.lit(None).cast("double"))
    remaining = cell_rows
    while True:  # each turn resolves at least one level
        sep = separated_levels(remaining, "_y", attributes)
        if sep.isEmpty():
            break
        flagged = materialize(has_separated_level(remaining, sep, attributes))
        resolved = resolved.unionByName(
            flagged.where(F.col("_separated")).drop("_separated")
            .withColumn("probability_1", F.col("_y")))
        remaining = flagged.where(~F.col("_separated")).drop("_separated")
    probs = resolved.select(*attributes, "probability_1").distinct()
    if not remaining.isEmpty():
        lab = remaining.withColumnRenamed("_y", "label")
        candidates = [fit_cells(fit_encoder(remaining, attributes), lab, attributes,
                                max_iter=max_iter, tol=tol)]
        try:
            candidates.append(fit_irls(lab, attributes))
        except Exception as exc:  # a singular design: keep the quasi-Newton fit alone
            if "singular" not in str(exc).lower() and "cholesky" not in str(exc).lower():
                raise
        model = min(candidates, key=lambda m: level_residual(m, lab, attributes))
        probs = probs.unionByName(score(model, remaining.select(*attributes).distinct()))
    return rows.join(probs, list(attributes), "left")


def fit_irls(cell_table: DataFrame, attributes: Sequence[str] = ATTRIBUTES,
             max_iter: int = 100, tol: float = 1e-12) -> PipelineModel:
    """Newton (IRLS) fit of the same model on weighted cells, with reference coding.

    Dropping one level per attribute makes the design full rank, so the
    weighted normal equations have a unique solution and Newton steps
    converge to machine precision when the data allow a finite optimum.
    """
    text = with_text(cell_table.select(*attributes, "label", "weight"), attributes)
    # Every level is seen when fitting, and no slot is kept for unseen ones: the
    # dropped reference level must be a real level for the design to be full rank.
    indexer = StringIndexer(inputCols=text_names(attributes), outputCols=index_names(attributes),
                            stringOrderType="frequencyDesc", handleInvalid="error").fit(text)
    encoder = OneHotEncoder(inputCols=index_names(attributes), outputCols=onehot_names(attributes),
                            dropLast=True, handleInvalid="error").fit(indexer.transform(text))
    assembler = VectorAssembler(inputCols=onehot_names(attributes), outputCol="features")
    prep = PipelineModel(stages=[indexer, encoder, assembler])
    encoded = materialize(prep.transform(text).select("features", "label", "weight"))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", weightCol="weight",
                                      predictionCol=MEAN_COL, regParam=0.0, maxIter=max_iter, tol=tol)
    return PipelineModel(stages=[*prep.stages, glr.fit(encoded)])


def level_residual(model: PipelineModel, cell_table: DataFrame,
                   attributes: Sequence[str] = ATTRIBUTES) -> float:
    """Largest |sum of fitted probability - count of label 1| over all attribute levels."""
    scored = score(model, cell_table, "_p", attributes)
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("level"))
                      for a in attributes])
    resid = (F.col("_p") - F.col("label")) * F.col("weight")
    per = (scored.select(resid.alias("_r"), F.inline(pairs)).groupBy("attribute", "level")
           .agg(F.abs(F.sum("_r")).alias("_e")))
    worst = per.agg(F.max("_e")).first()[0]
    return float("inf") if worst is None or worst != worst else float(worst)
