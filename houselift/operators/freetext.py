"""Propensity when an attribute is free text with unlimited distinct words.

Attribute levels and words are hashed into a fixed number of slots. The driver learns how many
training rows each slot holds, never a list of levels or words, so neither the model nor the
driver grows with the vocabulary. Words in slots of few rows share one term, which also stands for
words that fitting never saw. Rows with the same terms are fitted as one weighted row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .propensity import bounded

SLOTS = 1 << 20
OWN_TERM_ROWS = 50  # training rows from which on a word's slot is a term of its own
RARE = "rare"


def words(text: str) -> Column:
    """The different words of a text: unbroken runs of letters and digits of any script, whatever their case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def _slots(levels: Sequence[str], text: str) -> tuple[Column, Column]:
    """Slots of the attribute levels and of the words of a row."""
    def slot(*values: Column) -> Column:
        return F.pmod(F.xxhash64(*values), F.lit(SLOTS)).cast("int")

    return (F.array(*[slot(F.lit(a), F.col(a).cast("string")) for a in levels]),
            F.array_distinct(F.transform(words(text), lambda w: slot(F.lit(text), w))))


@dataclass
class FreeTextFit:
    """A fitted model and the slots that have a term of their own."""

    model: PipelineModel
    levels: list[str]
    text: str
    known: np.ndarray  # of the levels
    frequent: np.ndarray  # of the words

    def terms(self) -> Column:
        return _terms(self.levels, self.text, self.known, self.frequent)


def _terms(levels: Sequence[str], text: str, known: np.ndarray, frequent: np.ndarray) -> Column:
    """The names of a row's terms, in a fixed order."""
    @F.pandas_udf("array<string>")
    def named(of_levels: pd.Series, of_words: pd.Series) -> pd.Series:
        out = []
        for a, w in zip(of_levels, of_words):
            own = frequent[np.searchsorted(frequent, w).clip(max=len(frequent) - 1)] == w if len(frequent) else np.zeros(len(w), bool)
            out.append([f"l{s}" for s in sorted(a)] + [f"w{s}" for s in sorted(w[own])] + [RARE] * (not own.all()))
        return pd.Series(out)

    return named(*_slots(levels, text))


def fit(rows: DataFrame, label: str, levels: Sequence[str], text: str, max_iter: int = 300, tol: float = 1e-9) -> FreeTextFit:
    """Fit P(label = 1) on the attribute ``levels`` and the words of ``text``, with intercept and no penalty."""
    of_levels, of_words = _slots(levels, text)
    kinds = F.concat(F.transform(of_levels, lambda s: F.struct(F.lit(True).alias("level"), s.alias("slot"))),
                     F.transform(of_words, lambda s: F.struct(F.lit(False).alias("level"), s.alias("slot"))))
    counts = rows.select(F.inline(kinds)).groupBy("level", "slot").agg(F.count(F.lit(1)).alias("n"))
    held = counts.where(F.col("level") | (F.col("n") >= OWN_TERM_ROWS)).select("level", "slot").toPandas()
    known, frequent = (np.sort(held.slot[held.level == k].to_numpy(np.int32)) for k in (True, False))
    names = [f"l{s}" for s in known] + [f"w{s}" for s in frequent] + [RARE]
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="_terms", outputCol="features", minTF=1.0)
    vectors.setBinary(True)
    cells = (rows.select(_terms(levels, text, known, frequent).alias("_terms"), F.col(label).cast("double").alias("label"))
             .groupBy("_terms", "label").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    encoded = materialize(vectors.transform(cells).select("features", "label", "weight"))
    regression = LogisticRegression(weightCol="weight", regParam=0.0, standardization=False, maxIter=max_iter, tol=tol).fit(encoded)
    return FreeTextFit(PipelineModel(stages=[vectors, regression]), list(levels), text, known, frequent)


def score(fitted: FreeTextFit, rows: DataFrame, output: str = "probability_1") -> DataFrame:
    """Add the fitted probability to every row; unseen levels have no term, unseen words the shared one."""
    scored = fitted.model.transform(rows.withColumn("_terms", fitted.terms()))
    return scored.select(*rows.columns, bounded(vector_to_array("probability")[1]).alias(output))
