"""Results do not depend on how the data is partitioned or on adaptive execution."""

from __future__ import annotations

import os

import pytest

from houselift.plans import audience, models, visits

from .conftest import data_root


def _rows(df, digits=9):
    rows = [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


@pytest.fixture
def other_layout(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    yield lambda: (spark.conf.set("spark.sql.shuffle.partitions", "3"),
                   spark.conf.set("spark.sql.adaptive.enabled", "false"))
    for k, v in before.items():
        spark.conf.set(k, v)


def test_relational_jobs_ignore_partitioning(spark, other_layout):
    d = os.path.join(data_root(), "sf0.01")
    jobs = [audience.exposure_segment_counts, visits.household_visit_summary, visits.response_labels]
    first = [_rows(j(spark, d)) for j in jobs]
    other_layout()
    again = [_rows(j(spark, d)) for j in jobs]
    assert first == again


def test_propensity_ignores_partitioning(spark, other_layout):
    d = os.path.join(data_root(), "sf0.01")
    cols = ["household_id", "in_training", "probability_1"]
    first = _rows(models.propensity_run(spark, d).rows.select(*cols), 7)
    other_layout()
    again = _rows(models.propensity_run(spark, d).rows.select(*cols), 7)
    assert first == again
