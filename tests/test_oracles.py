"""Each job against its SQL statement of the same result, at sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from houselift.plans import audience, campaign, lift, models, scorefeed, visits

from .compare import SQL_DIR, duckdb_result, spark_rows, sql_text, rows

JOBS = {
    "household_universe": audience.household_universe,
    "exposure_flags": audience.exposure_flags,
    "audience_counts": audience.audience_counts,
    "exposure_segment_counts": audience.exposure_segment_counts,
    "feed_orphans": audience.feed_orphans,
    "feed_quality": audience.feed_quality,
    "attribute_cast_audit": audience.attribute_cast_audit,
    "universe_source_overlap": audience.universe_source_overlap,
    "preview": audience.preview,
    "lift_confidence": lift.lift_confidence,
    "visit_duration_profile": visits.visit_duration_profile,
    "qualifying_visits_per_household": visits.qualifying_visits_per_household,
    "top_visiting_households": visits.top_visiting_households,
    "response_rate_by_exposure": visits.response_rate_by_exposure,
    "household_visit_summary": visits.household_visit_summary,
    "confusion_matrix": scorefeed.confusion_matrix,
    "index_columns": models.index_columns,
    "market_reach": audience.market_reach,
    "exposure_window_stats": audience.exposure_window_stats,
    "household_exposure_span": audience.household_exposure_span,
    "daily_new_exposures": audience.daily_new_exposures,
    "feed_delivery_summary": audience.feed_delivery_summary,
    "feed_overlap": audience.feed_overlap,
    "universe_conflicts": audience.universe_conflicts,
    "attribute_profile": audience.attribute_profile,
    "late_visit_audit": visits.late_visit_audit,
    "market_visit_summary": visits.market_visit_summary,
    "drop_any_null": scorefeed.drop_any_null,
    "score_calibration": scorefeed.score_calibration,
    "common_support": scorefeed.common_support,
    "score_consistency": scorefeed.score_consistency,
    "propensity_strata_lift": scorefeed.propensity_strata_lift,
    "ipw_lift": scorefeed.ipw_lift,
    "roc_auc_scores": scorefeed.roc_auc_scores,
    "propensity_matching": scorefeed.propensity_matching,
    "matched_lift": scorefeed.matched_lift,
    "lift_iteration_audit": lift.lift_iteration_audit,
    "naive_lift": visits.naive_lift,
    "response_rate_by_segment": visits.response_rate_by_segment,
    "attribute_rates": visits.attribute_rates,
    "class_balance": visits.class_balance,
    "time_to_first_visit": visits.time_to_first_visit,
    "post_exposure_response": visits.post_exposure_response,
    "lift_interval_by_setting": lift.lift_interval_by_setting,
    "region_reach": audience.region_reach,
    "measurement_funnel": visits.measurement_funnel,
    "exposure_feed_scan": audience.exposure_feed_scan,
    "lift_feed_scan": lift.lift_feed_scan,
    "score_feed_scan": scorefeed.score_feed_scan,
    "campaign_tracker": campaign.campaign_tracker,
    "channel_lift": visits.channel_lift,
    "matching_balance": scorefeed.matching_balance,
    "household_master": audience.household_master,
    "store_trips": visits.store_trips,
    "visit_event_study": visits.visit_event_study,
}

NAMES = sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    from .conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    job = JOBS[name]
    got = job(spark, data_dir)
    expected = duckdb_result(sql_text(name), data_dir)
    columns = list(expected.columns)
    assert got.columns == columns
    assert spark_rows(got, columns) == rows(expected, columns)
