"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from starmend.plans import queries as Q
from starmend.plans import staffing
from starmend.plans.sql import REFERENCE_SQL
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

LIBRARY_QUERIES = {
    "replay_interactions": Q.replay_interactions,
    "final_agents": Q.final_agents,
    "final_contact_centers": Q.final_contact_centers,
    "final_service_categories": Q.final_service_categories,
    "apply_delta_one_file": Q.apply_delta_one_file,
    "delta_delete": Q.delta_delete,
    "delta_update": Q.delta_update,
    "delta_add": Q.delta_add,
    "fill_unknown": Q.fill_unknown_agents,
    "repair_foreign_keys": Q.repair_foreign_keys,
    "orphan_foreign_keys": Q.orphan_foreign_keys,
    "join_contact_center": Q.join_contact_center,
    "join_department": Q.join_department,
    "refresh_star_schema": Q.refresh_star_schema,
    "refresh_selected_months": Q.refresh_selected_months,
    "publish_tables_parquet": Q.publish_tables_parquet,
    "publish_tables_json": Q.publish_tables_json,
    "publish_tables_csv": Q.publish_tables_csv,
    "month_bucket": Q.month_bucket,
    "utc_eastern_month_shift": Q.utc_eastern_month_shift,
    "clock_change_calls": Q.clock_change_calls,
    "flag_calls": Q.flag_calls,
    "open_interactions": Q.open_interactions,
    "repaired_share_by_month": Q.repaired_share_by_month,
    "agent_monthly_workload": Q.agent_monthly_workload,
    "agent_center_mismatch": Q.agent_center_mismatch,
    "support_report": Q.support_report,
    "satisfaction_by_center_month": Q.satisfaction_by_center_month,
    "report_selected_months": Q.report_selected_months,
    "report_format_round_trip": Q.report_format_round_trip,
    "business_answers": Q.business_answers,
    "interactions_by_center": Q.interactions_by_center,
    "interactions_by_month": Q.interactions_by_month,
    "busiest_month": Q.busiest_month,
    "call_totals_by_center": Q.call_totals_by_center,
    "longest_avg_call": Q.longest_avg_call,
    "avg_call_ranking": Q.avg_call_ranking,
    "department_monthly_volume": Q.department_monthly_volume,
    "wrap_up_delay": Q.wrap_up_delay,
    "agent_work_time": Q.agent_work_time,
    "channel_mix_by_center": Q.channel_mix_by_center,
    "parse_utc": Q.parse_utc_texts,
    "to_eastern": Q.to_eastern,
    "localize_timestamps": Q.localize_timestamps,
    "normalize_action": Q.normalize_action,
    "invalid_actions": Q.invalid_actions,
    "delta_batch_month": Q.delta_batch_month,
    "delta_month_filter": Q.delta_month_filter,
    "change_batch_summary": Q.change_batch_summary,
    "conflicting_changes": Q.conflicting_changes,
    "duplicate_snapshot_keys": Q.duplicate_snapshot_keys,
    "changes_for_absent_keys": Q.changes_for_absent_keys,
    "late_changes": Q.late_changes,
    "malformed_timestamps": Q.malformed_timestamps,
    "require_columns": Q.require_columns,
    "peak_concurrent_calls": staffing.peak_concurrent_calls,
    "agent_utilization": staffing.agent_utilization,
    "dimension_history": Q.dimension_history,
    "export_fact_changes": Q.export_fact_changes,
    "call_length_drivers": Q.call_length_drivers,
    "restore_misspelt_keys": Q.restore_misspelt_keys,
    "withdraw_change_file": Q.withdraw_change_file,
}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("name", sorted(LIBRARY_QUERIES))
def test_query_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    expected = duck_rows(con, REFERENCE_SQL[name])
    actual = spark_rows(LIBRARY_QUERIES[name](spark, folder))
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", ["replay_interactions", "repair_foreign_keys", "support_report", "join_department"])
def test_shuffle_join_path_gives_same_rows(spark, odd_dir, name):
    """With broadcasting ruled out, the checkpointed winners and shuffle joins give the same rows."""
    spark.conf.set("starmend.broadcast.maxBytes", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        con = duck(odd_dir)
        assert_same_rows(spark_rows(LIBRARY_QUERIES[name](spark, odd_dir)), duck_rows(con, REFERENCE_SQL[name]), name)
    finally:
        spark.conf.unset("starmend.broadcast.maxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
