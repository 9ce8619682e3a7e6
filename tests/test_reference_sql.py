"""Every job with reference SQL returns exactly what DuckDB computes from it."""

import pytest

from eventide.plans import ads, lines, logins, orders, service_logs, shop, vessels
from eventide.testing.compare import diff_frames, duckdb_frame

TABLES = ["user_actions", "behavior_lines", "vessel_reports", "vessel_registry", "ad_clicks",
          "login_events", "order_events", "receipts", "voyage_reports", "ports",
          "service_lines"]

CASES = {
    "page_view_events": (shop.page_view_events_job, shop.PAGE_VIEW_EVENTS_SQL),
    "behavior_counts": (shop.behavior_counts, shop.BEHAVIOR_COUNTS_SQL),
    "item_views_sliding": (shop.item_views_sliding, shop.ITEM_VIEWS_SLIDING_SQL),
    "hot_items_topn": (shop.hot_items_topn, shop.HOT_ITEMS_TOPN_SQL),
    "page_views_hourly": (shop.page_views_hourly, shop.PAGE_VIEWS_HOURLY_SQL),
    "behavior_mix_hourly": (shop.behavior_mix_hourly, shop.BEHAVIOR_MIX_HOURLY_SQL),
    "unique_visitors_hourly": (shop.unique_visitors_hourly, shop.UNIQUE_VISITORS_HOURLY_SQL),
    "hot_categories_topn": (shop.hot_categories_topn, shop.HOT_CATEGORIES_TOPN_SQL),
    "hot_items_per_category_daily": (shop.hot_items_per_category_daily, shop.HOT_ITEMS_PER_CATEGORY_DAILY_SQL),
    "hot_items_daily_topn": (shop.hot_items_daily_topn, shop.HOT_ITEMS_DAILY_TOPN_SQL),
    "hot_items_report_text": (shop.hot_items_report_text, shop.HOT_ITEMS_REPORT_TEXT_SQL),
    "hot_items_rank_changes": (shop.hot_items_rank_changes, shop.HOT_ITEMS_RANK_CHANGES_SQL),
    "item_conversion_daily": (shop.item_conversion_daily, shop.ITEM_CONVERSION_DAILY_SQL),
    "user_sessions": (shop.user_sessions, shop.USER_SESSIONS_SQL),
    "load_behavior_log": (lines.load_behavior_log, lines.LOAD_BEHAVIOR_LOG_SQL),
    "behavior_line_rejects": (lines.behavior_line_rejects, lines.BEHAVIOR_LINE_REJECTS_SQL),
    "hot_items_from_lines": (lines.hot_items_from_lines, lines.HOT_ITEMS_FROM_LINES_SQL),
    "page_views_from_lines": (lines.page_views_from_lines, lines.PAGE_VIEWS_FROM_LINES_SQL),
    "labeled_stage_rows": (lines.labeled_stage_rows, lines.LABELED_STAGE_ROWS_SQL),
    "late_line_report": (lines.late_line_report, lines.LATE_LINE_REPORT_SQL),
    "publish_lines_to_topic": (lines.publish_lines_to_topic, lines.PUBLISH_LINES_TO_TOPIC_SQL),
    "ad_clicks_by_province_sliding": (ads.ad_clicks_by_province_sliding, ads.AD_CLICKS_BY_PROVINCE_SLIDING_SQL),
    "ad_click_blacklist": (ads.ad_click_blacklist, ads.AD_CLICK_BLACKLIST_SQL),
    "ad_clicks_capped": (ads.ad_clicks_capped, ads.AD_CLICKS_CAPPED_SQL),
    "hot_ads_daily_by_province": (ads.hot_ads_daily_by_province, ads.HOT_ADS_DAILY_BY_PROVINCE_SQL),
    "login_fail_streaks": (logins.login_fail_streaks, logins.LOGIN_FAIL_STREAKS_SQL),
    "order_pay_timeouts": (orders.order_pay_timeouts, orders.ORDER_PAY_TIMEOUTS_SQL),
    "orphan_payments": (orders.orphan_payments, orders.ORPHAN_PAYMENTS_SQL),
    "order_receipt_reconcile": (orders.order_receipt_reconcile, orders.ORDER_RECEIPT_RECONCILE_SQL),
    "vessel_reports_normalized": (vessels.vessel_reports_normalized, vessels.VESSEL_REPORTS_NORMALIZED_SQL),
    "fill_vessel_fields": (vessels.fill_vessel_fields, vessels.FILL_VESSEL_FIELDS_SQL),
    "unfillable_vessel_reports": (vessels.unfillable_vessel_reports, vessels.UNFILLABLE_VESSEL_REPORTS_SQL),
    "vessel_report_rejects": (vessels.vessel_report_rejects, vessels.VESSEL_REPORT_REJECTS_SQL),
    "track_speed_gate": (vessels.track_speed_gate, vessels.TRACK_SPEED_GATE_SQL),
    "clean_vessel_tracks": (vessels.clean_vessel_tracks, vessels.CLEAN_VESSEL_TRACKS_SQL),
    "track_export_lines": (vessels.track_export_lines, vessels.TRACK_EXPORT_LINES_SQL),
    "vessel_latest_positions": (vessels.vessel_latest_positions, vessels.VESSEL_LATEST_POSITIONS_SQL),
    "track_legs_haversine": (vessels.track_legs_haversine, vessels.TRACK_LEGS_HAVERSINE_SQL),
    "track_legs_planar": (vessels.track_legs_planar, vessels.TRACK_LEGS_PLANAR_SQL),
    "track_gap_flags": (vessels.track_gap_flags, vessels.TRACK_GAP_FLAGS_SQL),
    "track_reported_speed_flags": (vessels.track_reported_speed_flags, vessels.TRACK_REPORTED_SPEED_FLAGS_SQL),
    "track_wkt_points": (vessels.track_wkt_points, vessels.TRACK_WKT_POINTS_SQL),
    "draught_band_filter": (vessels.draught_band_filter, vessels.DRAUGHT_BAND_FILTER_SQL),
    "vessel_daily_distance": (vessels.vessel_daily_distance, vessels.VESSEL_DAILY_DISTANCE_SQL),
    "vessel_track_summary": (vessels.vessel_track_summary, vessels.VESSEL_TRACK_SUMMARY_SQL),
    "vessel_destination_changes": (vessels.vessel_destination_changes, vessels.VESSEL_DESTINATION_CHANGES_SQL),
    "unknown_vessel_reports": (vessels.unknown_vessel_reports, vessels.UNKNOWN_VESSEL_REPORTS_SQL),
    "next_items_topn": (shop.next_items_topn, shop.NEXT_ITEMS_TOPN_SQL),
    "user_retention_daily": (shop.user_retention_daily, shop.USER_RETENTION_DAILY_SQL),
    "purchase_funnel_by_category": (shop.purchase_funnel_by_category, shop.PURCHASE_FUNNEL_BY_CATEGORY_SQL),
    "ad_clicks_hourly_by_city": (ads.ad_clicks_hourly_by_city, ads.AD_CLICKS_HOURLY_BY_CITY_SQL),
    "ad_purchase_attribution": (ads.ad_purchase_attribution, ads.AD_PURCHASE_ATTRIBUTION_SQL),
    "login_success_after_failures": (logins.login_success_after_failures, logins.LOGIN_SUCCESS_AFTER_FAILURES_SQL),
    "load_service_logs": (service_logs.load_service_logs, service_logs.LOAD_SERVICE_LOGS_SQL),
    "order_ledger_from_lines": (service_logs.order_ledger_from_lines, service_logs.ORDER_LEDGER_FROM_LINES_SQL),
    "ad_report_from_lines": (service_logs.ad_report_from_lines, service_logs.AD_REPORT_FROM_LINES_SQL),
    "vessel_port_calls": (vessels.vessel_port_calls, vessels.VESSEL_PORT_CALLS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables_root, dataset, name):
    job, sql = CASES[name]
    tables_dir = f"{tables_root}/{dataset}"
    problems = diff_frames(job(spark, tables_dir), duckdb_frame(sql, tables_dir, TABLES))
    assert not problems, problems
