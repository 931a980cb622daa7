"""Registry of all job entry points, keyed by name."""

from bidtally.plans.buyer_reports.discrepancy import (
    discrepancy_adjusted_revenue,
    dsp_discrepancy_adjustment,
)
from bidtally.plans.buyer_reports.lines import (
    dsp_report_conform,
    dsp_report_delay_utc,
    dsp_report_upsert,
)
from bidtally.plans.deals.cutover import deal_load_cutover_check
from bidtally.plans.deals.daily import deal_performance_daily, deal_performance_window
from bidtally.plans.deals.hourly import (
    deal_performance_hourly,
    deal_performance_overlapping_runs,
    deal_performance_rerun,
    deal_performance_restart,
    merge_strict_null_keys,
)
from bidtally.plans.deals.planning import (
    batch_window_plan,
    dated_sample_rate_counts,
    lookup_window_coverage,
)
from bidtally.plans.deals.repairs import (
    deal_performance_late_repair,
    sample_rate_restatement,
)
from bidtally.plans.deals.reports import (
    deal_bid_compliance,
    deal_funnel_rates,
    idle_deals,
    top_deals_per_dsp,
)
from bidtally.plans.estimates.bid_models import bid_price_model, bid_propensity_model
from bidtally.plans.estimates.forecast import hourly_volume_forecast
from bidtally.plans.estimates.identity import uid_identity_clusters
from bidtally.plans.estimates.sketches import (
    approx_bid_price_quantiles,
    approx_deal_reach,
    approx_heavy_deals,
)
from bidtally.plans.experiments.analysis import (
    experiment_dropped_repeats,
    experiment_lift,
    experiment_overlap,
    experiment_split_check,
)
from bidtally.plans.experiments.assignments import (
    experiment_assignment_load,
    experiment_group_labels_load,
    experiment_group_labels_rerun,
)
from bidtally.plans.facts.hourly import (
    beacon_metric_fact_load,
    bid_error_fact_load,
    bid_fact_load,
    bid_request_fact_load,
    bid_response_seat_fact_load,
    impression_request_fact_load,
    throttled_bid_request_fact_load,
)
from bidtally.plans.facts.requests import (
    auction_bid_response_joined,
    audience_segments_load,
    beacon_adserver_joined,
    beacon_pivot_by_request,
)
from bidtally.plans.landing.cycle import land_load_trim_cycle
from bidtally.plans.landing.ingest import ingest_event_files
from bidtally.plans.landing.reports import batch_tag_sql_report, payload_schema_drift
from bidtally.plans.landing.retention import (
    retention_dry_run,
    trim_statements,
    trim_three_day_tables,
)
from bidtally.plans.marts.daily import (
    audience_deal_bid_performance,
    daily_qrcode_metrics,
    dsp_seat_daily_earnings,
    primary_publisher_retention,
    trader_seat_retention,
    trader_seat_retention_status,
)
from bidtally.plans.marts.field_health import (
    ortb_health_beacon_metrics,
    ortb_health_metrics,
)
from bidtally.plans.marts.funnels import (
    all_domains_metrics,
    beacon_metric_experiment,
    beacon_metric_fact_lite,
    multi_level_bid_demand,
    multi_level_impression_request_supply,
)
from bidtally.plans.marts.users import dsp_targeting_performance, uid_sampled_metrics
from bidtally.plans.quality.gate import pass_quality_gate, quality_gate_report
from bidtally.plans.quality.integrity import (
    duplicate_request_keys,
    fact_log_reconciliation,
    fee_rule_violations,
    missing_references,
)
from bidtally.plans.quality.monitoring import (
    hourly_volume_anomalies,
    late_arrival_profile,
    missing_hour_ranges,
)
from bidtally.plans.quality.readiness import (
    bid_request_fact_day_complete,
    closed_day_complete,
    hourly_inputs_ready,
    impression_requests_day_complete,
    is_day_ready,
    is_loaded_day_ready,
)
from bidtally.plans.quality.spot_checks import (
    daily_control_totals,
    preview_distinct_values,
    spot_check_slice,
)
from bidtally.plans.runs.beacon_chain import beacon_chain_run
from bidtally.plans.runs.daily import daily_aggregates_run
from bidtally.plans.runs.hourly import hourly_aggregates_run
from bidtally.plans.runs.reconciliation import (
    deal_aggregate_control_totals,
    post_load_warning_checks,
)
from bidtally.plans.runs.seat_restatement import seat_revenue_restatement
from bidtally.streaming.beacons import stream_beacon_dedup, stream_request_beacon_join
from bidtally.streaming.counts import stream_day_readiness, stream_hourly_counts
from bidtally.streaming.loads import (
    stream_deal_performance,
    stream_experiment_assignments,
    stream_late_repair,
)

_ENTRY_POINTS = (
    # End-to-end pipelines
    hourly_aggregates_run,
    daily_aggregates_run,
    post_load_warning_checks,
    deal_aggregate_control_totals,
    beacon_chain_run,
    seat_revenue_restatement,
    # Deal performance aggregate
    deal_performance_daily,
    deal_performance_window,
    deal_performance_late_repair,
    sample_rate_restatement,
    deal_load_cutover_check,
    deal_performance_hourly,
    deal_performance_restart,
    deal_performance_rerun,
    deal_performance_overlapping_runs,
    merge_strict_null_keys,
    batch_window_plan,
    dated_sample_rate_counts,
    lookup_window_coverage,
    deal_funnel_rates,
    top_deals_per_dsp,
    idle_deals,
    deal_bid_compliance,
    # Experiments
    experiment_assignment_load,
    experiment_group_labels_load,
    experiment_group_labels_rerun,
    experiment_dropped_repeats,
    experiment_lift,
    experiment_split_check,
    experiment_overlap,
    # Request-level tables and hourly fact tables
    beacon_pivot_by_request,
    auction_bid_response_joined,
    audience_segments_load,
    beacon_adserver_joined,
    impression_request_fact_load,
    bid_request_fact_load,
    throttled_bid_request_fact_load,
    bid_response_seat_fact_load,
    bid_fact_load,
    bid_error_fact_load,
    beacon_metric_fact_load,
    # Hourly and daily aggregates
    beacon_metric_fact_lite,
    all_domains_metrics,
    multi_level_impression_request_supply,
    multi_level_bid_demand,
    beacon_metric_experiment,
    uid_sampled_metrics,
    dsp_targeting_performance,
    ortb_health_metrics,
    ortb_health_beacon_metrics,
    dsp_seat_daily_earnings,
    primary_publisher_retention,
    trader_seat_retention,
    trader_seat_retention_status,
    daily_qrcode_metrics,
    audience_deal_bid_performance,
    # Buyer (DSP) reports
    dsp_report_conform,
    dsp_report_upsert,
    dsp_report_delay_utc,
    dsp_discrepancy_adjustment,
    discrepancy_adjusted_revenue,
    # Readiness and data quality checks
    is_day_ready,
    is_loaded_day_ready,
    impression_requests_day_complete,
    closed_day_complete,
    bid_request_fact_day_complete,
    hourly_inputs_ready,
    missing_references,
    fee_rule_violations,
    duplicate_request_keys,
    fact_log_reconciliation,
    quality_gate_report,
    pass_quality_gate,
    missing_hour_ranges,
    hourly_volume_anomalies,
    late_arrival_profile,
    daily_control_totals,
    spot_check_slice,
    preview_distinct_values,
    # Landing tables
    ingest_event_files,
    trim_statements,
    trim_three_day_tables,
    land_load_trim_cycle,
    retention_dry_run,
    batch_tag_sql_report,
    payload_schema_drift,
    # Approximate aggregates and models
    approx_deal_reach,
    approx_bid_price_quantiles,
    approx_heavy_deals,
    uid_identity_clusters,
    bid_propensity_model,
    bid_price_model,
    hourly_volume_forecast,
    # Streaming jobs
    stream_deal_performance,
    stream_late_repair,
    stream_experiment_assignments,
    stream_hourly_counts,
    stream_day_readiness,
    stream_beacon_dedup,
    stream_request_beacon_join,
)

JOBS = {job.__name__: job for job in _ENTRY_POINTS}
