"""Registry of job entry points by name. Each job takes `(spark, data_dir)`, where `data_dir` holds the input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.plans.billing import bills, comparisons, ledger, proration, summaries
from wattledger.plans.energy import appliances, demand, trends
from wattledger.plans.fleet import estimates, geography
from wattledger.plans.ingest import (
    cleaning,
    conversion,
    discovery,
    evolution,
    registration,
    scans,
    tariffs,
)
from wattledger.plans.models import faults, forecast, imputation, recognition, segments
from wattledger.plans.pricing import monthly, publishing, reports, requests, staging
from wattledger.plans.quality import dimensions, pricing, readings
from wattledger.plans.upkeep import deliveries, history, merges, retention
from wattledger.streaming import arrivals, loading, totals

_ENTRY_POINTS = (
    registration.register_raw_tables,
    scans.scan_usage,
    scans.scan_mappings,
    scans.scan_locations,
    scans.scan_tariffs,
    conversion.convert_usage,
    conversion.convert_locations,
    conversion.convert_mappings,
    conversion.unreadable_usage,
    tariffs.convert_rates,
    discovery.infer_table,
    discovery.merge_new_columns,
    evolution.convert_with_new_columns,
    cleaning.unpivot_sensors,
    cleaning.apply_mapping,
    cleaning.resolve_choice,
    cleaning.drop_null_fields,
    staging.price_usage,
    staging.list_billed_devices,
    staging.list_skipped_sensors,
    staging.list_matched_tariffs,
    requests.serve_pricing_requests,
    requests.requests_to_reports,
    publishing.raw_files_to_costs,
    reports.report_preview,
    reports.report_device_cost,
    reports.report_device_usage,
    reports.report_hubs_by_postcode,
    monthly.localize_readings,
    monthly.price_usage_by_month,
    bills.monthly_bills,
    bills.top_devices_per_hub,
    ledger.cost_ledger,
    comparisons.load_shift_savings,
    comparisons.flat_rate_comparison,
    proration.prorated_bills,
    summaries.cost_rollup,
    summaries.dashboard_extracts,
    merges.dedupe_readings,
    merges.upsert_readings,
    merges.upsert_locations,
    deliveries.deliveries_to_costs,
    retention.expire_old_readings,
    retention.erase_departed_hubs,
    history.mapping_history,
    history.energy_by_device_as_of,
    readings.validate_readings,
    readings.profile_sensors,
    readings.audit_late_readings,
    readings.audit_clock_changes,
    dimensions.validate_locations,
    dimensions.audit_mappings,
    dimensions.audit_tariff_coverage,
    pricing.audit_unpriced_readings,
    pricing.audit_repeated_billing,
    demand.hourly_load_profile,
    demand.daily_peak_demand,
    demand.peer_comparison,
    trends.rolling_energy,
    trends.smooth_daily_energy,
    trends.resample_hourly,
    trends.reporting_gaps,
    appliances.appliance_runs,
    appliances.standby_load,
    appliances.over_rated_power,
    appliances.normal_daily_use,
    geography.usage_grid,
    geography.nearest_hubs,
    geography.cluster_neighbourhoods,
    geography.link_hub_addresses,
    estimates.approx_active_hubs,
    estimates.approx_energy_quantiles,
    estimates.approx_heavy_hubs,
    estimates.sample_hub_panel,
    segments.cluster_load_shapes,
    forecast.forecast_hub_load,
    recognition.classify_devices,
    recognition.disaggregate_load,
    imputation.impute_sensor_values,
    faults.detect_appliance_faults,
    loading.stream_usage_ingest,
    loading.stream_dedupe_readings,
    loading.stream_current_mappings,
    totals.stream_price_usage,
    totals.stream_hourly_energy,
    totals.stream_sliding_load,
    totals.stream_hub_sessions,
    arrivals.stream_budget_alerts,
    arrivals.stream_late_readings,
    arrivals.stream_stale_requests,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ENTRY_POINTS}
