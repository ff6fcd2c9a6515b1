"""Registry of the jobs available from the command line, keyed by name."""

from wattshed.analytics import (
    anomalies,
    estimates,
    forecast,
    load_shapes,
    outliers,
    timelines,
)
from wattshed.incremental import devices, facts, marts, telemetry
from wattshed.maintenance import corrections, inventory, migration, retention, sharding
from wattshed.plans import (
    build,
    cdm,
    cost,
    deduplication,
    detail,
    dimensions,
    feeds,
    ods,
    raw,
    star,
)
from wattshed.quality import (
    dashboards,
    discovery,
    gates,
    model_tests,
    source_checks,
    suite,
)
from wattshed.reports import business, charts, operations
from wattshed.sources import csv_files, price_responses
from wattshed.streaming import chain, dedup, energy, ingest, monitoring, river

JOBS = {
    job.__name__: job
    for job in (
        csv_files.seed_csv_load,
        csv_files.seed_csv_rejects,
        price_responses.market_api_load,
        price_responses.market_api_problems,
        build.warehouse_build,
        deduplication.deduplication_run,
        deduplication.duplicate_key_report,
        raw.raw_energy_landing,
        ods.ods_energy_consumption,
        ods.ods_devices,
        ods.ods_locations,
        detail.dds_energy_consumption,
        cdm.cdm_energy_consumption_daily,
        cdm.cdm_device_performance,
        feeds.raw_river_flow,
        feeds.ods_river_flow,
        feeds.dds_river_flow_clean,
        feeds.dds_market_data_clean,
        feeds.dds_river_flow_view,
        feeds.dds_market_data_view,
        feeds.river_flow_daily_summary,
        dimensions.dim_locations,
        dimensions.dim_devices,
        star.fact_energy_consumption,
        cost.fact_energy_cost,
        star.daily_energy_summary,
        star.hourly_energy_metrics,
        source_checks.dq_completeness,
        source_checks.dq_uniqueness,
        source_checks.dq_no_duplicates,
        source_checks.dq_referential_integrity,
        source_checks.dq_value_ranges,
        source_checks.dq_format_checks,
        source_checks.dq_business_rules,
        source_checks.column_profile,
        suite.dq_suite_run,
        suite.dq_table_scores,
        suite.dq_alerts,
        suite.dq_weighted_layer_gate,
        gates.row_quality_score,
        gates.dq_publish_gate,
        gates.ods_rejected_readings,
        model_tests.warehouse_test_run,
        discovery.source_discovery_tests,
        dashboards.dq_dashboard_week,
        dashboards.dq_dashboard_month,
        dashboards.dq_table_statistics,
        dashboards.dq_time_to_fix,
        telemetry.weather_insert_absent,
        telemetry.river_incremental_append,
        telemetry.market_clean_incremental_merge,
        facts.fact_energy_daily_incremental,
        facts.hourly_energy_partition_overwrite,
        marts.bi_marts_refresh,
        devices.device_upsert,
        devices.device_snapshot_history,
        devices.device_table_diff,
        ingest.river_flow_stream_ingest,
        ingest.market_data_stream_ingest,
        ingest.sensor_stream_ingest,
        ingest.stream_message_quarantine,
        monitoring.stream_message_quality,
        energy.stream_ods_energy,
        energy.stream_region_hourly_energy,
        dedup.stream_river_dedup,
        dedup.stream_market_dedup,
        river.stream_river_daily_totals,
        river.river_topic_to_summary,
        chain.stream_layer_chain,
        corrections.delete_rows_where,
        corrections.update_rows_where,
        migration.schema_migration,
        retention.retention_drop_partitions,
        sharding.shard_routing,
        inventory.table_inventory,
        business.consumption_rollup,
        business.regional_consumption_trend,
        business.weather_consumption_daily,
        business.hydro_market_value_daily,
        charts.energy_time_buckets,
        charts.energy_last_seven_days,
        charts.daily_reading_calendar,
        operations.run_status_report,
        operations.slowest_job_runs,
        operations.latest_river_readings,
        operations.data_freshness,
        operations.layer_reconciliation,
        timelines.reading_gaps,
        timelines.voltage_anomaly_episodes,
        timelines.consumption_by_status_at_reading,
        outliers.consumption_outlier_limits,
        estimates.approx_device_active_days,
        estimates.approx_consumption_percentiles,
        estimates.approx_duplicate_rate,
        load_shapes.device_load_clusters,
        forecast.consumption_forecast,
        anomalies.learned_anomaly_scores,
    )
}
