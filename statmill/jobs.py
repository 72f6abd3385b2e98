"""Job registry. Each job takes ``(spark, data_dir)`` and options, and returns a DataFrame."""

from statmill.plans import exports, extracts, fetching, imports
from statmill.plans.indicators import figures, history, ingest
from statmill.plans.indicators.folder import append_snapshot_files
from statmill.plans.mirror import (
    contents,
    daily_runs,
    inventory,
    manifests,
    planning,
    sync,
    transfers,
)
from statmill.plans.mirror.folder import keep_file_mirror, save_manifest_files
from statmill.plans.models import likeness, risk, trends
from statmill.plans.observations import profiling, quality, revisions
from statmill.plans.reports import daily, headline, population
from statmill.plans.series import patterns, quarterly, register
from statmill.streaming import chain, downloads, indicators, observations, reports

JOB_GROUPS = {
    "Reports": [
        daily.daily_refresh,
        headline.run_reports,
        headline.report_from_files,
        headline.population_stats,
        headline.best_year_per_series,
        headline.series_population_report,
        headline.yearly_sums,
        population.enrich_with_population,
        population.population_as_of_release,
        population.series_population_correlation,
    ],
    "Live sources, imports and exports": [
        fetching.collect_files,
        fetching.collect_indicators,
        fetching.fetch_remote_sources,
        imports.import_store,
        imports.import_observations,
        exports.export_mirror,
        exports.export_snapshots,
        keep_file_mirror,
        save_manifest_files,
        append_snapshot_files,
    ],
    "Mirror": [
        sync.sync_mirror,
        sync.sync_resume_after_stop,
        sync.compact_mirror,
        daily_runs.sync_daily_runs,
        planning.change_summary,
        planning.plan_downloads,
        planning.renamed_files,
        planning.pending_deletions,
        manifests.load_manifests,
        manifests.merge_manifests,
        inventory.scan_store_inventory,
        inventory.mirror_audit,
        inventory.duplicate_files,
        inventory.file_lineage_groups,
        transfers.parse_listings,
        transfers.fetch_outcomes,
        transfers.file_version_history,
        transfers.source_outages,
        transfers.daily_transfer_summary,
        contents.load_data_files,
        contents.normalize_headers,
        contents.reload_changed_files,
        contents.data_file_row_changes,
        contents.current_vs_history,
    ],
    "Indicators": [
        ingest.ingest_snapshots,
        ingest.validate_responses,
        ingest.incomplete_fetches,
        history.load_snapshot_records,
        history.latest_snapshot_per_feed,
        history.snapshot_revisions,
        history.compact_snapshots,
        history.notification_audit,
        figures.feed_range_stats,
        figures.backfill_requests,
        figures.indicator_growth,
        figures.indicator_trend_forecast,
        figures.upsert_indicator_values,
    ],
    "Observations": [
        quality.clean_observations,
        quality.validate_observations,
        quality.preview_observations,
        quality.conflicting_keys,
        quality.annual_average_check,
        quality.catalog_coverage,
        profiling.approx_series_counts,
        profiling.approx_value_quantiles,
        profiling.frequent_series,
        revisions.merge_updates,
        revisions.revision_history,
        revisions.observations_as_of,
        revisions.revision_sizes,
        revisions.best_year_changes,
    ],
    "Series": [
        quarterly.quarterly_wide_table,
        quarterly.top_complete_years,
        quarterly.growth_rates,
        quarterly.fill_series_gaps,
        quarterly.rebase_indexes,
        patterns.value_outliers,
        patterns.seasonal_adjustment,
        patterns.series_break_detection,
        register.sector_leaders,
        register.sector_measure_summary,
        register.sector_tree_stats,
        register.series_successors,
    ],
    "Models": [
        trends.trend_cycle_split,
        trends.series_forecast,
        likeness.similar_series,
        likeness.series_clusters,
        risk.revision_risk,
    ],
    "Streams": [
        reports.reports_on_arrival,
        chain.ingest_and_report,
        indicators.stream_ingest_responses,
        indicators.stream_current_figures,
        observations.stream_latest_values,
        observations.stream_best_year,
        downloads.stream_file_changes,
        downloads.stream_fetch_health,
        downloads.stream_missed_downloads,
    ],
    "Extracts": [
        extracts.trimmed_observations,
        extracts.typed_updates,
        extracts.series_observations,
        extracts.response_records,
        extracts.records_in_years,
        extracts.population_by_country,
        extracts.wanted_files,
        extracts.usable_downloads,
        extracts.listed_file_actions,
    ],
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
