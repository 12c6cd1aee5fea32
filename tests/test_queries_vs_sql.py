"""Every job with a SQL statement of its result matches DuckDB on the same tables.

Runs at scale 0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from enrichflow.plans import landing, logs, numbers, people, precursors, runs, warehouse
from tests.compare import assert_matches_sql

CASES = [
    (numbers.even_odd_branch_counts, numbers.EVEN_ODD_BRANCH_COUNTS_SQL),
    (numbers.even_odd_counter_report, numbers.EVEN_ODD_COUNTER_REPORT_SQL),
    (numbers.route_to_outputs, numbers.ROUTE_TO_OUTPUTS_SQL),
    (numbers.simple_count_traced, numbers.SIMPLE_COUNT_TRACED_SQL),
    (runs.run_current_state, runs.RUN_CURRENT_STATE_SQL),
    (runs.run_durations, runs.RUN_DURATIONS_SQL),
    (runs.failed_runs_by_label_day, runs.FAILED_RUNS_BY_LABEL_DAY_SQL),
    (runs.latest_run_per_label, runs.LATEST_RUN_PER_LABEL_SQL),
    (runs.stalled_runs, runs.STALLED_RUNS_SQL),
    (runs.label_outages, runs.LABEL_OUTAGES_SQL),
    (runs.run_time_survival, runs.RUN_TIME_SURVIVAL_SQL),
    (precursors.failure_precursors, precursors.FAILURE_PRECURSORS_SQL),
    (runs.cluster_load_by_hour, runs.CLUSTER_LOAD_BY_HOUR_SQL),
    (logs.log_dedup, logs.LOG_DEDUP_SQL),
    (logs.log_counts_per_run, logs.LOG_COUNTS_PER_RUN_SQL),
    (logs.hourly_logger_volume, logs.HOURLY_LOGGER_VOLUME_SQL),
    (logs.first_error_per_run, logs.FIRST_ERROR_PER_RUN_SQL),
    (logs.orphan_log_lines, logs.ORPHAN_LOG_LINES_SQL),
    (logs.message_template_counts, logs.MESSAGE_TEMPLATE_COUNTS_SQL),
    (logs.log_delivery_lag, logs.LOG_DELIVERY_LAG_SQL),
    (logs.logger_pattern_filter, logs.LOGGER_PATTERN_FILTER_SQL),
    (logs.log_label_enrich, logs.LOG_LABEL_ENRICH_SQL),
    (logs.latest_run_log_search, logs.LATEST_RUN_LOG_SEARCH_SQL),
    (logs.latest_runs_log_search_all, logs.LATEST_RUNS_LOG_SEARCH_ALL_SQL),
    (logs.log_archive_by_day, logs.LOG_ARCHIVE_BY_DAY_SQL),
    (logs.run_log_gaps, logs.RUN_LOG_GAPS_SQL),
    (logs.logger_errors_by_label, logs.LOGGER_ERRORS_BY_LABEL_SQL),
    (logs.log_lines_with_run_state, logs.LOG_LINES_WITH_RUN_STATE_SQL),
    (people.people_country_join, people.PEOPLE_COUNTRY_JOIN_SQL),
    (people.people_country_inner_join, people.PEOPLE_COUNTRY_INNER_JOIN_SQL),
    (people.people_country_lookup, people.PEOPLE_COUNTRY_LOOKUP_SQL),
    (people.people_enrich_to_table, people.PEOPLE_ENRICH_TO_TABLE_SQL),
    (people.persons_per_country, people.PERSONS_PER_COUNTRY_SQL),
    (people.unmatched_cities, people.UNMATCHED_CITIES_SQL),
    (people.city_country_conflicts, people.CITY_COUNTRY_CONFLICTS_SQL),
    (landing.daily_feed_summary, landing.DAILY_FEED_SUMMARY_SQL),
    (landing.file_record_stats, landing.FILE_RECORD_STATS_SQL),
    (landing.landing_dedup, landing.LANDING_DEDUP_SQL),
    (landing.landing_quarantine, landing.LANDING_QUARANTINE_SQL),
    (landing.late_files, landing.LATE_FILES_SQL),
    (landing.name_lookup_coverage, landing.NAME_LOOKUP_COVERAGE_SQL),
    (landing.top_names, landing.TOP_NAMES_SQL),
    (warehouse.warehouse_name_lookup, warehouse.WAREHOUSE_NAME_LOOKUP_SQL),
    (warehouse.name_lookup_refresh, warehouse.NAME_LOOKUP_REFRESH_SQL),
    (warehouse.lookup_duplicate_keys, warehouse.LOOKUP_DUPLICATE_KEYS_SQL),
    (warehouse.warehouse_load_audit, warehouse.WAREHOUSE_LOAD_AUDIT_SQL),
    (warehouse.person_current_upsert, warehouse.PERSON_CURRENT_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
