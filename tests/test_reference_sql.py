"""Every job with a reference SQL statement returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from quarry.plans import cell_jobs, cell_sql, rating_jobs, rating_sql, traffic_jobs, traffic_sql

PAIRS = [
    (traffic_jobs.traffic_valid_records, traffic_sql.VALID_RECORDS_SQL),
    (traffic_jobs.traffic_rejects, traffic_sql.REJECTED_LINES_SQL),
    (traffic_jobs.traffic_line_quality, traffic_sql.LINE_QUALITY_PER_SOURCE_SQL),
    (traffic_jobs.traffic_report, traffic_sql.PHONE_TOTALS_SQL),
    (traffic_jobs.traffic_report_int32, traffic_sql.PHONE_TOTALS_WRAPPED_SQL),
    (traffic_jobs.traffic_overflow_phones, traffic_sql.OVERFLOW_PHONES_SQL),
    (traffic_jobs.traffic_totals_dedup, traffic_sql.DEDUP_PHONE_TOTALS_SQL),
    (traffic_jobs.traffic_top_phones, traffic_sql.TOP_PHONES_SQL),
    (traffic_jobs.traffic_totals_by_host, traffic_sql.TOTALS_BY_HOST_SQL),
    (traffic_jobs.traffic_totals_by_site_type, traffic_sql.TOTALS_BY_SITE_TYPE_SQL),
    (traffic_jobs.traffic_hourly_volume, traffic_sql.HOURLY_VOLUME_SQL),
    (traffic_jobs.traffic_daily_phone_totals, traffic_sql.DAILY_PHONE_TOTALS_SQL),
    (traffic_jobs.traffic_late_lines, traffic_sql.LATE_LINES_SQL),
    (traffic_jobs.traffic_status_counts, traffic_sql.STATUS_COUNTS_SQL),
    (traffic_jobs.traffic_daily_upsert, traffic_sql.DAILY_PHONE_TOTALS_SQL),
    (traffic_jobs.traffic_phone_first_last, traffic_sql.PHONE_FIRST_AND_LAST_SQL),
    (traffic_jobs.traffic_usage_spikes, traffic_sql.USAGE_SPIKES_SQL),
    (traffic_jobs.traffic_retention, traffic_sql.RETENTION_SQL),
    (traffic_jobs.traffic_allowance_reached, traffic_sql.ALLOWANCE_REACHED_SQL),
    (traffic_jobs.traffic_peak_online, traffic_sql.PEAK_ONLINE_SQL),
    (traffic_jobs.traffic_sessions, traffic_sql.PHONE_SESSIONS_SQL),
    (rating_jobs.parse_user_lines, rating_sql.PARSED_USERS_SQL),
    (rating_jobs.parse_movie_lines, rating_sql.PARSED_MOVIES_SQL),
    (rating_jobs.parse_rating_lines, rating_sql.PARSED_RATINGS_SQL),
    (rating_jobs.rating_files_rejects, rating_sql.UNCLEAN_LINES_SQL),
    (rating_jobs.rating_files_load, rating_sql.LOADED_ROW_COUNTS_SQL),
    (rating_jobs.rating_facts_build, rating_sql.WIDE_RATINGS_SQL),
    (rating_jobs.ratings_user_genre_profile, rating_sql.USER_GENRE_PROFILE_SQL),
    (rating_jobs.avg_rating_by_age, rating_sql.MOVIE_2116_MEAN_BY_AGE_SQL),
    (rating_jobs.avg_rating_by_movie_age, rating_sql.MEAN_BY_MOVIE_AND_AGE_SQL),
    (rating_jobs.top_rated_movies, rating_sql.TOP_TITLES_BY_MEN_SQL),
    (rating_jobs.title_stats_by_sex, rating_sql.TITLE_STATS_BY_SEX_SQL),
    (rating_jobs.top_movies_per_age, rating_sql.TOP_TITLES_PER_AGE_SQL),
    (rating_jobs.rating_gap_by_sex, rating_sql.TITLE_GAP_BY_SEX_SQL),
    (rating_jobs.most_active_user, rating_sql.MOST_ACTIVE_WOMAN_SQL),
    (rating_jobs.user_top_ratings, rating_sql.TOP_RATINGS_OF_MOST_ACTIVE_WOMAN_SQL),
    (rating_jobs.top_reviewer_picks, rating_sql.TOP_REVIEWER_PICKS_SQL),
    (rating_jobs.rating_count_by_user, rating_sql.RATINGS_PER_KNOWN_USER_SQL),
    (rating_jobs.ratings_by_occupation, rating_sql.RATINGS_BY_OCCUPATION_SQL),
    (rating_jobs.rating_rollup_sex_age, rating_sql.SEX_AGE_ROLLUP_SQL),
    (rating_jobs.orphan_ratings, rating_sql.ORPHAN_RATINGS_SQL),
    (rating_jobs.genre_rating_stats, rating_sql.GENRE_STATS_SQL),
    (rating_jobs.top_movies_per_genre, rating_sql.TOP_MOVIES_PER_GENRE_SQL),
    (rating_jobs.shared_titles, rating_sql.SHARED_TITLES_SQL),
    (rating_jobs.movie_rating_stats, rating_sql.MOVIE_STATS_SQL),
    (rating_jobs.rating_histogram, rating_sql.RATING_HISTOGRAM_SQL),
    (rating_jobs.duplicate_ratings, rating_sql.DUPLICATE_PAIRS_SQL),
    (rating_jobs.ratings_yearly, rating_sql.YEARLY_SQL),
    (rating_jobs.monthly_movie_ratings, rating_sql.MONTHLY_MOVIE_SQL),
    (rating_jobs.user_activity_span, rating_sql.USER_ACTIVITY_SPAN_SQL),
    (rating_jobs.latest_rating_per_pair, rating_sql.LATEST_PER_PAIR_SQL),
    (rating_jobs.similar_movies, rating_sql.CO_RATED_TOP10_SQL),
    (cell_jobs.cell_batch_rejects, cell_sql.BATCH_REJECTS_SQL),
    (cell_jobs.cell_current_state, cell_sql.CURRENT_CELLS_SQL),
    (cell_jobs.cell_current_with_history, cell_sql.CURRENT_CELLS_WITH_HISTORY_SQL),
    (cell_jobs.cell_batch_apply, cell_sql.BATCH_APPLY_REPORT_SQL),
    (cell_jobs.cell_get_student_ids, cell_sql.STUDENT_ID_LOOKUP_SQL),
    (cell_jobs.cell_scan_ordered, cell_sql.STUDENT_TABLE_SCAN_SQL),
    (cell_jobs.cell_counts_per_family, cell_sql.FAMILY_SIZES_SQL),
    (cell_jobs.cell_log_compaction, cell_sql.COMPACTED_LOG_SQL),
    (cell_jobs.cell_state_as_of, cell_sql.STATE_AT_LOWER_MEDIAN_SQL),
    (cell_jobs.cell_versions, cell_sql.LAST_THREE_VERSIONS_SQL),
    (cell_jobs.cell_changes_between, cell_sql.CHANGED_SINCE_LOWER_MEDIAN_SQL),
    (cell_jobs.cell_scan_range, cell_sql.STUDENT_TABLE_RANGE_SQL),
    (cell_jobs.cell_delete_student_ids, cell_sql.STUDENT_TABLE_WITHOUT_IDS_SQL),
    (cell_jobs.student_load_scan, cell_sql.STUDENT_RECORD_CELLS_SQL),
    (cell_jobs.student_scores_view, cell_sql.STUDENT_SCORES_SQL),
    (cell_jobs.class_score_averages, cell_sql.CLASS_AVERAGES_SQL),
    (cell_jobs.namespace_create, cell_sql.NEW_NAMESPACES_SQL),
    (cell_jobs.cell_table_create, cell_sql.NEW_TABLES_SQL),
]

ORDERED = {traffic_jobs.traffic_report, cell_jobs.cell_scan_ordered, cell_jobs.cell_scan_range, cell_jobs.cell_delete_student_ids, cell_jobs.student_load_scan}


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql, ordered=job in ORDERED)
