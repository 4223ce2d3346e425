"""Check that every job with an exact result matches its DuckDB query in columns and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beatbook.extracts import (
    cleaned,
    cleaned_sql,
    deliveries,
    deliveries_sql,
    lookups,
    lookups_sql,
    selections,
    selections_sql,
    summaries,
    summaries_sql,
)
from beatbook.plans import (
    addresses,
    addresses_sql,
    cases,
    cases_sql,
    day_parts,
    day_parts_sql,
    descent,
    descent_sql,
    exports,
    exports_sql,
    hotspots,
    hotspots_sql,
    ingest,
    ingest_sql,
    join_methods,
    join_methods_sql,
    months,
    months_sql,
    offences,
    offences_sql,
    quality,
    quality_sql,
    repeats,
    repeats_sql,
    station_distance,
    station_distance_sql,
    station_reach,
    station_reach_sql,
    trends,
    trends_sql,
    updates,
    updates_sql,
    zip_codes,
    zip_codes_sql,
)
from beatbook.streaming import (
    incident_streams,
    incident_streams_sql,
    update_streams,
    update_streams_sql,
)
from tests.comparison import assert_matches_sql

BATCH_JOBS = {
    ingest.convert_csv_to_parquet: ingest_sql.CONVERTED_COLUMNS,
    ingest.parse_incident_lines: ingest_sql.PARSED_INCIDENT_LINES,
    ingest.load_csv_with_quarantine: ingest_sql.LINE_OUTCOMES,
    ingest.resume_csv_load: ingest_sql.LOADED_FILE_COUNTS,
    ingest.append_mixed_sources: ingest_sql.COUNTS_BY_SOURCE,
    addresses.recover_points_from_address: addresses_sql.RECOVERED_POINTS,
    cases.open_case_backlog: cases_sql.OPEN_CASE_BACKLOG,
    cases.similar_solved_cases: cases_sql.SIMILAR_SOLVED_CASES,
    exports.incidents_sorted_export: exports_sql.SORTED_INCIDENTS,
    exports.unify_shards_by_year: exports_sql.ROWS_PER_YEAR_AND_SHARD,
    exports.dedup_incident_records: exports_sql.LATEST_RECORDS,
    months.top_months_per_year: months_sql.TOP_MONTHS,
    months.top_months_per_year_csv: months_sql.TOP_MONTHS_IN_DELIVERY,
    months.top_months_per_year_sql: months_sql.TOP_MONTHS,
    day_parts.street_incidents_by_day_part: day_parts_sql.STREET_DAY_PARTS,
    day_parts.street_incidents_by_day_part_raw: day_parts_sql.STREET_DAY_PARTS_IN_DELIVERY,
    day_parts.day_part_by_premise: day_parts_sql.DAY_PART_BY_PREMISE,
    day_parts.weekday_hour_profile: day_parts_sql.WEEKDAY_HOUR_PROFILE,
    day_parts.incident_subtotals: day_parts_sql.INCIDENT_SUBTOTALS,
    trends.monthly_change_by_area: trends_sql.MONTHLY_CHANGE_BY_AREA,
    trends.daily_spikes_by_area: trends_sql.DAILY_SPIKES_BY_AREA,
    trends.expected_final_counts: trends_sql.EXPECTED_FINAL_COUNTS,
    descent.descent_in_low_income: descent_sql.DESCENT_IN_LOW_INCOME,
    descent.descent_in_high_income: descent_sql.DESCENT_IN_HIGH_INCOME,
    descent.descent_by_income_band_csv: descent_sql.DESCENT_BANDS_IN_DELIVERY,
    descent.known_descent_by_year: descent_sql.KNOWN_DESCENT_BY_YEAR,
    descent.descent_by_income_quintile: descent_sql.DESCENT_BY_INCOME_QUINTILE,
    zip_codes.geocode_one_zip_per_point: zip_codes_sql.ONE_ZIP_PER_POINT,
    zip_codes.distinct_city_communities: zip_codes_sql.CITY_COMMUNITIES,
    zip_codes.coordinate_join_all_matches: zip_codes_sql.COORDINATE_MATCHES,
    zip_codes.incidents_with_zip_income: zip_codes_sql.INCIDENTS_WITH_ZIP_INCOME,
    zip_codes.zip_year_profile: zip_codes_sql.ZIP_YEAR_PROFILE,
    zip_codes.income_incident_correlation: zip_codes_sql.INCOME_INCIDENT_CORRELATION,
    zip_codes.nearest_zip_for_unmatched_points: zip_codes_sql.NEAREST_ZIPS,
    station_distance.gun_distance_by_division: station_distance_sql.GUN_DISTANCE_BY_DIVISION,
    station_distance.gun_distance_by_division_raw: station_distance_sql.GUN_DISTANCE_FROM_RAW_CSV,
    station_distance.gun_distance_by_division_year: (
        station_distance_sql.GUN_DISTANCE_BY_DIVISION_YEAR
    ),
    station_distance.division_distance_report: station_distance_sql.DIVISION_DISTANCE_REPORT,
    station_distance.incident_station_distances: station_distance_sql.INCIDENT_STATION_DISTANCES,
    station_distance.misplaced_incident_points: station_distance_sql.MISPLACED_POINTS,
    station_reach.gun_distance_to_nearest_station: (
        station_reach_sql.GUN_DISTANCE_TO_NEAREST_STATION
    ),
    station_reach.assigned_versus_nearest_station: (
        station_reach_sql.ASSIGNED_VERSUS_NEAREST_STATION
    ),
    station_reach.station_radius_coverage: station_reach_sql.STATION_RADIUS_COVERAGE,
    quality.incident_quality_checks: quality_sql.QUALITY_CHECKS,
    quality.incident_column_profile: quality_sql.COLUMN_PROFILE,
    quality.shard_overlap_audit: quality_sql.SHARD_OVERLAP,
    quality.join_coverage_by_year: quality_sql.JOIN_COVERAGE_BY_YEAR,
    quality.same_event_records: quality_sql.SAME_EVENT_RECORDS,
    updates.upsert_incident_updates: updates_sql.MERGED_INCIDENTS,
    updates.refresh_top_months: updates_sql.TOP_MONTHS_AFTER_UPDATES,
    updates.case_status_history: updates_sql.STATUS_HISTORY,
    updates.status_transitions: updates_sql.STATUS_TRANSITIONS,
    offences.code_dictionaries: offences_sql.CODE_DICTIONARIES,
    offences.top_offences_per_division_year: offences_sql.TOP_OFFENCES,
    offences.report_delay_by_offence: offences_sql.REPORT_DELAYS,
    offences.frequent_mo_code_sets: offences_sql.FREQUENT_CODE_SETS,
    hotspots.grid_hotspots_per_year: hotspots_sql.GRID_HOTSPOTS,
    hotspots.hotspot_regions: hotspots_sql.HOTSPOT_REGIONS,
    hotspots.emerging_hotspots: hotspots_sql.EMERGING_HOTSPOTS,
    hotspots.top_repeat_locations: hotspots_sql.TOP_REPEAT_LOCATIONS,
    repeats.repeat_gaps_at_point: repeats_sql.REPEAT_GAPS,
    repeats.near_repeat_gun_incidents: repeats_sql.NEAR_REPEATS,
    repeats.gun_incident_chains: repeats_sql.GUN_CHAINS,
    join_methods.distances_by_broadcast_join: join_methods_sql.DISTANCE_BY_DIVISION,
    join_methods.distances_by_repartition_join: join_methods_sql.DISTANCE_BY_DIVISION,
    join_methods.descent_by_broadcast_join: descent_sql.VICTIMS_BY_BAND,
    join_methods.descent_by_merge_join: descent_sql.VICTIMS_BY_BAND,
    join_methods.descent_by_shuffled_hash_join: descent_sql.VICTIMS_BY_BAND,
}

STREAMS = {
    incident_streams.stream_top_months_per_year: months_sql.TOP_MONTHS,
    incident_streams.stream_street_day_parts_raw: day_parts_sql.STREET_DAY_PARTS_IN_DELIVERY,
    incident_streams.stream_gun_distance_by_division: station_distance_sql.GUN_DISTANCE_BY_DIVISION,
    incident_streams.stream_area_sliding_counts: incident_streams_sql.AREA_SLIDING_COUNTS,
    incident_streams.stream_gun_bursts: incident_streams_sql.GUN_BURSTS,
    update_streams.stream_upsert_incident_updates: update_streams_sql.LATEST_RECORD_STATES,
    update_streams.stream_update_lateness: update_streams_sql.UPDATE_LATENESS,
}

EXTRACTS = {
    deliveries.delivered_geocode: deliveries_sql.DELIVERED_GEOCODE,
    selections.older_incidents: selections_sql.OLDER_INCIDENTS,
    deliveries.rearchived_lines: deliveries_sql.ALL_LINES,
    deliveries.record_lines: deliveries_sql.RECORD_LINES,
    deliveries.text_fields: deliveries_sql.TEXT_FIELDS,
    selections.copy_incidents: selections_sql.BOTH_SHARDS,
    summaries.day_part_report: summaries_sql.DAY_PART_REPORT,
    selections.times_and_premises: selections_sql.TIMES_AND_PREMISES,
    cleaned.report_delays: cleaned_sql.REPORT_DELAYS,
    selections.without_personal_details: selections_sql.WITHOUT_PERSONAL_DETAILS,
    selections.with_readable_names: selections_sql.WITH_READABLE_NAMES,
    selections.with_area_first: selections_sql.WITH_AREA_FIRST,
    deliveries.points_by_area: deliveries_sql.POINTS_BY_AREA,
    selections.street_incidents: selections_sql.STREET_INCIDENTS,
    selections.incidents_with_descent: selections_sql.INCIDENTS_WITH_DESCENT,
    selections.incidents_of_year: selections_sql.INCIDENTS_OF_2015,
    lookups.city_points: lookups_sql.CITY_POINTS,
    deliveries.gun_lines: deliveries_sql.GUN_LINES,
    selections.incidents_off_null_island: selections_sql.INCIDENTS_OFF_NULL_ISLAND,
    selections.incidents_where: selections_sql.INCIDENTS_WITH_SEVERAL_OFFENCES,
    selections.incidents_with_known_descent: selections_sql.INCIDENTS_WITH_KNOWN_DESCENT,
    lookups.point_communities: lookups_sql.POINT_COMMUNITIES,
    lookups.incident_zips: lookups_sql.INCIDENT_ZIPS,
    lookups.incident_stations: lookups_sql.INCIDENT_STATIONS,
    lookups.incident_station_pairs: lookups_sql.INCIDENT_STATION_PAIRS,
    summaries.incidents_per_month: summaries_sql.INCIDENTS_PER_MONTH,
    summaries.offences_per_area: summaries_sql.OFFENCES_PER_AREA,
    summaries.victim_age_by_offence: summaries_sql.VICTIM_AGE_BY_OFFENCE,
    summaries.citywide_gun_distance: summaries_sql.CITYWIDE_GUN_DISTANCE,
    summaries.distinct_geocoded_points: summaries_sql.DISTINCT_GEOCODED_POINTS,
    summaries.incident_count: summaries_sql.INCIDENT_COUNT,
    summaries.distinct_premises: summaries_sql.DISTINCT_PREMISES,
    summaries.ranked_months: summaries_sql.RANKED_MONTHS,
    summaries.latest_incidents_per_area: summaries_sql.LATEST_INCIDENTS_PER_AREA,
    summaries.months_by_load: summaries_sql.INCIDENTS_PER_MONTH,
    summaries.points_by_load: summaries_sql.INCIDENTS_PER_POINT,
    summaries.poorest_zips: summaries_sql.POOREST_ZIPS,
    summaries.richest_zips: summaries_sql.RICHEST_ZIPS,
    selections.all_incidents: selections_sql.INCIDENTS_WITH_SHARD,
    cleaned.method_code_lists: cleaned_sql.METHOD_CODE_LISTS,
    cleaned.leading_method_codes: cleaned_sql.LEADING_METHOD_CODES,
    deliveries.typed_fields: deliveries_sql.TYPED_FIELDS,
    cleaned.years_and_months: cleaned_sql.YEARS_AND_MONTHS,
    lookups.point_incomes: lookups_sql.POINT_INCOMES,
    cleaned.hours: cleaned_sql.HOURS,
    deliveries.trimmed_fields: deliveries_sql.TRIMMED_FIELDS,
    cleaned.day_parts: cleaned_sql.DAY_PARTS,
    cleaned.zip_numbers: cleaned_sql.ZIP_NUMBERS,
    cleaned.descent_labels: cleaned_sql.DESCENT_LABELS,
    lookups.point_corrections: lookups_sql.POINT_CORRECTIONS,
    summaries.arrest_rates: summaries_sql.ARREST_RATES,
}

SQL_BY_JOB = BATCH_JOBS | EXTRACTS
CASES = [(job, "awkward") for job in SQL_BY_JOB] + [(job, "city") for job in BATCH_JOBS]


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def compare(job, folder):
        assert_matches_sql(job(spark, folder), SQL_BY_JOB[job], folder)

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.parent is request.node:
            job, dataset = item.callspec.params["job"], item.callspec.params["data"]
            futures[job, dataset] = pool.submit(
                compare, job, request.getfixturevalue(dataset)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


class TestBatchJobs:
    @pytest.mark.parametrize("job, data", CASES)
    def test_result(self, comparisons, job, data):
        comparisons[job, data].result()


@pytest.mark.parametrize("job", STREAMS)
def test_final_streaming_result_matches_sql(spark, awkward, job):
    assert_matches_sql(job(spark, awkward), STREAMS[job], awkward)
