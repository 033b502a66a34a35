"""Jobs paired with the reference SQL queries that define their expected results."""

from fareground.plans import (
    centroids,
    centroids_sql,
    cleaning,
    cleaning_sql,
    complaint_lines,
    complaint_lines_sql,
    complaint_steps,
    complaint_steps_sql,
    demand,
    demand_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    longest_trips,
    longest_trips_sql,
    maintenance,
    maintenance_sql,
    matching,
    matching_sql,
    places,
    places_sql,
    trends,
    trends_sql,
    trip_steps,
    trip_steps_sql,
    vendor_reports,
    vendor_reports_sql,
    views,
    views_sql,
    words,
    words_sql,
)
from fareground.streaming import complaints, complaints_sql, trips, trips_sql

JOBS_WITH_REFERENCE_SQL = [
    (centroids.hourly_centroid, centroids_sql.CENTROID_FROM_TEXT),
    (centroids.hourly_centroid_sql, centroids_sql.CENTROID_WITH_VENDOR),
    (centroids.hourly_centroid_parquet, centroids_sql.CENTROID_WITH_VENDOR),
    (centroids.centroid_variants, centroids_sql.CENTROID_VARIANTS),
    (centroids.vendor_hourly_centroid, centroids_sql.VENDOR_HOURLY_CENTROID),
    (centroids.weekday_hour_drift, centroids_sql.WEEKDAY_HOUR_DRIFT),
    (centroids.hourly_pickup_spread, centroids_sql.HOURLY_PICKUP_SPREAD),
    (longest_trips.longest_trip, longest_trips_sql.LONGEST_FROM_TEXT),
    (longest_trips.longest_trip_sql, longest_trips_sql.LONGEST_FROM_CSV),
    (longest_trips.longest_trip_parquet, longest_trips_sql.LONGEST_FROM_CSV),
    (longest_trips.longest_trip_reconciliation, longest_trips_sql.ROUTE_RECONCILIATION),
    (demand.next_pickup_waits, demand_sql.NEXT_PICKUP_WAIT_TIMES),
    (demand.shareable_trips, demand_sql.RIDE_SHARING_PARTNERS),
    (cleaning.clean_trip_table, cleaning_sql.VALIDATED_TRIPS),
    (trends.product_monthly_trends, trends_sql.COMPLAINTS_PER_PRODUCT_AND_MONTH),
    (longest_trips.vendor_max_and_first, longest_trips_sql.VENDOR_MAX_AND_FIRST),
    (longest_trips.top_trips_per_vendor, longest_trips_sql.TOP_TRIPS_PER_VENDOR),
    (longest_trips.fastest_trips, longest_trips_sql.FASTEST_TRIPS),
    (matching.limited_join, matching_sql.TRIPS_OF_FIRST_VENDOR_ROWS),
    (matching.limited_join_unreplicated, matching_sql.TRIPS_OF_FIRST_VENDOR_ROWS),
    (matching.trips_with_vendor, matching_sql.TRIPS_WITH_VENDOR),
    (matching.vendor_match_audit, matching_sql.VENDOR_MATCH_AUDIT),
    (vendor_reports.vendor_data_quality, vendor_reports_sql.VENDOR_DATA_QUALITY),
    (vendor_reports.vendor_day_totals, vendor_reports_sql.VENDOR_DAY_TOTALS),
    (vendor_reports.peak_concurrent_trips, vendor_reports_sql.PEAK_CONCURRENT_TRIPS),
    (views.enrich_trips, views_sql.ENRICHED_TRIPS),
    (views.sql_over_view, views_sql.VENDOR_SHIFTS),
    (places.top_routes_per_hour, places_sql.TOP_ROUTES_PER_HOUR),
    (places.pickup_cell_durations, places_sql.PICKUP_CELL_DURATIONS),
    (places.distance_outliers, places_sql.DISTANCE_OUTLIERS),
    (loading.load_trip_files, loading_sql.TYPED_TRIP_LINES),
    (loading.load_vendor_files, loading_sql.TYPED_VENDOR_LINES),
    (loading.quarantine_trip_lines, loading_sql.REJECTED_TRIP_LINES),
    (loading.load_quoted_complaints, loading_sql.QUOTED_COMPLAINT_RECORDS),
    (maintenance.upsert_trip_deliveries, maintenance_sql.MERGED_TRIPS),
    (
        maintenance.incremental_centroid_table,
        maintenance_sql.CENTROIDS_BY_DATE_AND_HOUR,
    ),
    (maintenance.store_trips_by_day, maintenance_sql.DATE_PARTITION_SUMMARY),
    (maintenance.bucketed_longest_trip, maintenance_sql.LONGEST_STORED_TRIP),
    (complaint_lines.split_complaint_lines, complaint_lines_sql.NUMBERED_RECORDS),
    (complaint_lines.complaint_line_funnel, complaint_lines_sql.LINE_FUNNEL),
    (words.complaint_tokens, words_sql.COMPLAINT_TOKENS),
    (words.word_count, words_sql.WORD_COUNT),
    (words.top_k_vocabulary, words_sql.VOCABULARY),
    (words.vocabulary_lookup, words_sql.ENCODED_COMPLAINTS),
    (words.document_keywords, words_sql.DOCUMENT_KEYWORDS),
    (words.vocabulary_coverage, words_sql.VOCABULARY_COVERAGE),
    (words.term_label_chi_square, words_sql.TERM_LABEL_CHI_SQUARE),
    (features.term_frequency, features_sql.TERM_FREQUENCY),
    (features.inverse_document_frequency, features_sql.INVERSE_DOCUMENT_FREQUENCY),
    (features.tfidf_weights, features_sql.TFIDF_WEIGHTS),
    (features.sparse_vectors, features_sql.VECTOR_SUMMARIES),
    (features.tfidf_for_new_complaints, features_sql.TFIDF_OF_NEW_LINES),
    (features.label_index, features_sql.LABEL_INDEX),
    (features.stratified_sample, features_sql.TRAINING_SPLIT),
    (features.holdout_except_train, features_sql.UNSEEN_EXAMPLES),
    (features.label_top_terms, features_sql.LABEL_TOP_TERMS),
    (trips.stream_trip_ingest, trips_sql.DISTINCT_USABLE_TRIPS),
    (trips.stream_hourly_centroid, trips_sql.HOURLY_CENTROID),
    (trips.stream_longest_trip, trips_sql.LONGEST_TRIPS),
    (trips.stream_trip_vendor_match, trips_sql.MATCHED_PAIRS),
    (trips.stream_pickup_windows, trips_sql.PICKUP_WINDOWS),
    (complaints.stream_vocabulary, complaints_sql.VOCABULARY_WITH_IDF),
    (trip_steps.export_trip_text, trip_steps_sql.TRIP_TEXT),
    (trip_steps.trip_text_fields, trip_steps_sql.TRIP_TEXT_FIELDS),
    (trip_steps.export_trip_csv, trip_steps_sql.TRIPS_CSV_ROUND_TRIP),
    (trip_steps.export_measured_trips, trip_steps_sql.TRIPS_WITH_METRICS),
    (trip_steps.stored_trips, trip_steps_sql.STORED_TRIPS),
    (trip_steps.pickups, trip_steps_sql.PICKUPS),
    (trip_steps.trip_line_numbers, trip_steps_sql.TRIP_LINE_NUMBERS),
    (trip_steps.located_trips, trip_steps_sql.TRIPS_WITH_POSITION),
    (trip_steps.trip_line_times, trip_steps_sql.TRIP_LINE_TIMES),
    (trip_steps.pickup_hours, trip_steps_sql.PICKUP_HOURS),
    (trip_steps.trip_durations, trip_steps_sql.TRIP_DURATIONS),
    (trip_steps.trip_distances, trip_steps_sql.TRIP_DISTANCES),
    (trip_steps.all_vendor_pairs, trip_steps_sql.ALL_VENDOR_PAIRS),
    (trip_steps.vendor_pairs_by_broadcast, trip_steps_sql.ALL_VENDOR_PAIRS),
    (trip_steps.vendor_pairs_by_merge, trip_steps_sql.ALL_VENDOR_PAIRS),
    (trip_steps.stored_hourly_centroid, trip_steps_sql.STORED_HOURLY_CENTROID),
    (trip_steps.stored_longest_trip, trip_steps_sql.STORED_LONGEST_TRIP),
    (trip_steps.vendor_max_distance, trip_steps_sql.VENDOR_MAX_DISTANCE),
    (trip_steps.vendor_first_duration, trip_steps_sql.VENDOR_FIRST_DURATION),
    (trip_steps.trips_in_hour_order, trip_steps_sql.TRIPS_IN_HOUR_ORDER),
    (trip_steps.chosen_vendor_rows, trip_steps_sql.FIRST_VENDOR_ROWS),
    (complaint_steps.valid_complaints, complaint_steps_sql.VALID_COMPLAINTS),
    (complaint_steps.labelled_complaints, complaint_steps_sql.LABELLED_COMPLAINTS),
    (complaint_steps.numbered_complaints, complaint_steps_sql.NUMBERED_COMPLAINTS),
    (complaint_steps.corpus_size, complaint_steps_sql.CORPUS_SIZE),
    (complaint_steps.filed_labels, complaint_steps_sql.DISTINCT_LABELS),
    (complaint_steps.lowercased_complaints, complaint_steps_sql.LOWERCASED_COMPLAINTS),
    (complaint_steps.complaint_letters, complaint_steps_sql.COMPLAINT_LETTERS),
    (complaint_steps.complaint_words, complaint_steps_sql.COMPLAINT_WORDS),
    (complaint_steps.stop_word_losses, complaint_steps_sql.STOP_WORD_REMOVAL_COUNTS),
    (complaint_steps.complaint_term_counts, complaint_steps_sql.COMPLAINT_TERM_COUNTS),
    (
        complaint_steps.labelled_document_frequency,
        complaint_steps_sql.LABELLED_DOCUMENT_FREQUENCY,
    ),
    (complaint_steps.complaint_term_lists, complaint_steps_sql.COMPLAINT_TERM_LISTS),
    (complaint_steps.unseen_narratives, complaint_steps_sql.UNSEEN_NARRATIVES),
]
