"""Map each job whose full result can be expressed in SQL to its reference query."""

from ticktally.plans import (
    counters,
    counters_sql,
    feeds,
    feeds_sql,
    gauges,
    gauges_sql,
    histograms,
    histograms_sql,
    hooks,
    hooks_sql,
    latency,
    latency_sql,
    loads,
    loads_sql,
    registry,
    registry_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    topic,
    topic_sql,
)

BATCH_JOBS = {
    counters.running_sample_sum: counters_sql.RUNNING_SAMPLE_SUM,
    counters.counter_ticks: counters_sql.COUNTER_TICKS,
    counters.instance_counters: counters_sql.INSTANCE_COUNTERS,
    counters.counter_rollup: counters_sql.COUNTER_ROLLUP,
    counters.drop_ratio: counters_sql.DROP_RATIO,
    counters.meter_rates: counters_sql.METER_RATES,
    counters.smoothed_meter_rates: counters_sql.SMOOTHED_METER_RATES,
    feeds.arrival_delay_profile: feeds_sql.ARRIVAL_DELAY_PROFILE,
    feeds.max_window_size: feeds_sql.MAX_WINDOW_SIZE,
    feeds.reject_rate_alerts: feeds_sql.REJECT_RATE_ALERTS,
    feeds.feed_metric_messages: feeds_sql.FEED_METRIC_MESSAGES,
    gauges.gauge_ticks: gauges_sql.GAUGE_TICKS,
    gauges.gauge_time_weighted_mean: gauges_sql.GAUGE_TIME_WEIGHTED_MEAN,
    gauges.latency_with_queue_depth: gauges_sql.LATENCY_WITH_QUEUE_DEPTH,
    gauges.gauge_trend_forecast: gauges_sql.GAUGE_TREND_FORECAST,
    histograms.histogram_summary: histograms_sql.HISTOGRAM_SUMMARY,
    histograms.pooled_histograms: histograms_sql.POOLED_HISTOGRAMS,
    histograms.histogram_heatmap: histograms_sql.HISTOGRAM_HEATMAP,
    histograms.histogram_anomalies: histograms_sql.HISTOGRAM_ANOMALIES,
    hooks.user_flat_map: hooks_sql.ADDRESS_OCCURRENCES,
    hooks.user_window_fold: hooks_sql.WINDOW_TOTAL_AND_SPREAD,
    hooks.user_window_apply: hooks_sql.WINDOW_COUNTS_AND_BURSTS,
    latency.latency_objective_job: latency_sql.ERROR_BUDGET_HISTORY,
    latency.slow_label_combinations: latency_sql.SLOW_LABEL_RANKING,
    loads.address_totals_merge: loads_sql.ADDRESS_TOTALS,
    loads.series_registry_merge: loads_sql.SERIES_REGISTRY,
    loads.sample_rollup_merge: loads_sql.SAMPLE_ROLLUPS,
    registry.classify_metrics: registry_sql.CLASSIFIED_EVENTS,
    registry.series_intervals: registry_sql.SERIES_INTERVALS,
    registry.instance_availability: registry_sql.INSTANCE_UP_PERIODS,
    registry.qualify_names: registry_sql.QUALIFIED_NAMES,
    registry.normalize_labels: registry_sql.NORMALIZED_LABELS,
    registry.name_collisions: registry_sql.NAME_COLLISIONS,
    registry.label_cardinality: registry_sql.LABEL_CARDINALITY,
    registry.series_churn: registry_sql.SERIES_CHURN,
    registry.unregistered_samples: registry_sql.UNREGISTERED_SAMPLES,
    registry.idle_series: registry_sql.IDLE_SERIES,
    reporting.report_envelope: reporting_sql.REPORT_ENVELOPES,
    reporting.counter_report: reporting_sql.COUNTER_REPORTS,
    reporting.gauge_report: reporting_sql.GAUGE_REPORTS,
    reporting.meter_report: reporting_sql.METER_REPORTS,
    reporting.histogram_report: reporting_sql.HISTOGRAM_REPORTS,
    reporting.message_keys: reporting_sql.MESSAGE_KEYS,
    reporting.reporter_routes: reporting_sql.REPORTER_ROUTES,
    reporting.report_backfill: reporting_sql.BACKFILL_CONTROL_TOTALS,
    text.read_text_lines: text_sql.CAPTURE_LINES,
    text.word_totals: text_sql.WORD_TOTALS,
    text.split_valid_tokens: text_sql.JUDGED_TOKENS,
    text.running_word_count: text_sql.RUNNING_WORD_COUNT,
    text.document_email_counts: text_sql.DOCUMENT_EMAIL_COUNTS,
    text.tumbling_word_counts: text_sql.TUMBLING_WORD_COUNTS,
    text.top_words_per_window: text_sql.TOP_WORDS_PER_WINDOW,
    text.instrumented_filter: text_sql.STEP_MEASUREMENTS,
    text.address_groups: text_sql.ADDRESS_GROUPS,
    topic.reported_counter_increase: topic_sql.REPORTED_COUNTER_INCREASE,
    topic.cluster_throughput: topic_sql.CLUSTER_THROUGHPUT,
    topic.missed_report_rounds: topic_sql.MISSED_REPORTS,
    topic.quantile_alerts: topic_sql.QUANTILE_ALERTS,
    topic.report_retention_job: topic_sql.AGED_REPORTS,
    topic.message_key_skew: topic_sql.MESSAGE_KEY_SKEW,
}

STREAM_JOBS = {
    streams.word_count_job: streams_sql.RUNNING_WORD_RECORDS,
    streams.email_count_job: streams_sql.ADDRESS_RECORDS_AND_REJECTS,
    streams.parallel_email_count_job: streams_sql.ADDRESS_TOTALS_AND_INSTANCE_REJECTS,
    streams.email_meter_job: streams_sql.REJECT_METER_READINGS,
    streams.windowed_word_count_job: streams_sql.WINDOW_RECORDS_WITH_GAUGE,
    streams.windowed_histogram_job: streams_sql.WINDOW_FIGURES,
    streams.metric_reporter_job: streams_sql.KEYED_MESSAGES,
    streams.report_ingest: streams_sql.INGESTED_MESSAGES,
    streams.latest_report_upsert: streams_sql.LATEST_REPORTS,
    streams.topic_relay_job: streams_sql.RELAYED_RECORDS,
    streams.host_load_job: streams_sql.HOST_LOADS,
    streams.stream_word_totals: streams_sql.CURRENT_WORD_TOTALS,
    streams.stream_event_time_counts: streams_sql.ON_TIME_WINDOW_COUNTS,
    streams.stream_feed_sessions: streams_sql.FEED_SESSIONS,
    streams.stream_counter_totals: streams_sql.CURRENT_COUNTER_TOTALS,
    streams.stream_meter_rates: counters_sql.TRAILING_RATES,
    streams.stream_gauge_latest: streams_sql.CURRENT_GAUGE_READINGS,
    streams.stream_histogram_summary: streams_sql.CURRENT_HISTOGRAMS,
    streams.stream_live_series: streams_sql.LIVE_SERIES,
    streams.stream_first_sample: streams_sql.FIRST_SAMPLES,
    streams.stream_running_sample_sum: streams_sql.RUNNING_SUMS_BY_ARRIVAL,
    streams.stream_window_fold: hooks_sql.WINDOW_TOTAL_AND_SPREAD,
}
