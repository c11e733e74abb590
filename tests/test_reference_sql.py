"""Every job with a fixed result equals its independent DuckDB statement, row for row."""

from __future__ import annotations

import pytest
from compare import diff, duck_connection, duck_rows, spark_rows

from panewise.plans import ingest_jobs, reference_sql, replay_jobs, summary_jobs, topic_jobs

JOBS = {
    "read_messages": (ingest_jobs.read_messages, reference_sql.READ_MESSAGES),
    "assign_event_time": (ingest_jobs.assign_event_time, reference_sql.ASSIGN_EVENT_TIME),
    "parse_key_value": (ingest_jobs.parse_key_value, reference_sql.PARSE_KEY_VALUE),
    "dead_letter": (ingest_jobs.dead_letter, reference_sql.DEAD_LETTER),
    "load_records": (ingest_jobs.load_records, reference_sql.LOAD_RECORDS),
    "observe_flow": (ingest_jobs.observe_flow, reference_sql.OBSERVE_FLOW),
    "reject_reason_counts": (ingest_jobs.reject_reason_counts, reference_sql.REJECT_REASON_COUNTS),
    "event_time_source_mix": (ingest_jobs.event_time_source_mix, reference_sql.EVENT_TIME_SOURCE_MIX),
    "redelivery_report": (ingest_jobs.redelivery_report, reference_sql.REDELIVERY_REPORT),
    "tumbling_window": (summary_jobs.tumbling_window, reference_sql.TUMBLING_WINDOW),
    "project_values": (summary_jobs.project_values, reference_sql.PROJECT_VALUES),
    "sum_per_key": (summary_jobs.sum_per_key, reference_sql.SUM_PER_KEY),
    "sum_per_key_wrapped": (summary_jobs.sum_per_key_wrapped, reference_sql.SUM_PER_KEY_WRAPPED),
    "window_count": (summary_jobs.window_count, reference_sql.WINDOW_COUNT),
    "window_max": (summary_jobs.window_max, reference_sql.WINDOW_MAX),
    "attach_window_stats": (summary_jobs.attach_window_stats, reference_sql.ATTACH_WINDOW_STATS),
    "window_summary_backfill": (summary_jobs.window_summary_backfill, reference_sql.WINDOW_SUMMARY_BACKFILL),
    "sized_window": (summary_jobs.sized_window, reference_sql.SIZED_WINDOW),
    "rewindow": (summary_jobs.rewindow, reference_sql.REWINDOW),
    "stamp_emit_minute": (summary_jobs.stamp_emit_minute, reference_sql.STAMP_EMIT_MINUTE),
    "format_summary": (summary_jobs.format_summary, reference_sql.FORMAT_SUMMARY),
    "write_messages": (summary_jobs.write_messages, reference_sql.WRITE_MESSAGES),
    "cap_panes": (summary_jobs.cap_panes, reference_sql.CAP_PANES),
    "cap_panes_per_key": (summary_jobs.cap_panes_per_key, reference_sql.CAP_PANES_PER_KEY),
    "hot_key_share": (summary_jobs.hot_key_share, reference_sql.HOT_KEY_SHARE),
    "drop_late": (replay_jobs.drop_late, reference_sql.DROP_LATE),
    "late_record_audit": (replay_jobs.late_record_audit, reference_sql.LATE_RECORD_AUDIT),
    "late_arrival_report": (replay_jobs.late_arrival_report, reference_sql.LATE_ARRIVAL_REPORT),
    "lateness_sweep": (replay_jobs.lateness_sweep, reference_sql.LATENESS_SWEEP),
    "watermark_progress": (replay_jobs.watermark_progress, reference_sql.WATERMARK_PROGRESS),
    "allow_lateness": (replay_jobs.allow_lateness, reference_sql.ALLOW_LATENESS),
    "sized_window_stream": (replay_jobs.sized_window_stream, reference_sql.SIZED_WINDOW_STREAM),
    "delta_panes": (replay_jobs.delta_panes, reference_sql.DELTA_PANES),
    "upsert_window_summary": (replay_jobs.upsert_window_summary, reference_sql.UPSERT_WINDOW_SUMMARY),
    "flush_after_delay": (replay_jobs.flush_after_delay, reference_sql.FLUSH_AFTER_DELAY),
    "parse_summary_lines": (topic_jobs.parse_summary_lines, reference_sql.PARSE_SUMMARY_LINES),
    "merge_summary_panes": (topic_jobs.merge_summary_panes, reference_sql.MERGE_SUMMARY_PANES),
    "pane_consistency_audit": (topic_jobs.pane_consistency_audit, reference_sql.PANE_CONSISTENCY_AUDIT),
    "redrive_dead_letters": (topic_jobs.redrive_dead_letters, reference_sql.REDRIVE_DEAD_LETTERS),
    "error_topic_triage": (topic_jobs.error_topic_triage, reference_sql.ERROR_TOPIC_TRIAGE),
    "window_summary_with_redrive": (topic_jobs.window_summary_with_redrive,
                                    reference_sql.WINDOW_SUMMARY_WITH_REDRIVE),
    "publish_early_panes": (replay_jobs.publish_early_panes, reference_sql.PUBLISH_EARLY_PANES),
    "replay_feed": (replay_jobs.replay_feed, reference_sql.REPLAY_FEED),
    "repair_late_windows": (replay_jobs.repair_late_windows, reference_sql.REPAIR_LATE_WINDOWS),
    "gateway_health": (replay_jobs.gateway_health, reference_sql.GATEWAY_HEALTH),
    "deduplicate_records": (ingest_jobs.deduplicate_records, reference_sql.DEDUPLICATE_RECORDS),
    "subscription_backlog": (ingest_jobs.subscription_backlog, reference_sql.SUBSCRIPTION_BACKLOG),
    "summary_reconciliation": (topic_jobs.summary_reconciliation, reference_sql.SUMMARY_RECONCILIATION),
    "publish_corrections": (topic_jobs.publish_corrections, reference_sql.PUBLISH_CORRECTIONS),
    "live_rollup": (replay_jobs.live_rollup, reference_sql.LIVE_ROLLUP),
    "current_key_state": (ingest_jobs.current_key_state, reference_sql.CURRENT_KEY_STATE),
    "key_sessions": (ingest_jobs.key_sessions, reference_sql.KEY_SESSIONS),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, tables_dirs, name):
    job, sql = JOBS[name]
    for tables_dir in tables_dirs:
        df = job(spark, tables_dir)
        columns = df.columns
        ours = spark_rows(df, columns)
        theirs = duck_rows(duck_connection(tables_dir), sql, columns)
        assert ours == theirs, f"{name} on {tables_dir}\n{diff(ours, theirs)}"


def test_window_summary_matches_closed_windows_apart_from_the_clock(spark, sf001):
    """The flagship's numbers equal the zero-lateness stream model; its line carries them."""
    df = replay_jobs.window_summary(spark, sf001)
    rows = df.collect()
    assert rows
    for row in rows[:200]:
        minute, key_sum, window_max, window_count = row.line.split(",")[0], *row.line.split(",")[-3:]
        assert int(minute) > 0
        assert (int(key_sum), int(window_max), int(window_count)) == (row.key_sum, row.window_max, row.window_count)
    numbers = df.drop("line", "window_end")
    reference = duck_rows(duck_connection(sf001), reference_sql.closed_window_summary(0, 60), numbers.columns)
    assert spark_rows(numbers, numbers.columns) == reference
