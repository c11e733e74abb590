"""Reference SQL (DuckDB) for the jobs whose result can be stated exactly.

Each constant is one DuckDB query over the message tables registered as views
under their own names (``feed_messages``, ``summary_lines``,
``error_messages``). They restate the rules of the Spark jobs independently,
row by row and with plain window functions, so the test suite can compare the
two. Timestamps come out as ``TIMESTAMPTZ`` instants.

Jobs whose output is not fixed are absent: the flagship ``window_summary``
stamps lines with the wall clock, and ``arrival_delay_quantiles`` is
approximate by design.
"""

from __future__ import annotations

# One well-formed UTF-8 character, written as upper-case hex byte pairs.
UTF8_CHAR_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
# Cut-short multi-byte characters (maximal subparts of two or three bytes); each becomes one U+FFFD.
UTF8_TRUNCATED_HEX = (
    "E0[AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]"
    "|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?"
)
# RFC 3339 date-time with a zone offset of up to 23:59.
RFC3339 = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})"
MIN_MS = -62135596800000
END_MS = 253402300800000


def _decoded(col: str) -> str:
    """Bytes to text with U+FFFD per ill-formed sequence: split the hex into characters, maximal
    subparts and single bytes (first alternative wins), and replace every token that is not a character."""
    tokens = f"regexp_extract_all(hex({col}), '{UTF8_CHAR_HEX}|{UTF8_TRUNCATED_HEX}|[0-9A-F]{{2}}')"
    kept = f"list_transform({tokens}, lambda t: CASE WHEN regexp_full_match(t, '{UTF8_CHAR_HEX}') THEN t ELSE 'EFBFBD' END)"
    return f"decode(unhex(array_to_string({kept}, '')))"


def _ts(micros: str) -> str:
    return f"(to_timestamp(0) + to_microseconds({micros}))"


def _floor(micros: str, step: int) -> str:
    return f"({micros} - ((({micros}) % {step}) + {step}) % {step})"


def _classified(table: str, fallback: bool) -> str:
    """CTEs ending in ``classified``: every message with body, key, value, event_us, time_source, reason."""
    missing_us = "epoch_us(publish_time)" if fallback else "NULL::BIGINT"
    missing_source = "'publish_time'" if fallback else "'unreadable'"
    return f"""
decoded AS (
  SELECT *, {_decoded('data')} AS body,
         coalesce(list_contains(map_keys(attributes), 'timestamp_ms'), false) AS has_attr,
         attributes['timestamp_ms'] AS ts_attr
  FROM {table}),
fields AS (
  SELECT *,
         string_split(body, ',')[1] AS key,
         string_split(body, ',')[2] AS value_text,
         coalesce(regexp_full_match(ts_attr, '-?[0-9]+'), false) AS is_ms,
         coalesce(regexp_full_match(ts_attr, '{RFC3339}'), false) AS is_rfc,
         TRY_CAST(substr(ts_attr, 12, 2) AS INTEGER) AS hh,
         TRY_CAST(substr(ts_attr, 15, 2) AS INTEGER) AS mi,
         TRY_CAST(substr(ts_attr, 18, 2) AS INTEGER) AS ss,
         regexp_extract(ts_attr, '\\.([0-9]+)', 1) AS frac,
         regexp_extract(ts_attr, '([Zz]|[+-][0-9]{{2}}:[0-9]{{2}})$', 1) AS zone
  FROM decoded),
parsed AS (
  SELECT *,
         CASE WHEN is_ms THEN TRY_CAST(ts_attr AS BIGINT) END AS ts_ms,
         CASE WHEN is_rfc AND hh <= 23 AND mi <= 59 AND ss <= 59
                   AND (upper(zone) = 'Z'
                        OR (TRY_CAST(substr(zone, 2, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(zone, 5, 2) AS INTEGER) <= 59))
              THEN epoch_us(try(make_timestamp(TRY_CAST(substr(ts_attr, 1, 4) AS BIGINT),
                                               TRY_CAST(substr(ts_attr, 6, 2) AS BIGINT),
                                               TRY_CAST(substr(ts_attr, 9, 2) AS BIGINT),
                                               hh, mi, ss::DOUBLE)))
                   + CASE WHEN frac = '' THEN 0 ELSE CAST(rpad(left(frac, 6), 6, '0') AS BIGINT) END
                   - CASE WHEN upper(zone) = 'Z' THEN 0
                          ELSE (CASE WHEN left(zone, 1) = '-' THEN -1 ELSE 1 END)
                               * (TRY_CAST(substr(zone, 2, 2) AS BIGINT) * 3600
                                  + TRY_CAST(substr(zone, 5, 2) AS BIGINT) * 60) * 1000000 END
         END AS text_us
  FROM fields),
timed AS (
  SELECT *,
         CASE WHEN NOT has_attr THEN {missing_us}
              WHEN is_ms THEN CASE WHEN ts_ms >= {MIN_MS} AND ts_ms < {END_MS} THEN ts_ms * 1000 END
              ELSE CASE WHEN text_us >= {MIN_MS * 1000} AND text_us < {END_MS * 1000} THEN text_us END
         END AS event_us
  FROM parsed),
classified AS (
  SELECT *,
         CASE WHEN NOT has_attr THEN {missing_source}
              WHEN event_us IS NULL THEN 'unreadable'
              WHEN is_ms THEN 'attribute_ms' ELSE 'attribute_text' END AS time_source,
         CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+') THEN TRY_CAST(value_text AS INTEGER) END AS value,
         CASE WHEN NOT regexp_matches(body, ',[^,]') THEN 'missing_value'
              WHEN NOT coalesce(regexp_full_match(value_text, '[+-]?[0-9]+'), false) THEN 'not_an_integer'
              WHEN TRY_CAST(value_text AS INTEGER) IS NULL THEN 'out_of_range'
              WHEN event_us IS NULL THEN 'bad_timestamp' END AS reason
  FROM timed)"""


FEED = _classified("feed_messages", fallback=True)


def _records(window_s: int = 60) -> str:
    """CTE ``recs``: accepted feed records with window and arrival batch, in microseconds."""
    step = window_s * 1_000_000
    return f"""
recs AS (
  SELECT message_id, key, value, event_us, epoch_us(received_at) AS recv_us,
         {_floor('event_us', step)} AS w_us,
         {_floor('event_us', step)} + {step} AS wend_us,
         {_floor('epoch_us(received_at)', 60_000_000)} AS batch_us
  FROM classified WHERE reason IS NULL)"""


def _summary(source: str, window_s: int = 60) -> str:
    """CTE ``summary`` over ``source`` (columns w_us, key, value)."""
    return f"""
k AS (SELECT w_us, key, CAST(sum(value) AS BIGINT) AS key_sum FROM {source} GROUP BY w_us, key),
g AS (SELECT w_us, max(value) AS window_max, count(*) AS window_count FROM {source} GROUP BY w_us),
summary AS (SELECT w_us, w_us + {window_s * 1_000_000} AS wend_us, key, key_sum, window_max, window_count
            FROM k JOIN g USING (w_us))"""


def _flagged(lateness_s: int, window_s: int = 60) -> str:
    """CTEs ending in ``flagged``: records with the replay watermark and a ``late`` flag."""
    return f"""{_records(window_s)},
batches AS (
  SELECT {_floor('epoch_us(received_at)', 60_000_000)} AS batch_us,
         count(*) FILTER (WHERE reason IS NULL) AS records,
         max(event_us) FILTER (WHERE reason IS NULL) AS hi
  FROM classified GROUP BY 1),
marks AS (
  SELECT batch_us, records,
         max(hi) OVER (ORDER BY batch_us ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
           - {lateness_s * 1_000_000} AS wm_us
  FROM batches),
flagged AS (
  SELECT recs.*, wm_us, coalesce(wend_us <= wm_us, false) AS late
  FROM recs JOIN marks USING (batch_us))"""


def closed_window_summary(lateness_s: int, window_s: int) -> str:
    """Summary of on-time records for the windows a stream with this lateness has closed by its end."""
    return f"""
WITH {FEED},{_flagged(lateness_s, window_s)},
kept AS (SELECT * FROM flagged WHERE NOT late),{_summary('kept', window_s)}
SELECT {_ts('w_us')} AS window_start, key, key_sum, window_max, window_count
FROM summary
WHERE wend_us <= (SELECT max(event_us) FROM recs) - {lateness_s * 1_000_000}
"""


READ_MESSAGES = f"""
WITH {FEED}
SELECT message_id, body, attributes, publish_time, received_at FROM classified
"""

ASSIGN_EVENT_TIME = f"""
WITH {FEED}
SELECT message_id, received_at, {_ts('event_us')} AS event_time, time_source FROM classified
"""

PARSE_KEY_VALUE = f"""
WITH {FEED}
SELECT message_id, key, value, {_ts('event_us')} AS event_time, received_at
FROM classified WHERE reason IS NULL
"""

LOAD_RECORDS = PARSE_KEY_VALUE

DEAD_LETTER = f"""
WITH {FEED}
SELECT message_id, data, attributes, publish_time, received_at, reason
FROM classified WHERE reason IS NOT NULL
"""

OBSERVE_FLOW = f"""
WITH {FEED}
SELECT {_ts(_floor('epoch_us(received_at)', 60_000_000))} AS arrival_minute,
       count(*) AS deliveries,
       count(*) FILTER (WHERE reason IS NULL) AS records,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM classified GROUP BY 1
"""

REJECT_REASON_COUNTS = f"""
WITH {FEED}
SELECT {_ts(_floor('epoch_us(publish_time)', 3_600_000_000))} AS hour_start, reason, count(*) AS rejects
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2
"""

EVENT_TIME_SOURCE_MIX = f"""
WITH {FEED}
SELECT {_ts(_floor('epoch_us(publish_time)', 3_600_000_000))} AS hour_start, time_source, count(*) AS deliveries
FROM classified GROUP BY 1, 2
"""

TUMBLING_WINDOW = f"""
WITH {FEED},{_records()}
SELECT message_id, key, value, {_ts('event_us')} AS event_time,
       {_ts('w_us')} AS window_start, {_ts('wend_us')} AS window_end
FROM recs
"""

PROJECT_VALUES = f"""
WITH {FEED},{_records()}
SELECT {_ts('w_us')} AS window_start, value FROM recs
"""

SUM_PER_KEY = f"""
WITH {FEED},{_records()}
SELECT {_ts('w_us')} AS window_start, key, CAST(sum(value) AS BIGINT) AS key_sum FROM recs GROUP BY w_us, key
"""

SUM_PER_KEY_WRAPPED = f"""
WITH {FEED},{_records()},
s AS (SELECT w_us, key, CAST(sum(value) AS BIGINT) AS exact_sum FROM recs GROUP BY w_us, key)
SELECT {_ts('w_us')} AS window_start, key,
       CAST((((exact_sum + 2147483648) % 4294967296) + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS key_sum_32,
       exact_sum,
       exact_sum <> (((exact_sum + 2147483648) % 4294967296) + 4294967296) % 4294967296 - 2147483648 AS overflowed
FROM s
"""

WINDOW_COUNT = f"""
WITH {FEED},{_records()}
SELECT {_ts('w_us')} AS window_start, count(*) AS window_count FROM recs GROUP BY w_us
"""

WINDOW_MAX = f"""
WITH {FEED},{_records()}
SELECT {_ts('w_us')} AS window_start, max(value) AS window_max FROM recs GROUP BY w_us
"""

ATTACH_WINDOW_STATS = f"""
WITH {FEED},{_records()},{_summary('recs')}
SELECT {_ts('w_us')} AS window_start, key, key_sum, window_max, window_count FROM summary
"""

WINDOW_SUMMARY_BACKFILL = f"""
WITH {FEED},{_records()},{_summary('recs')}
SELECT {_ts('w_us')} AS window_start, {_ts('wend_us')} AS window_end, key, key_sum, window_max, window_count
FROM summary
"""

SIZED_WINDOW = f"""
WITH {FEED},{_records(10)},{_summary('recs', 10)}
SELECT {_ts('w_us')} AS window_start, {_ts('wend_us')} AS window_end, key, key_sum, window_max, window_count
FROM summary
"""

REWINDOW = f"""
WITH {FEED},{_records()},
s AS (SELECT w_us, key, sum(value) AS key_sum FROM recs GROUP BY w_us, key),
r AS (SELECT {_floor('w_us', 300_000_000)} AS r_us, key, CAST(sum(key_sum) AS BIGINT) AS key_sum FROM s GROUP BY 1, 2)
SELECT {_ts('r_us')} AS window_start, {_ts('r_us + 300000000')} AS window_end, key, key_sum FROM r
"""

_EMIT_MINUTE = f"({_floor('wend_us', 60_000_000)} // 60000000)"

STAMP_EMIT_MINUTE = f"""
WITH {FEED},{_records()},{_summary('recs')}
SELECT {_ts('w_us')} AS window_start, key, {_EMIT_MINUTE} AS emit_minute FROM summary
"""

_LINE = f"concat({_EMIT_MINUTE}, ',', key, ',', key_sum, ',', window_max, ',', window_count)"

FORMAT_SUMMARY = f"""
WITH {FEED},{_records()},{_summary('recs')}
SELECT {_ts('w_us')} AS window_start, key, {_LINE} AS line FROM summary
"""

WRITE_MESSAGES = f"""
WITH {FEED},{_records()},{_summary('recs')}
SELECT encode({_LINE}) AS data FROM summary
"""

CAP_PANES = f"""
WITH {FEED},{_records()},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY w_us ORDER BY event_us, message_id, recv_us) AS r FROM recs),
paned AS (SELECT w_us, CAST((r - 1) // 1000 AS INTEGER) AS pane, key, value FROM numbered),
k AS (SELECT w_us, pane, key, CAST(sum(value) AS BIGINT) AS key_sum FROM paned GROUP BY ALL),
g AS (SELECT w_us, pane, max(value) AS pane_max, count(*) AS pane_count FROM paned GROUP BY ALL)
SELECT {_ts('w_us')} AS window_start, pane, key, key_sum, pane_max, pane_count FROM k JOIN g USING (w_us, pane)
"""

CAP_PANES_PER_KEY = f"""
WITH {FEED},{_records()},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY w_us, key ORDER BY event_us, message_id, recv_us) AS r FROM recs)
SELECT {_ts('w_us')} AS window_start, key, CAST((r - 1) // 1000 AS INTEGER) AS pane,
       CAST(sum(value) AS BIGINT) AS key_sum, count(*) AS records
FROM numbered GROUP BY w_us, key, 3
"""

DROP_LATE = f"""
WITH {FEED},{_flagged(0)}
SELECT message_id, key, value, {_ts('event_us')} AS event_time, {_ts('recv_us')} AS received_at,
       {_ts('w_us')} AS window_start
FROM flagged WHERE NOT late
"""

LATE_RECORD_AUDIT = f"""
WITH {FEED},{_flagged(0)}
SELECT message_id, key, value, {_ts('event_us')} AS event_time, {_ts('recv_us')} AS received_at,
       {_ts('w_us')} AS window_start, {_ts('wm_us')} AS watermark
FROM flagged WHERE late
"""

LATE_ARRIVAL_REPORT = f"""
WITH {FEED},{_flagged(0)}
SELECT {_ts('w_us')} AS window_start, count(*) AS records, count(*) FILTER (WHERE late) AS late_records,
       max({_floor('recv_us - event_us', 1000)} // 1000) AS max_delay_ms
FROM flagged GROUP BY w_us
"""

LATENESS_SWEEP = f"""
WITH {FEED},{_flagged(0)},
candidates AS (SELECT unnest([0, 1, 2, 5, 10, 30]) AS lateness_minutes)
SELECT CAST(lateness_minutes AS INTEGER) AS lateness_minutes,
       count(*) FILTER (WHERE wend_us <= wm_us - lateness_minutes * 60000000) AS late_records,
       count(*) FILTER (WHERE NOT coalesce(wend_us <= wm_us - lateness_minutes * 60000000, false)) AS kept_records
FROM candidates, flagged GROUP BY lateness_minutes
"""

WATERMARK_PROGRESS = f"""
WITH {FEED},{_flagged(0)},
late AS (SELECT batch_us, count(*) FILTER (WHERE late) AS late_records FROM flagged GROUP BY batch_us)
SELECT {_ts('batch_us')} AS batch_minute, records, {_ts('wm_us')} AS watermark,
       coalesce(late_records, 0) AS late_records
FROM marks LEFT JOIN late USING (batch_us)
"""

ALLOW_LATENESS = closed_window_summary(300, 60)

SIZED_WINDOW_STREAM = closed_window_summary(0, 10)

DELTA_PANES = f"""
WITH {FEED},{_flagged(0)},
kept AS (SELECT * FROM flagged WHERE NOT late),
k AS (SELECT batch_us, w_us, key, CAST(sum(value) AS BIGINT) AS key_sum FROM kept GROUP BY ALL),
g AS (SELECT batch_us, w_us, max(value) AS pane_max, count(*) AS pane_count FROM kept GROUP BY ALL)
SELECT {_ts('batch_us')} AS batch_minute, {_ts('w_us')} AS window_start, key, key_sum, pane_max, pane_count
FROM k JOIN g USING (batch_us, w_us)
"""

UPSERT_WINDOW_SUMMARY = f"""
WITH {FEED},{_flagged(0)},
kept AS (SELECT * FROM flagged WHERE NOT late),{_summary('kept')}
SELECT {_ts('w_us')} AS window_start, key, key_sum, window_max, window_count FROM summary
"""

FLUSH_AFTER_DELAY = f"""
WITH RECURSIVE {FEED},{_flagged(0)},
kept AS (SELECT w_us, key, recv_us, value FROM flagged WHERE NOT late),
opens AS (
  SELECT w_us, key, 0 AS pane_index, min(recv_us) AS opened_us FROM kept GROUP BY w_us, key
  UNION ALL
  SELECT o.w_us, o.key, o.pane_index + 1,
         (SELECT min(k2.recv_us) FROM kept k2
          WHERE k2.w_us = o.w_us AND k2.key = o.key AND k2.recv_us >= o.opened_us + 60000000)
  FROM opens o
  WHERE o.opened_us IS NOT NULL
    AND EXISTS (SELECT 1 FROM kept k3
                WHERE k3.w_us = o.w_us AND k3.key = o.key AND k3.recv_us >= o.opened_us + 60000000)),
assigned AS (
  SELECT kept.w_us, kept.key, opens.pane_index, opens.opened_us, kept.value
  FROM kept ASOF JOIN opens
    ON kept.w_us = opens.w_us AND kept.key = opens.key AND kept.recv_us >= opens.opened_us)
SELECT {_ts('w_us')} AS window_start, key, CAST(pane_index AS INTEGER) AS pane_index,
       {_ts('opened_us')} AS opened_at, CAST(sum(value) AS BIGINT) AS key_sum, count(*) AS records
FROM assigned GROUP BY w_us, key, pane_index, opened_us
"""



def _typed_lines(topic: str) -> str:
    """CTEs ending in ``good``: the well-formed lines of ``topic``, one per message."""
    return f"""
copies AS (SELECT * FROM {topic} QUALIFY row_number() OVER (PARTITION BY message_id) = 1),
texts AS (SELECT message_id, publish_time, string_split(regexp_replace({_decoded('data')}, '\\r?\\n$', ''), ',') AS f
          FROM copies),
lines AS (
  SELECT message_id,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS emit_minute,
         f[2] AS key,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS key_sum,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS window_max,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS window_count,
         publish_time, len(f) AS n_fields
  FROM texts),
good AS (
  SELECT * FROM lines
  WHERE n_fields = 5 AND emit_minute IS NOT NULL AND key_sum IS NOT NULL
    AND window_max IS NOT NULL AND window_count IS NOT NULL)"""


_LINES = _typed_lines("summary_lines")

PARSE_SUMMARY_LINES = f"""
WITH {_LINES}
SELECT message_id, emit_minute, key, key_sum, window_max, window_count, publish_time FROM good
"""

MERGE_SUMMARY_PANES = f"""
WITH {_LINES}
SELECT emit_minute, key, CAST(sum(key_sum) AS BIGINT) AS key_sum, count(*) AS panes,
       max(publish_time) AS last_published
FROM good GROUP BY emit_minute, key
"""

PANE_CONSISTENCY_AUDIT = f"""
WITH {_LINES},
per_minute AS (
  SELECT emit_minute, count(*) AS lines, count(DISTINCT key) AS keys,
         count(DISTINCT (window_max, window_count)) AS stat_pairs
  FROM good GROUP BY emit_minute)
SELECT emit_minute, lines, keys, stat_pairs, stat_pairs = 1 AS consistent FROM per_minute
"""

ERRORS = _classified("error_messages", fallback=False)

REDRIVE_DEAD_LETTERS = f"""
WITH {ERRORS}
SELECT message_id, attributes['source_message_id'] AS source_message_id, key, value,
       {_ts('event_us')} AS event_time, lower(trim(attributes['error_reason'])) AS old_reason
FROM classified WHERE reason IS NULL
"""

ERROR_TOPIC_TRIAGE = f"""
WITH {ERRORS}
SELECT coalesce(lower(trim(attributes['error_reason'])), 'unknown') AS old_reason,
       coalesce(reason, 'recoverable') AS current_reason, count(*) AS messages
FROM classified GROUP BY 1, 2
"""

WINDOW_SUMMARY_WITH_REDRIVE = f"""
WITH feed_part AS (
  WITH {FEED}
  SELECT key, value, event_us FROM classified WHERE reason IS NULL),
error_part AS (
  WITH {ERRORS}
  SELECT key, value, event_us FROM classified WHERE reason IS NULL),
combined AS (
  SELECT key, value, {_floor('event_us', 60_000_000)} AS w_us FROM feed_part
  UNION ALL
  SELECT key, value, {_floor('event_us', 60_000_000)} AS w_us FROM error_part),{_summary('combined')}
SELECT {_ts('w_us')} AS window_start, key, key_sum, window_max, window_count FROM summary
"""

REDELIVERY_REPORT = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY publish_time) > 1 AS again FROM feed_messages)
SELECT {_ts(_floor('epoch_us(publish_time)', 3_600_000_000))} AS hour_start, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages, count_if(again) AS repeats, max(delivery_attempt) AS max_attempt
FROM d GROUP BY 1
"""

HOT_KEY_SHARE = f"""
WITH {FEED},{_records()},
k AS (SELECT w_us, key, count(*) AS c FROM recs GROUP BY w_us, key),
ranked AS (SELECT *, row_number() OVER (PARTITION BY w_us ORDER BY c DESC, key ASC) AS r FROM k),
g AS (SELECT w_us, sum(c) AS records, count(*) AS keys FROM k GROUP BY w_us)
SELECT {_ts('w_us')} AS window_start, CAST(records AS BIGINT) AS records, keys, key AS top_key,
       c AS top_key_records, c / records AS top_key_share
FROM g JOIN ranked USING (w_us) WHERE r = 1
"""

PUBLISH_EARLY_PANES = f"""
WITH RECURSIVE {FEED},{_flagged(0)},
kept AS (
  SELECT w_us, key AS k, recv_us, value FROM flagged WHERE NOT late
  UNION ALL SELECT w_us, NULL, recv_us, value FROM flagged WHERE NOT late),
opens AS (
  SELECT w_us, k, 0 AS pane_index, min(recv_us) AS opened_us FROM kept GROUP BY w_us, k
  UNION ALL
  SELECT w_us, k, pane_index + 1, next_us FROM (
    SELECT o.*, (SELECT min(recv_us) FROM kept n WHERE n.w_us = o.w_us AND n.k IS NOT DISTINCT FROM o.k
                 AND n.recv_us >= o.opened_us + 60000000) AS next_us FROM opens o) WHERE next_us IS NOT NULL),
panes AS (
  SELECT o.w_us, o.k, pane_index, opened_us, CAST(sum(value) AS BIGINT) AS key_sum,
         max(value) AS hi, count(*) AS n
  FROM opens o JOIN kept r ON r.w_us = o.w_us AND r.k IS NOT DISTINCT FROM o.k
   AND r.recv_us >= o.opened_us AND r.recv_us < o.opened_us + 60000000
  GROUP BY ALL),
latest AS (
  SELECT p.w_us, p.k AS key, p.pane_index, p.opened_us + 60000000 AS due_us, p.key_sum,
         arg_max(w.hi, w.opened_us) AS window_max, arg_max(w.n, w.opened_us) AS window_count
  FROM panes p JOIN panes w ON w.w_us = p.w_us AND w.k IS NULL AND w.opened_us <= p.opened_us
  WHERE p.k IS NOT NULL GROUP BY ALL)
SELECT {_ts('w_us')} AS window_start, key, CAST(pane_index AS INTEGER) AS pane_index, {_ts('due_us')} AS due_at,
       key_sum, window_max, window_count,
       concat_ws(',', {_floor('due_us', 60_000_000)} // 60000000, key, key_sum, window_max, window_count) AS line
FROM latest
"""

REPLAY_FEED = f"""
WITH m AS (SELECT *, {_floor('epoch_us(received_at)', 60_000_000)} AS batch_us FROM feed_messages)
SELECT dense_rank() OVER (ORDER BY batch_us) - 1 AS batch_index, {_ts('batch_us')} AS batch_minute,
       message_id, data, attributes, publish_time, ordering_key, delivery_attempt, received_at
FROM m
"""

REPAIR_LATE_WINDOWS = f"""
WITH {FEED},{_flagged(0)},
k AS (SELECT w_us, key, CAST(sum(value) AS BIGINT) AS s, CAST(sum(value) FILTER (NOT late) AS BIGINT) AS live_s
      FROM flagged GROUP BY ALL),
g AS (SELECT w_us, max(value) AS m, count(*) AS n, max(value) FILTER (NOT late) AS live_m,
             count(*) FILTER (NOT late) AS live_n FROM flagged GROUP BY ALL)
SELECT {_ts('w_us')} AS window_start, key, live_s AS live_key_sum, s AS key_sum,
       CASE WHEN live_s IS NOT NULL THEN live_m END AS live_window_max, m AS window_max,
       CASE WHEN live_s IS NOT NULL THEN live_n END AS live_window_count, n AS window_count
FROM k JOIN g USING (w_us) WHERE n <> live_n
"""

DEDUPLICATE_RECORDS = f"""
WITH {FEED},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY message_id) AS deliveries
  FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, event_us, key, value) = 1)
SELECT message_id, key, value, {_ts('event_us')} AS event_time, received_at, deliveries FROM ranked
"""

SUBSCRIPTION_BACKLOG = f"""
WITH waits AS (
  SELECT min(epoch_us(publish_time)) AS since, max(epoch_us(received_at)) AS until
  FROM feed_messages GROUP BY message_id),
minutes AS (SELECT {_floor('epoch_us(received_at)', 60_000_000)} AS m_us, count(*) AS deliveries
            FROM feed_messages GROUP BY 1)
SELECT {_ts('m_us')} AS arrival_minute, deliveries, count(since) AS pending, {_ts('min(since)')} AS oldest_published
FROM minutes LEFT JOIN waits ON since <= m_us + 60000000 AND until > m_us + 60000000
GROUP BY m_us, deliveries
"""

GATEWAY_HEALTH = f"""
WITH {FEED},{_flagged(0)},
hours AS (
  SELECT c.*, {_floor('epoch_us(publish_time)', 3_600_000_000)} AS h_us,
         coalesce({_floor('event_us', 60_000_000)} + 60000000 <= wm_us AND reason IS NULL, false) AS is_late
  FROM classified c JOIN marks ON batch_us = {_floor('epoch_us(received_at)', 60_000_000)})
SELECT {_ts('h_us')} AS hour_start, attributes['origin'] AS gateway, count(*) AS deliveries,
       count(*) FILTER (reason IS NOT NULL) AS rejected,
       count(*) FILTER (time_source IN ('publish_time', 'unreadable')) AS untimed, count(*) FILTER (is_late) AS late
FROM hours GROUP BY 1, 2
"""

SUMMARY_RECONCILIATION = f"""
WITH feed_part AS (
  WITH {_classified("archive_messages", fallback=True)}
  SELECT {_floor('event_us', 60_000_000)} // 60000000 + 1 AS emit_minute, key, count(*) AS records,
         sum(CAST(value AS HUGEINT)) AS s
  FROM classified WHERE reason IS NULL GROUP BY 1, 2),
line_part AS (
  WITH {_typed_lines("archive_lines")}
  SELECT emit_minute, key, count(*) AS panes, sum(CAST(key_sum AS HUGEINT)) AS s FROM good GROUP BY 1, 2),
both_sides AS (
  SELECT emit_minute, key, coalesce(panes, 0) AS panes, coalesce(records, 0) AS records,
         CAST(((l.s + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS published_sum,
         CAST(((f.s + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS recomputed_sum
  FROM line_part l FULL JOIN feed_part f USING (emit_minute, key))
SELECT emit_minute, key, panes, published_sum, records, recomputed_sum,
       CASE WHEN panes = 0 THEN 'not_published' WHEN records = 0 THEN 'not_in_feed'
            WHEN published_sum = recomputed_sum THEN 'match' ELSE 'differs' END AS status
FROM both_sides
"""

PUBLISH_CORRECTIONS = f"""
WITH totals AS ({SUMMARY_RECONCILIATION}),
stats AS (
  WITH {_classified("archive_messages", fallback=True)}
  SELECT {_floor('event_us', 60_000_000)} // 60000000 + 1 AS emit_minute, max(value) AS window_max, count(*) AS window_count
  FROM classified WHERE reason IS NULL GROUP BY 1),
missing AS (
  SELECT emit_minute, key, CAST(coalesce(recomputed_sum, 0) AS BIGINT) - coalesce(published_sum, 0) AS s
  FROM totals WHERE status IN ('not_published', 'differs')),
panes AS (
  SELECT emit_minute, key, CAST(((s + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS key_sum
  FROM missing)
SELECT emit_minute, key, key_sum, window_max, window_count,
       concat(emit_minute, ',', key, ',', key_sum, ',', window_max, ',', window_count) AS line
FROM panes JOIN stats USING (emit_minute)
"""

LIVE_ROLLUP = f"""
WITH {FEED},{_flagged(0)},
kept AS (SELECT *, {_floor('w_us', 300_000_000)} AS five_us FROM flagged WHERE NOT late),
k AS (SELECT five_us, key, CAST(sum(value) AS BIGINT) AS key_sum FROM kept GROUP BY ALL),
g AS (SELECT five_us, max(value) AS window_max, count(*) AS window_count FROM kept GROUP BY ALL)
SELECT {_ts('five_us')} AS window_start, {_ts('five_us + 300000000')} AS window_end, key, key_sum, window_max, window_count
FROM k JOIN g USING (five_us)
WHERE five_us + 300000000 <= (SELECT max(event_us) FROM classified WHERE reason IS NULL)
"""

CURRENT_KEY_STATE = f"""
WITH {FEED},
ranked AS (
  SELECT *, epoch_us(received_at) AS recv,
         row_number() OVER (PARTITION BY key ORDER BY event_us DESC, received_at DESC, value DESC) AS place
  FROM classified WHERE reason IS NULL)
SELECT key, max(value) FILTER (WHERE place = 1) AS last_value, {_ts('max(event_us)')} AS last_event_time,
       {_ts('min(event_us)')} AS first_event_time, {_ts('max(recv)')} AS last_received_at, count(*) AS records,
       CAST(sum(value) AS BIGINT) AS key_sum
FROM ranked GROUP BY key
"""

KEY_SESSIONS = f"""
WITH {FEED},
gaps AS (
  SELECT key, value, event_us, event_us - lag(event_us) OVER (PARTITION BY key ORDER BY event_us) AS gap
  FROM classified WHERE reason IS NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap >= 300000000) OVER (
    PARTITION BY key ORDER BY event_us RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM gaps),
spans AS (
  SELECT key, min(event_us) AS start_us, max(event_us) AS end_us, count(*) AS records, CAST(sum(value) AS BIGINT) AS key_sum
  FROM numbered GROUP BY key, session)
SELECT key, {_ts('start_us')} AS session_start, {_ts('end_us')} AS session_end, records, key_sum,
       {_ts('lead(start_us) OVER (PARTITION BY key ORDER BY start_us)')} AS next_start
FROM spans
"""
