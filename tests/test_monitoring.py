"""Approximate delay quantiles stay within the allowed rank error of the exact ones."""

from __future__ import annotations

import math
from collections import defaultdict

from compare import duck_connection

from panewise.plans import ingest_jobs, reference_sql


def test_delay_quantiles_are_real_delays_near_the_exact_rank(spark, tables_dirs):
    for tables_dir in tables_dirs:
        sql = f"""
        WITH {reference_sql.FEED}
        SELECT epoch_us(publish_time) AS p, event_us // 3600000000 AS hour,
               ((epoch_us(received_at) - event_us) - (((epoch_us(received_at) - event_us) % 1000) + 1000) % 1000) // 1000
                 AS delay_ms
        FROM classified WHERE reason IS NULL
        """
        delays = defaultdict(list)
        for _, hour_no, delay in duck_connection(tables_dir).sql(sql).fetchall():
            delays[hour_no].append(delay)
        got = ingest_jobs.arrival_delay_quantiles(spark, tables_dir).collect()
        assert len(got) == len(delays)
        for row in got:
            hour_no = int(row.hour_start.timestamp()) // 3600
            values = sorted(delays[hour_no])
            assert row.records == len(values)
            for q, value in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
                exact_rank = math.ceil(q * len(values))
                ranks = [i + 1 for i, v in enumerate(values) if v == value]
                assert ranks, (q, value)
                slack = 0.01 * len(values)
                assert min(abs(r - exact_rank) for r in ranks) <= max(slack, 1), (q, value)
