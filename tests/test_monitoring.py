"""Compare approximate reports with exact results. Other reports are compared with SQL elsewhere."""

import bisect
import math
import re
from collections import defaultdict
from datetime import date, datetime

import pytest

from passagework.operators import monitoring
from passagework.queries import monitoring as queries
from passagework.schemas import LOG_RECORD_SCHEMA
from tests.support import (
    make_df,
    get_physical_plan,
    read_sample_rows,
    collect_sorted_tuples,
)


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for record in read_sample_rows(data_dir, "query_log"):
        for rank, hit in enumerate(record["retrieved_chunks"] or [], 1):
            if hit and hit["score"] is not None and math.isfinite(hit["score"]):
                bisect.insort(groups[record["logged_at"].date(), rank], hit["score"])

    rows = queries.approx_score_quantiles(spark, data_dir).collect()
    assert {(r.day, r.rank): r.hit_count for r in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        scores = groups[row.day, row.rank]
        for quantile, estimate in (0.05, row.p05), (0.5, row.p50), (0.95, row.p95):
            positions = [
                position
                for position, score in enumerate(scores, 1)
                if score == estimate
            ]
            rank_error = min(
                abs(position - quantile * len(scores)) for position in positions
            )
            assert rank_error <= len(scores) / 100 + 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    records = read_sample_rows(data_dir, "query_log")

    def count_distinct(day: date, window_days: int) -> list[int]:
        window_records = [
            r for r in records if 0 <= (day - r["logged_at"].date()).days < window_days
        ]
        hits = [
            hit
            for record in window_records
            for hit in record["retrieved_chunks"] or []
            if hit
        ]
        keys = {(hit["source"], hit["chunk_index"]) for hit in hits}
        return [
            len({r["question"] for r in window_records} - {None}),
            sum(None not in key for key in keys),
        ]

    rows = queries.approx_distinct_usage(spark, data_dir).collect()
    assert sum(row.queries for row in rows) == len(records)
    for day, _, *estimates in rows:
        assert estimates == pytest.approx(
            count_distinct(day, 1) + count_distinct(day, 7), rel=0.05
        )


def test_baseline_uses_calendar_days_and_drop_at_threshold_does_not_alert(spark):
    scores = [(1, 0.9), (2, 0.6), (2, 0.6), (9, 0.55), (10, math.nan), (17, 0.1)]
    records = [
        (i, datetime(2025, 3, day), None, None, None, [(1, "r", 0, score, "")], None)
        for i, (day, score) in enumerate(scores)
    ]
    alerts_df = monitoring.detect_score_drops(
        make_df(spark, records, LOG_RECORD_SCHEMA)
    )
    rows = collect_sorted_tuples(alerts_df, "day", "baseline_queries", "alert")
    assert [(day.day, *rest) for day, *rest in rows] == [
        (1, 0, False),
        (2, 1, True),
        (9, 2, False),
        (17, 0, False),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.retrieval_quality,
        queries.quality_drop_alerts,
        queries.grounding_by_day,
        queries.citation_rank_usage,
        queries.unanswered_questions,
        queries.source_usage,
        queries.most_retrieved_chunks,
        queries.approx_score_quantiles,
        queries.approx_distinct_usage,
    ],
)
def test_reports_scan_log_once_and_prune_chunk_previews(
    spark, awkward_dir, settings, query
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    (read_schema,) = re.findall(
        "ReadSchema: .*retrieved_chunks.*", get_physical_plan(query(spark, awkward_dir))
    )
    assert "chunk:string" not in read_schema
