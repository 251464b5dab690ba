import pytest

from passagework import joins
from passagework.llm import (
    corpus,
    decontamination,
    html_extraction,
    jaccard_join,
    phrase_streams,
    quality_classifier,
    spelling_variants,
    suffix_dedup,
)


@pytest.fixture
def cramped(monkeypatch, settings):
    """Disable broadcasts and lower split thresholds so small inputs hit large-corpus code paths."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 10)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1500)
    monkeypatch.setattr(jaccard_join, "REGION_LOAD", 5000)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 600)
    monkeypatch.setattr(html_extraction, "COHORT_BYTES", 3000)
    monkeypatch.setattr(html_extraction, "MIN_COHORT_PAGES", 1)
    monkeypatch.setattr(quality_classifier, "SHARD_BYTES", 200_000)
    monkeypatch.setattr(spelling_variants, "SHARD_LETTERS", 800)
    monkeypatch.setattr(phrase_streams, "RUN_BYTES", 500)
    monkeypatch.setattr(phrase_streams, "BLOCK_PHRASES", 11)


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request):
    if request.param == "cramped":
        request.getfixturevalue("cramped")
