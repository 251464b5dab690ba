import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from passagework.llm import sketches
from passagework.llm.quality_rules import SIGNALS, QualityRules
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_overlapping_texts,
    make_random_text,
    table,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, lang string, source string, text string"


def test_counts_match_brute_force(spark):
    half_repeated = (
        f"{make_random_text(1, 13)} {make_random_text(2, 26)} {make_random_text(1, 13)}"
    )
    texts = [*make_overlapping_texts(3, 30), *EDGE_CASE_TEXTS, "a a a", "a a a a"]
    texts += ["a\n a\na\n\n\n \n \na\r\n#*$%&|<>!"]
    texts += [
        make_random_text(0, 60_000, 40),
        make_random_text(0, 49),
        make_random_text(0, 50),
        half_repeated,
        f"{half_repeated} {make_random_text(1, 3)}",
    ]
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = sorted(QualityRules().count(table(spark, enumerate(texts))).collect())
    for row in actual:
        assert tuple(row[name] for name in count_columns) == brute_force.quality_counts(
            row.text
        )
    assert [row.base_failed for row in actual[-4:]] == [True, False, False, True]


def test_merged_sketches_estimate_overall_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 900), np.zeros(100))
    rows = [(n % 7, "all", value) for n, value in enumerate([*values.tolist(), None])]
    rows = table(spark, rows, "part long, name string, x double")
    merged = sketches.merge(
        sketches.sketch(rows, ["name", "part"], F.col("x")), ["name"]
    )
    assert sorted(merged.collect()) == sorted(
        sketches.sketch(rows, ["name"], F.col("x")).collect()
    )
    _, count, *actual = sketches.estimate_quantiles(
        merged, ["name"], low=0.05, mid=0.5, top=1.0
    ).first()
    expected = np.quantile(values, [0.05, 0.5, 1], method="inverted_cdf")
    assert count == 1000 and actual == pytest.approx(
        expected, rel=sketches.RELATIVE_ERROR
    )


def test_thresholds_are_per_group_and_small_groups_use_parent_prior(spark, any_limits):
    def make_code_text(seed) -> str:
        return make_random_text(seed, 80).replace("w", "$")

    def make_long_word_text(seed) -> str:
        return make_random_text(seed, 80).replace("w", "wortwortwort")

    valid_rows = [(n, "en", "news", make_random_text(n, 80)) for n in range(140)]
    valid_rows += [(200 + n, "en", "code", make_code_text(n)) for n in range(30)]
    valid_rows += [(300 + n, None, None, make_long_word_text(n)) for n in range(30)]
    valid_rows += [
        (None, None, "tiny", make_long_word_text(-1)),
        valid_rows[0],
        (400, "xx", "tiny", make_random_text(-1, 80)),
    ]
    rejected = {
        (500, "en", "news", make_code_text(-1)): ["symbols_per_word"],
        (501, "en", "tiny", make_long_word_text(-1)): ["word_length"],
        (502, None, None, make_random_text(-1, 80)): ["word_length"],
        (503, "xx", "tiny", make_random_text(-1, 80).upper()): ["capitals"],
        (504, "en", "news", None): [],
    }
    docs = with_conflicting_columns(
        table(spark, [*valid_rows, *rejected], DOCS_SCHEMA), "kept", "n_words"
    )
    actual = collect_and_check_passthrough(QualityRules().verdicts(docs))
    assert len(actual) == len(valid_rows) + len(rejected)
    assert {row.doc_id: row.failed_signals for row in actual if not row.kept} == {
        row[0]: reasons for row, reasons in rejected.items()
    }
    filtered_rows = collect_and_check_passthrough(QualityRules().filter(docs))
    assert sorted((row[:4] for row in filtered_rows), key=repr) == sorted(
        valid_rows, key=repr
    )


def compute_symbol_thresholds(spark, counts: dict[str, list[int]]) -> dict[str, float]:
    """Return each source's upper symbols-per-word threshold, given symbol counts of 400-word texts."""
    rows = [
        ("en", source, 400, count, False)
        for source in counts
        for count in counts[source]
    ]
    schema = (
        "lang string, source string, n_words long, n_symbols long, base_failed boolean"
    )
    rules = QualityRules(signals=SIGNALS[1:2])
    thresholds = rules.limits(rules.sketch(table(spark, rows, schema))).collect()
    return {json.loads(row.scope)[-1]: row.high for row in thresholds}


def test_thresholds_match_exact_quantile_reference_across_group_sizes(spark):
    def with_prior(
        group_values: list[float], parent_values: list[float]
    ) -> list[float]:
        return [
            *group_values,
            *np.quantile(
                parent_values, (np.arange(20) + 0.5) / 20, method="inverted_cdf"
            ),
        ]

    rng = np.random.default_rng(0)
    counts = {
        f"n{size}": rng.poisson(size, size).tolist() for size in (1, 9, 29, 31, 401)
    }
    all_counts = sum(counts.values(), [])
    actual = compute_symbol_thresholds(spark, counts)
    for source, source_counts in counts.items():
        smoothed_counts = with_prior(source_counts, with_prior(all_counts, all_counts))
        quartiles = (
            np.quantile(smoothed_counts, [0.25, 0.75], method="inverted_cdf") / 400
        )
        q1, q3 = quartiles * [0.99, 1.01]
        assert actual[source] == pytest.approx(q3 + 3 * (q3 - q1 + 0.025), rel=0.05)


def test_threshold_is_stable_when_one_document_is_added(spark):
    counts = {str(size): [60] * size for size in range(26, 34)} | {"usual": [0] * 900}
    thresholds = compute_symbol_thresholds(spark, counts)
    assert len({thresholds[str(size)] for size in range(26, 34)}) == 1


def test_empty_input_returns_no_rows(spark):
    assert QualityRules().verdicts(table(spark, [], DOCS_SCHEMA)).collect() == []
