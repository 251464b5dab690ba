from collections import Counter

import pytest
from pyspark.sql import functions as F

from passagework import joins
from passagework.joins import Lookup
from passagework.operators.numbering import number_rows
from passagework.queries import embedding, log, store
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    """Disable broadcasts and lower the skew threshold so tiny tables use the large-table join path."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 3)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="module")
def table(spark):
    rows = [(0, "hot")] * 600 + [(0, None)] * 600 + [(n, f"k{n}") for n in range(600)]
    return make_df(spark, rows, "n int, key string", 4)


@pytest.fixture(scope="module")
def facts(spark):
    return make_df(
        spark, [("hot", 1), ("k5", 2), ("unused", 3), (None, 4)], "key string, fact int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(table, facts, nothing_is_small, how):
    joined_df = Lookup.of(facts, ["key"]).join(table, how)
    assert joined_df.columns[:2] == table.columns
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        table.join(facts, "key", how), *joined_df.columns
    )


def test_duplicate_rows_and_null_keys_are_balanced_across_partitions(
    table, facts, nothing_is_small, settings
):
    settings({"spark.sql.adaptive.enabled": False})
    joined_df = Lookup.of(facts, ["key"]).join(table, "left")
    assert "Sort [xxhash64(" in get_physical_plan(joined_df)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1.4 * 1800 / 8


@pytest.mark.parametrize("within", [[], ["group"]])
@pytest.mark.parametrize("heavy_from", [100, 1000])
def test_row_numbers_are_consecutive_when_duplicates_span_range_partitions(
    spark, settings, monkeypatch, within, heavy_from
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", heavy_from)
    groups = ("a", "hot", "z")
    distinct_rows = [(group, n, "") for group in groups for n in range(60)]
    rows = sorted(
        [("hot", 5, tiebreaker) for tiebreaker in "xyyyz" * 80] + distinct_rows
    )
    unordered_df = make_df(spark, rows[::-1], "group string, n int, tie string", 5)
    numbered_df = number_rows(unordered_df, ["group", "n"], ["tie"], within)

    group_offsets = {
        group: rows.index((group, 0, "")) if within else 0 for group in groups
    }
    assert collect_sorted_tuples(numbered_df) == [
        (*row, i - group_offsets[row[0]]) for i, row in enumerate(rows)
    ]
    max_partition_size = max(
        Counter(numbered_df.select(F.spark_partition_id()).collect()).values()
    )
    assert max_partition_size < 1.5 * heavy_from
