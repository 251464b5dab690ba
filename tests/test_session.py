import sys
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import passagework
from passagework.frames import is_one_of, materialize, measure, with_salt
from passagework.joins import KeyedBatch
from passagework.session import (
    rebind_to_session,
    create_temp_folder,
    clone_session_with_conf,
    get_shared_folder,
    ship_package,
)
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temp_folders_are_unique_and_under_shared_folder(spark):
    first = create_temp_folder(spark, "a")
    second = create_temp_folder(spark, "a")
    assert first != second and get_shared_folder(spark) in second


def test_ships_all_modules_to_workers_once(spark):
    def list_shipped_modules(_):
        archives = {path for path in sys.path if Path(path).match("passagework-*.zip")}
        return [name for path in archives for name in zipfile.ZipFile(path).namelist()]

    ship_package(spark)
    ship_package(spark)
    root = Path(passagework.__file__).parent
    modules = sorted(
        path.relative_to(root.parent).as_posix() for path in root.rglob("*.py")
    )
    assert (
        sorted(spark.sparkContext.range(1).flatMap(list_shipped_modules).collect())
        == modules
    )


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    measured = measure(spark.range(10).withColumn("text", F.lit("é" * 500)))
    assert measured.count == 10 and 10_000 < measured.bytes < 11_000
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(5).join(measured.for_join(11_000), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(5).join(measured.for_join(10_000), "id")
    )


def test_salts_differ_for_duplicates_and_are_independent_of_row_order(spark):
    values = [("a",), ("b",), ("a",), (None,), ("c",)]
    input_dfs = [make_df(spark, rows, "x string", 1) for rows in (values, values[::-1])]
    salted = [collect_sorted_tuples(with_salt(df, "salt")) for df in input_dfs]
    assert salted[0] == salted[1] and len({salt for _, salt in salted[0]}) == len(
        values
    )


def test_key_range_filter_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "ids"))
    keys = KeyedBatch.of(
        make_df(spark, [(9,), (40,), (40,), (None,)], "id long"), ["id"]
    )
    matched_df = keys.select_from(spark.read.parquet(str(tmp_path / "ids")))
    assert "GreaterThanOrEqual(id,9), LessThanOrEqual(id,40)" in get_physical_plan(
        matched_df
    )
    assert collect_sorted_tuples(matched_df) == [(9,), (40,)]


def test_is_one_of_handles_arbitrary_strings(spark):
    values = ["", "it's", "\\", "${x}", "😀"]
    df = make_df(spark, zip([*values, "other", None]), "x string")
    assert collect_sorted_tuples(df.filter(is_one_of("x", values))) == sorted(
        zip(values)
    )
    assert df.filter(is_one_of("x", [])).isEmpty()


def test_plan_runs_with_conf_override_without_modifying_original_session(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": 3})
    no_aqe_session = clone_session_with_conf(
        spark, "spark.sql.adaptive.enabled", "false"
    )
    materialized_df = materialize(
        rebind_to_session(no_aqe_session, spark.range(9)).repartition("id")
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    counts_df = rebind_to_session(spark, materialized_df).groupBy("id").count()
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and counts_df.rdd.getNumPartitions() == 3
    )
