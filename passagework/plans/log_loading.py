"""Load query log files into a queryable table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from passagework.functions.vectors import is_finite
from passagework.plans.counts import Counts, report
from passagework.sources.json_lines import read_lines
from passagework.sources.log_files import flatten_hits, validate_log
from passagework.sources.tables import FolderTable, get_quarantine_table


def load_log_files(spark: SparkSession, log_folder: str, table_folder: str) -> Counts:
    """Write a table with one row per logged hit, and quarantine malformed lines."""
    lines = validate_log(read_lines(spark, log_folder))
    score = F.col("score")
    hits = flatten_hits(lines.good).withColumn("score", F.when(is_finite(score), score))
    return report(
        "load log",
        bad_lines=get_quarantine_table(spark, table_folder).overwrite(lines.bad),
        rows=FolderTable(spark, table_folder).overwrite(hits),
    )
