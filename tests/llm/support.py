"""Synthetic texts and DataFrame helpers for the tests in this package."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "\0 \0\0 nul\0",
    "no break em\x1cseparator\u0085next",
    "ÉCOLE école école 😀😀 日本語のテキスト",
    "x" * 3000,
    "\n\nleading and trailing \r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc key _key _facts _fields row salt _salt _part _parts _hash facts bounds words block _ids"
    " _kept _boilerplate _limits _root _row _template site host signal value count a.b"
).split()


def table(
    spark: SparkSession, rows, schema: str = DOCS_SCHEMA, partitions: int = 3
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
    return df.coalesce(partitions)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a map column, plus columns named after internal columns and ``output_columns``."""
    extra_columns = [
        F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("extra")
    )


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect ``df`` and assert that the ``with_conflicting_columns`` columns are preserved."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert all(row.extra == {"k": 1} for row in rows)
    return rows


def make_random_text(seed, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def make_overlapping_texts(seed, n_texts: int) -> list[str]:
    """Generate texts that share passages, with varying lengths, offsets and whitespace."""
    rng = random.Random(seed)
    sources = [make_random_text((seed, i).__repr__(), 120).split() for i in range(4)]
    sources += [["la"] * 120, ["tick", "tock", "é"] * 40]

    def make_passage() -> str:
        if rng.random() < 0.3:
            return make_random_text(rng.random(), rng.randrange(30))
        start = rng.randrange(100)
        return " ".join(rng.choice(sources)[start : start + rng.randrange(10, 60)])

    return [
        "".join(make_passage() + rng.choice([" ", "\n", " \t "]) for _ in range(4))
        for _ in range(n_texts)
    ]
