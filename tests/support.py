"""Shared test helpers and data builders."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def repeat_word(count: int, word: str = "word") -> str:
    return " ".join([word] * count)


def make_df(spark: SparkSession, rows, schema, partitions: int = 2) -> DataFrame:
    """Create a DataFrame with the given partition count, cached so reuse starts no Python worker."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), partitions), schema
    )
    return df.cache()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def write_files(folder: str, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return folder


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split("== Initial Plan ==", plan)[0]


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def with_unit_vectors(
    rows: list[dict], width: int = 768
) -> tuple[list[dict], np.ndarray]:
    """Return the rows with a valid embedding and a matrix of their L2-normalized embeddings."""

    def is_valid_vector(vector) -> bool:
        values = np.array(vector or [], float)
        return len(values) == width and np.isfinite(values).all() and values.any()

    valid_rows = [row for row in rows if is_valid_vector(row["embedding"])]
    matrix = np.array([row["embedding"] for row in valid_rows])
    return valid_rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_clustered_vectors(
    count: int, n_clusters: int, noise: float, width: int = 32
) -> np.ndarray:
    """Generate unit vectors clustered around random centres."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(n_clusters, width))[rng.integers(n_clusters, size=count)]
    vectors = centres + rng.normal(0, noise, centres.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_df(
    spark: SparkSession, id_column: str, vectors: np.ndarray
) -> DataFrame:
    """Create a DataFrame with the vectors in ``embedding`` and sequential IDs in ``id_column``."""
    arrow_table = pa.table({id_column: range(len(vectors)), "embedding": list(vectors)})
    return spark.createDataFrame(arrow_table).coalesce(3)


def measure_max_batch_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest Arrow batch that Spark passes to Python."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return max(
        size for (size,) in df.mapInArrow(get_batch_sizes, "size long").collect()
    )
