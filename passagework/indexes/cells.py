"""An inverted-file (IVF) index, partitioned by nearest centroid so searches scan few cells."""

import math
from collections.abc import Callable
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from passagework import linalg
from passagework.frames import measure, write_and_count
from passagework.functions.vectors import is_valid_vector
from passagework.joins import KeyedBatch
from passagework.operators.blocks import DEFAULT_LIMITS, JoinLimits
from passagework.operators.centres import Centres, collect_slices
from passagework.operators.clustering import SAMPLE_PER_CLUSTER, Clusters, fit_clusters
from passagework.operators.encodings import PackedVectors, Vectors
from passagework.operators.search import nearest
from passagework.operators.seeding import sample_directions
from passagework.schemas import (
    CHUNK_KEY,
    DOUBLE,
    INT,
    LONG,
    STORE_EMBEDDING_DIM,
    VECTOR,
    struct,
)
from passagework.session import (
    limit_batch_bytes,
    limit_listing_parallelism,
    ship_package,
)
from passagework.sources.filesystem import escape_glob
from passagework.sources.tables import FolderTable, parquet_writer
from passagework.sources.versions import Version, VersionedFolder

_CELL_SCHEMA = struct(cell=INT, centre=VECTOR, members=LONG, mean_cosine=DOUBLE)
_PROBES_SCHEMA = struct(cell=ArrayType(INT), cosine=VECTOR)

# By default, a search probes cells with a cosine similarity of at least _CLOSENESS times the best,
# up to _EFFORT * sqrt(cell count) cells, but scans at least _ROWS_PER_HIT rows per requested hit.
_CLOSENESS = 0.5
_EFFORT = 3
_ROWS_PER_HIT = 30


class CellIndex:
    """A persisted IVF index with one partition per cell. Later inserts go into new segments."""

    is_restricted = False

    def __init__(
        self, spark: SparkSession, folder: str, version: Version | None = None
    ):
        self._spark, self.folder = spark, folder
        self._versions = VersionedFolder(spark, folder)
        self._version = version or self._versions.committed()
        self.width = self._version.properties["width"]
        self._encoding = PackedVectors(self.width)
        self._schema = StructType.fromJson(self._version.properties["schema"])
        self._listed: dict[str, DataFrame] = {}
        limit_batch_bytes(spark)
        limit_listing_parallelism(spark)
        ship_package(spark)

    @classmethod
    def build(
        cls,
        store: DataFrame,
        folder: str,
        width: int = STORE_EMBEDDING_DIM,
        cells: int | None = None,
    ) -> "CellIndex":
        """Index the valid rows of ``store`` with all their columns, replacing any existing index.

        ``cells`` caps the number of cells and defaults to the square root of the row count.
        Centroids are fitted on a sample and refined on all rows. ``store`` is scanned about five
        times rather than materialized, so persist it first if it is expensive to compute.
        """
        spark = store.sparkSession
        packed = PackedVectors(width).pack(store)
        if store.count() <= (2 * SAMPLE_PER_CLUSTER) ** 2:
            # A small input is used whole as the sample, so materialize it for the repeated scans.
            materialized = measure(packed)
            rows = materialized.rows
            row_count = materialized.count
            input_encoding = None
        else:
            # Packing the vectors before each pass would need a second Python worker per core.
            rows, input_encoding = store, Vectors(width)
            row_count = store.filter(is_valid_vector("embedding", width)).count()
        cells = cells or math.ceil(math.sqrt(row_count))
        clusters = fit_clusters(rows, row_count, cells, width, given=input_encoding)
        schema = packed.schema.jsonValue()
        properties = {
            "width": width,
            "cells": clusters.directions.count,
            "schema": schema,
        }
        with VersionedFolder(spark, folder).replacing(**properties) as segment:
            write_cells(spark, clusters, segment)
            write_by_cell(clusters.label(rows, input_encoding), f"{segment}/rows")
        return cls(spark, folder)

    @property
    def cell_count(self) -> int:
        return self._version.properties["cells"]

    def cells(self) -> DataFrame:
        """Return each cell's unit centroid, with its row count and mean cosine at build time."""
        return self._read(self._version.paths[0], "cells", _CELL_SCHEMA)

    def rows(self) -> DataFrame:
        """Return the packed rows with their ``cell``. ``added`` flags inserts after the build."""
        segment_rows = (
            self._rows_in(segment, struct(self._schema, cell=INT)).select(
                *self._schema.names, F.lit(segment_index > 0).alias("added"), "cell"
            )
            for segment_index, segment in enumerate(self._version.paths)
        )
        return reduce(DataFrame.union, segment_rows)

    def add(self, rows: DataFrame) -> int:
        """Append only the valid rows with new keys and return the number inserted."""
        packed = self._encoding.pack(rows.select(self._schema.names))
        new_rows = KeyedBatch.of(packed, CHUNK_KEY).new_to(CellIndex.rows(self))
        segment = self._versions.new_segment()
        row_count = write_by_cell(self._centres.assign(new_rows), f"{segment}/rows")
        if row_count:
            self._versions.commit(self._version, [*self._version.paths, segment], {})
            self._version = self._versions.committed()
        return row_count

    def probe(
        self, questions: DataFrame, n_probe: int | None, min_rows: int = 0
    ) -> DataFrame:
        """Add a ``cell`` array of each valid query's ``n_probe`` nearest cells, nearest first.

        Without ``n_probe``, cells are selected by similarity, so a specific query probes fewer than
        an ambiguous one. More cells are added as needed to cover ``min_rows`` rows.
        """
        if n_probe is not None and n_probe < 1:
            raise ValueError(f"n_probe must be at least 1, not {n_probe}")
        questions = questions.filter(is_valid_vector("embedding", self.width))
        centroids, sizes, cell_ids = self._open_cells
        if not centroids.count:
            return questions.withColumn("cell", F.array(F.lit(0)))
        probe_limit = n_probe or math.ceil(_EFFORT * math.sqrt(centroids.count))
        max_candidates = max(
            probe_limit, np.searchsorted(np.sort(sizes).cumsum(), min_rows) + 1
        )

        def probe_slice(rows: DataFrame, broadcast_tree: Broadcast) -> DataFrame:
            def merge_nearest_cells(
                vectors: pa.Array, previous_probes: pa.Array
            ) -> pa.Array:
                tree = broadcast_tree.value
                unit_vectors = linalg.unit_rows(
                    linalg.to_matrix(vectors, tree.vectors.shape[1])
                )
                previous = (
                    np.asarray(field.flatten()) for field in previous_probes.flatten()
                )
                cells, cosines = (
                    np.hstack([old.reshape(len(unit_vectors), -1), new])
                    for old, new in zip(
                        previous, tree.nearest(unit_vectors, max_candidates)
                    )
                )
                order = np.argsort(-cosines, axis=1, kind="stable")[:, :max_candidates]
                cells, cosines = (
                    np.take_along_axis(x, order, 1) for x in (cells, cosines)
                )
                mask = np.ones(cells.shape, bool)
                if tree.first + len(tree.vectors) == len(sizes):
                    mask[:, probe_limit:] = False
                    if n_probe is None:
                        mask[:, 1:] &= cosines[:, 1:] >= _CLOSENESS * cosines[:, :1]
                    mask |= sizes[cells].cumsum(axis=1) - sizes[cells] < min_rows
                    cells = cell_ids[cells]
                offsets = pa.array(np.append(0, mask.sum(axis=1).cumsum()), pa.int32())
                columns = [
                    pa.ListArray.from_arrays(offsets, x[mask]) for x in (cells, cosines)
                ]
                return pa.StructArray.from_arrays(columns, _PROBES_SCHEMA.names)

            probes = F.arrow_udf(merge_nearest_cells, _PROBES_SCHEMA)(
                "embedding", "cell"
            )
            return rows.withColumn("cell", probes)

        unprobed = questions.withColumn(
            "cell", F.struct(F.array(), F.array()).cast(_PROBES_SCHEMA)
        )
        return centroids.fold(unprobed, probe_slice).withColumn(
            "cell", F.col("cell.cell")
        )

    def probe_for_hits(
        self, questions: DataFrame, k: int, n_probe: int | None = None
    ) -> DataFrame:
        """Run ``probe`` for a top-k search, defaulting to the ``n_probe`` saved for ``k``."""
        if n_probe is None and not self.is_restricted:
            n_probe = self._efforts.current().properties.get(str(k))
        return self.probe(
            questions, n_probe, min_rows=k if n_probe else _ROWS_PER_HIT * k
        )

    def save_effort(self, k: int, n_probe: int) -> None:
        """Save ``n_probe`` as the default for searches of this build with the given ``k``."""
        self._efforts.commit(self._efforts.current(), [], {str(k): n_probe})

    def search(
        self,
        questions: DataFrame,
        k: int,
        n_probe: int | None = None,
        limits: JoinLimits = DEFAULT_LIMITS,
    ) -> DataFrame:
        """Return each query's top ``k`` rows from its probed cells, in the format of ``nearest``.

        Scores are always exact. The results are also exact when ``n_probe`` covers all cells.
        """
        probed = self.probe_for_hits(questions, k, n_probe)
        return nearest(
            probed, self.rows(), k, self._encoding, within="cell", limits=limits
        )

    def assignment_work(self) -> DataFrame:
        """Return one row with the cell count, row count and mean dot products per assignment."""
        assigned = self._centres.assign_counting(self.rows().select("embedding"))
        cells = F.lit(self._centres.count).alias("cells")
        return assigned.agg(
            cells, F.count("*").alias("rows"), F.avg("products").alias("products")
        )

    def recall_curve(
        self, questions: DataFrame, k: int, n_probes: list[int]
    ) -> DataFrame:
        """Compute recall and the mean fraction of rows scanned for each value in ``n_probes``.

        A row that scores within 1e-6 of the exact k-th score counts as a true hit.
        """
        rows = self.rows().select("cell", "embedding")
        questions = questions.select("query_id", "embedding")
        trials = measure(
            self.probe(questions, max(n_probes))
            .withColumn("n_probe", F.explode(F.lit(n_probes)))
            .withColumn("cell", F.slice("cell", 1, F.col("n_probe")))
        ).rows
        sizes = measure(rows.groupBy("cell").count(), rows_in_all=F.sum("count"))
        scan_counts = (
            trials.select("query_id", "n_probe", F.explode("cell").alias("cell"))
            .join(sizes.for_join(), "cell")
            .groupBy("query_id", "n_probe")
            .agg(F.sum("count").alias("scanned"))
        )
        ground_truth = (
            nearest(questions, rows, k, self._encoding)
            .groupBy("query_id")
            .agg(F.min("score").alias("kth_score"), F.count("*").alias("true_hits"))
        )
        is_true_hit = F.col("score") >= F.col("kth_score") - 1e-6
        return (
            nearest(trials, rows, k, self._encoding, within="cell")
            .join(ground_truth, "query_id")
            .groupBy("query_id", "n_probe")
            .agg(
                F.count_if(is_true_hit).alias("found"),
                F.max("true_hits").alias("true_hits"),
            )
            .join(scan_counts, ["query_id", "n_probe"])
            .groupBy("n_probe")
            .agg(
                F.count("*").alias("question_count"),
                (F.avg("scanned") / F.lit(sizes.facts["rows_in_all"])).alias(
                    "scanned_share"
                ),
                (F.sum("found") / F.sum("true_hits")).alias("recall"),
            )
        )

    def _learned(self, name: str, fit: Callable[[], np.ndarray]) -> np.ndarray:
        """Load a small matrix stored with this build, fitting and saving it on first use."""
        table = FolderTable(self._spark, f"{self._version.paths[0]}/{name}")
        if not table.properties():
            matrix = fit()
            rows = pa.table(
                {"line": range(len(matrix)), "values": linalg.to_lists(matrix)}
            )
            table.overwrite(
                self._spark.createDataFrame(rows).coalesce(1), width=matrix.shape[1]
            )
        rows = table.read().toArrow().sort_by("line")
        return linalg.to_matrix(rows["values"], table.properties()["width"])

    def _sample(self, size: int) -> DataFrame:
        """Sample about ``size`` embeddings with distinct directions."""
        rows = self._unrestricted_rows().select("embedding")
        return sample_directions(rows, rows.count(), size, self.width).rows.select(
            "embedding"
        )

    def _unrestricted_rows(self) -> DataFrame:
        return self.rows()

    @cached_property
    def _efforts(self) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{self._version.paths[0]}/efforts")

    @property
    def _built_rows(self) -> int:
        return int(self._centres_and_sizes[1].sum())

    @property
    def _centres(self) -> Centres:
        return self._centres_and_sizes[0]

    @cached_property
    def _centres_and_sizes(self) -> tuple[Centres, np.ndarray]:
        return self._collected(self.cells())[:2]

    @cached_property
    def _open_cells(self) -> tuple[Centres, np.ndarray, np.ndarray]:
        """The centroids, sizes and IDs of the cells eligible for probing."""
        return *self._centres_and_sizes, np.arange(self.cell_count, dtype=np.int32)

    def _collected(self, cells: DataFrame) -> tuple[Centres, np.ndarray, np.ndarray]:
        """Collect the centroids, sizes and IDs of ``cells``, which must all be non-empty."""
        centroids = Centres(self.width)
        sizes = np.zeros(self.cell_count, np.int64)
        for batch in collect_slices(cells, "cell", self.cell_count, self.width):
            centroids = centroids.extended(
                self._spark, linalg.to_matrix(batch["centre"], self.width)
            )
            sizes[np.asarray(batch["cell"])] = batch["members"]
        return centroids, sizes[sizes > 0], np.flatnonzero(sizes).astype(np.int32)

    def _rows_in(self, segment: str, schema: StructType) -> DataFrame:
        """Read a segment's rows. Segments are immutable, so partitions are listed only once."""
        if segment not in self._listed:
            self._listed[segment] = self._read(segment, "rows", schema)
        return self._listed[segment]

    def _read(self, segment: str, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(escape_glob(f"{segment}/{name}"))


def write_cells(spark: SparkSession, clusters: Clusters, segment: str) -> None:
    """Write each cell's centroid, row count and mean cosine similarity."""
    clusters.describe(spark).toDF(*_CELL_SCHEMA.names).write.parquet(f"{segment}/cells")


def write_by_cell(assigned: DataFrame, path: str) -> int:
    """Write rows partitioned by their ``cluster``, splitting large cells across several files."""
    return write_and_count(
        assigned.withColumnRenamed("cluster", "cell")
        .drop("similarity")
        .hint("rebalance", "cell"),
        lambda df: parquet_writer(df).partitionBy("cell").save(path),
    )
