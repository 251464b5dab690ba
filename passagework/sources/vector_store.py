"""The vector store: a vector table, its quarantined rows and its embedding model metadata."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from passagework.models.embedders import Embedder, create_embedder
from passagework.schemas import STORE_INSERT_SCHEMA, STORE_ROW_SCHEMA, STRING, struct
from passagework.sources.key_summary import KeySummary
from passagework.sources.tables import CatalogTable, FolderTable, Table


class ModelMismatchError(ValueError):
    """Raised when embeddings from different models would be mixed or compared."""


def model_properties(embedder: Embedder) -> dict:
    """Return the table properties that identify the embedding model."""
    return {"model": embedder.name, "width": embedder.width}


def resolve_embedder(properties: dict, embedder: Embedder | None) -> Embedder:
    """Validate ``embedder`` against ``properties``, or create the recorded model if it is None."""
    if "model" not in properties:
        if embedder is None:
            raise ModelMismatchError(
                "no model is recorded with these vectors; name one"
            )
        return embedder
    stored_model = properties["model"], properties["width"]
    if embedder is None:
        return create_embedder(*stored_model)
    if (embedder.name, embedder.width) != stored_model:
        raise ModelMismatchError(
            f"the vectors come from {stored_model}, not {(embedder.name, embedder.width)}"
        )
    return embedder


@dataclass(frozen=True)
class VectorStore:
    """Searchable rows in ``table``, and quarantined rows with a ``reason`` in ``set_aside``.

    Once ``key_summary`` has been refreshed, appends use it and keep it up to date.
    """

    folder: str
    table: Table
    set_aside: FolderTable
    key_summary: KeySummary

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, table_name: str | None = None
    ) -> "VectorStore":
        """Open the store in ``folder``, creating it if missing. Existing rows are preserved.

        If ``table_name`` (``namespace.table``) is given, register the table in the session catalog.
        """
        table_path = f"{folder}/rows"
        table = (
            CatalogTable(spark, table_name, table_path, STORE_ROW_SCHEMA)
            if table_name
            else FolderTable(spark, table_path, STORE_ROW_SCHEMA)
        )
        quarantine_table = FolderTable(
            spark, f"{folder}/set_aside", struct(STORE_INSERT_SCHEMA, reason=STRING)
        )
        return cls(
            folder, table, quarantine_table, KeySummary(spark, f"{folder}/keys", table)
        )

    def read(self) -> DataFrame:
        """Return all rows, projected to the ``STORE_ROW_SCHEMA`` columns."""
        return self.table.read().select(STORE_ROW_SCHEMA.names)

    def read_for(self, embedder: Embedder) -> DataFrame:
        """Return the rows to search. Raise unless the store is built and matches ``embedder``."""
        properties = self.table.properties()
        resolve_embedder(properties, embedder)
        if properties.get("under_construction"):
            raise RuntimeError(
                "this store is still being filled; search the one it replaces"
            )
        return self.read()

    def embedder(self, embedder: Embedder | None = None) -> Embedder:
        """Return the embedder for questions. Raise if ``embedder`` is not the store's model."""
        return resolve_embedder(self.table.properties(), embedder)

    def bind(self, embedder: Embedder) -> None:
        """Record ``embedder`` as the store's model. Raise if a different one is already set."""
        properties = self.table.properties()
        resolve_embedder(properties, embedder)
        if "model" not in properties:
            self.table.set_properties(**model_properties(embedder))
