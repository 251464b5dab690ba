"""Text extractors that convert file bytes to per-page text."""

import io
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from passagework.models import simple_pdf
from passagework.models.optional import import_optional_dependency

_EXTRACTION_RESULT_TYPE = pa.struct(
    {
        "page_texts": pa.list_(pa.string()),
        "detail": pa.string(),
        "is_unsupported": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Extractor:
    """Text extractor for files whose names end in ``suffix``.

    ``read`` maps a binary column to a struct of ``page_texts``, ``detail`` and ``is_unsupported``.
    If extraction fails, ``page_texts`` is null, ``detail`` holds the reason, and
    ``is_unsupported`` distinguishes unsupported files from corrupt ones.
    """

    suffix: str
    read: Callable[[Column], Column]


def make_python_extractor(
    suffix: str, read_pages: Callable[[bytes], list[str | None]]
) -> Extractor:
    """Wrap a Python function as an extractor that captures parsing errors per file.

    ``NotImplementedError`` marks the file as unsupported. ``ImportError`` and ``MemoryError``
    propagate, and any other error marks the file as corrupt.
    """

    def extract_file(content: bytes | None) -> pa.StructScalar:
        try:
            return pa.scalar(
                {"page_texts": list(read_pages(content)) if content else None},
                _EXTRACTION_RESULT_TYPE,
            )
        except (ImportError, MemoryError):
            raise
        except Exception as error:
            is_unsupported = isinstance(error, NotImplementedError)
            return pa.scalar(
                {"detail": ascii(error), "is_unsupported": is_unsupported},
                _EXTRACTION_RESULT_TYPE,
            )

    def extract_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_file(content.as_py()) for content in contents],
            _EXTRACTION_RESULT_TYPE,
        )

    def read(content: Column) -> Column:
        schema = (
            "struct<page_texts: array<string>, detail: string, is_unsupported: boolean>"
        )
        return F.arrow_udf(extract_batch, schema)(content)

    return Extractor(suffix, read)


def _read_text_layer(content: Column) -> Column:
    text = content.cast("string")
    return F.struct(
        F.when(F.is_valid_utf8(text), F.split(text, "\f")).alias("page_texts"),
        F.when(~F.is_valid_utf8(text), "not valid UTF-8").alias("detail"),
        F.lit(False).alias("is_unsupported"),
    )


# Reads UTF-8 text with pages delimited by form feeds. Runs entirely in the JVM.
TEXT_LAYER_EXTRACTOR = Extractor(".txt", _read_text_layer)


def make_pdf_extractor(parser: str) -> Extractor:
    """Create a PDF extractor using ``"pdfplumber"`` or the dependency-free ``"simple"`` parser.

    The parsers may produce different text, so the choice never depends on what is installed.
    """
    if parser == "simple":
        return make_python_extractor(".pdf", simple_pdf.read_pages)
    if parser != "pdfplumber":
        raise ValueError(
            f"{parser!r} is not a PDF parser; choose 'pdfplumber' or 'simple'"
        )
    import_optional_dependency("pdfplumber", "pdfplumber")
    return make_python_extractor(".pdf", _read_with_pdfplumber)


def _read_with_pdfplumber(content: bytes) -> list[str | None]:
    with import_optional_dependency("pdfplumber", "pdfplumber").open(
        io.BytesIO(content)
    ) as document:
        return [page.extract_text() for page in document.pages]
