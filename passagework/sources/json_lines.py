"""Strict reader for externally produced JSON Lines files.

Spark's JSON reader is too permissive for validation: it coerces numbers to strings and ignores
anything after the first object on a line. This module parses each schema field as a variant and
keeps the value only if it has the declared JSON type.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from passagework.functions.text import has_words
from passagework.schemas import DOUBLE, INT, LONG, STRING, struct
from passagework.sources.files import Folder, Listing, PathFilter
from passagework.sources.filesystem import escape_glob
from passagework.sources.versions import VersionedFolder

_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# Spark's readers skip names that start with "_" or ".". Of those, only the markers, checksums
# and in-progress files of known writers are safe to ignore; the rest may contain data.
_HIDDEN_PATH_PATTERN = r"(.*/)?(\.|_[^/=]*(/|\Z))"
_METADATA_PATH_PATTERN = (
    r"(.*/)?((_temporary|_versions|_spark_metadata|\.spark-staging[^/]*|_failed/data)/"
    r"|(_SUCCESS|_metadata|_common_metadata|_(started|committed)_\d+"
    r"|\.[^/]*\.(crc|tmp)|[^/]*\._COPYING_)\Z)"
)
SHARD_FILTER = PathFilter(path_regex=f"(?!{_METADATA_PATH_PATTERN})")

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4)\z"

# Variant types accepted for each declared type. Integer types reject fractional numbers.
_JSON_TYPES = {
    STRING: "STRING",
    INT: "BIGINT",
    LONG: "BIGINT",
    DOUBLE: "BIGINT|DECIMAL|DOUBLE",
}


@dataclass(frozen=True)
class ValidatedLines:
    """Parsed lines with the validation error in ``reason``, which is null for valid lines."""

    lines: DataFrame
    columns: list[str]

    @property
    def good(self) -> DataFrame:
        return self.lines.filter(F.col("reason").isNull()).select(self.columns)

    @property
    def bad(self) -> DataFrame:
        return (
            self.lines.select("file", "line", "reason")
            .dropna(subset="reason")
            .hint("rebalance")
        )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively, or its latest version, into ``file`` and ``line`` columns.

    All files are read regardless of name, except the metadata files of known writers.
    """
    paths = VersionedFolder(spark, folder).current().paths
    reader = spark.read.options(**_LINE_OPTIONS)
    lines_df = _named(reader.text([escape_glob(path) for path in paths or [folder]]))
    return (
        lines_df if paths else _with_hidden_shards(lines_df, Folder.at(spark, folder))
    )


def _with_hidden_shards(lines_df: DataFrame, folder: Folder) -> DataFrame:
    shards = folder.find(
        lines_df.sparkSession,
        "*",
        path_regex=SHARD_FILTER.path_regex + _HIDDEN_PATH_PATTERN,
    )
    if not shards.count:
        return lines_df
    read_error = F.raise_error(F.concat_ws(": ", "file", "fault"))
    line = F.when(F.col("fault").isNull(), F.col("line")).otherwise(read_error)
    return lines_df.union(read_shard_lines(folder, shards).select("file", line))


def read_shard_lines(folder: Folder, shards: Listing) -> DataFrame:
    """Read ``shards`` into ``file`` and ``line`` columns, reporting read errors in ``fault``."""
    is_compressed = F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    splits_df = folder.fetch_pieces(
        shards.rows.filter(~is_compressed), shards.tasks, b"\n"
    )
    decompressed_df = folder.fetch_unpacked(
        shards.rows.filter(is_compressed), shards.tasks
    )
    file = F.concat(F.lit(f"{folder.root}/"), "path").alias("file")
    text = F.ltrim(F.col("content").cast("string"), F.lit("\N{BYTE ORDER MARK}"))
    line = F.explode_outer(F.split(text, "\n")).alias("line")
    return decompressed_df.union(splits_df.select(decompressed_df.columns)).select(
        file, line, "fault"
    )


def _named(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def parse_objects(
    lines_df: DataFrame, schema: StructType, allow_nan: bool = False
) -> DataFrame:
    """Drop blank lines and parse the rest, adding ``flaw`` and the fields of ``schema``.

    ``flaw`` is null, ``not_one_json_object``, or ``repeated_key`` if an object nested in a field
    has a duplicate key. Fields that are missing or have the wrong JSON type are null.
    """
    # Wrap the line in an array, followed by its own hash as a sentinel. The parser only sees the
    # sentinel as the second element if the line contains exactly one JSON value.
    sentinel = F.xxhash64("line")
    wrapped = F.concat(
        F.lit('{"items":['), "line", F.lit(',{"_seal":'), sentinel, F.lit("}]}")
    )

    def parse_envelope(field_names: list[str]) -> Column:
        item_schema = struct(**dict.fromkeys([*field_names, "_seal"], VariantType()))
        options = {
            "columnNameOfCorruptRecord": "malformed",
            "allowSingleQuotes": False,
            "allowNonNumericNumbers": allow_nan,
        }
        return F.from_json(
            wrapped, struct(items=ArrayType(item_schema), malformed=STRING), options
        )

    def is_single_object(parsed: Column) -> Column:
        record = F.get(parsed["items"], 0)
        trailer = F.get(parsed["items"], 1)
        is_well_formed = parsed["malformed"].isNull() & record.isNotNull()
        return is_well_formed & trailer["_seal"].try_cast(LONG).eqNullSafe(sentinel)

    # Explode a one-element array to block predicate pushdown, which would reparse for each filter.
    parsed_once = F.explode(F.array(parse_envelope(schema.names)))
    parsed_df = lines_df.filter(has_words("line")).withColumn("_parsed", parsed_once)

    # Variants reject duplicate keys, but a parse that skips the fields tolerates them.
    is_json = F.exists(F.array(parse_envelope([])), is_single_object)
    parse_error = F.when(is_json, "repeated_key").otherwise("not_one_json_object")
    parse_error = F.when(~is_single_object(F.col("_parsed")), parse_error).alias("flaw")
    record = F.get("_parsed.items", 0)
    fields = [
        _cast_variant(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return parsed_df.select(*lines_df.columns, parse_error, *fields)


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        items = value.try_cast(ArrayType(VariantType()))
        return F.transform(
            items, lambda item: _cast_variant(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        members = {
            field: F.try_variant_get(value, f"$.{field.name}", "variant")
            for field in data_type
        }
        return F.struct(
            *(_cast_variant(members[f], f.dataType).alias(f.name) for f in data_type)
        )
    return F.when(
        F.schema_of_variant(value).rlike(f"^({_JSON_TYPES[data_type]})"),
        value.try_cast(data_type),
    )
