"""Removes the lines that a site repeats on many of its pages, with built-in functions only.

Only line hashes are shuffled, and each task counts its own first. A site's boilerplate is small
however many pages it has: at most ``1 / ratio`` times the lines of its average page.

A much copied article is as frequent as a menu, but it is one page, so equal texts count once.
Edited copies give themselves away by their original, a page that has frequent lines only: they have
as many lines as it has, and mostly the same. A page that adds its own text to a menu has more.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.joins import Lookup
from passagework.llm.corpus import (
    join_as_struct,
    column,
    build_lookup,
    null_safe_key,
    row_hash,
    save,
    unused_column_name,
    expand_struct,
)

# A site's boilerplate is filed under this many slots, so that a line is compared with little of it.
_NUM_SLOTS = 256


def extract_host(url: Column) -> Column:
    """The lower-cased host of a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _hash_slot(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_NUM_SLOTS))


def remove_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = 0.02,
    min_pages: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Drop each line that is on more than ``ratio`` of its site's pages, and on ``min_pages``.

    ``site`` is a column's name or an expression such as ``host_of(col("url"))``. Lines end at
    ``\\n`` and are compared without the white space around them. Replaces the text by its
    remaining lines, and adds ``n_lines`` and ``n_removed_lines``.

    A site's pages are its different texts, and edited copies count as one page for a line. Every
    row is returned, repeated or not. A line counts once per page, and blank lines always stay. Rows
    without a site form one site. A null text stays null and has no lines, and a text of any length
    is read whole. An empty table gives an empty one. A result column replaces an input column of
    its name, and all others pass through.
    """
    site = _site_key(site)
    text = column(text_column)
    kept = unused_column_name(docs, "kept")
    lines = F.split(text, "\n")
    boilerplate = _find_boilerplate_hashes(docs, site, text, ratio, min_pages)

    def stays(line: Column) -> Column:
        return ~_contains_line_hash(F.xxhash64(_trim_line(line)), F.col(kept))

    rows = join_as_struct(
        docs, site, _build_line_hash_lookup(boilerplate), kept
    ).withColumn(kept, F.filter(lines, stays))
    before, after = (
        F.coalesce(F.array_size(x), F.lit(0)).cast("long") for x in (lines, kept)
    )
    result = F.struct(
        F.array_join(kept, "\n").alias(text_column),
        before.alias("n_lines"),
        (before - after).alias("n_removed_lines"),
    )
    return expand_struct(rows, result).drop(kept)


def list_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = 0.02,
    min_pages: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Each ``site`` and ``line`` that would be removed, with its ``pages`` of ``site_pages``."""
    site, text = _site_key(site), column(text_column)
    boilerplate = save(_find_boilerplate_hashes(docs, site, text, ratio, min_pages))
    pages = docs.select(site, row_hash(docs), _non_empty_lines(text)).toDF(
        "site", "page", "lines"
    )
    lines = pages.withColumn("line", F.explode("lines")).withColumn(
        "line_hash", F.xxhash64("line")
    )
    name = F.from_json("site", "array<string>")[0].alias("site")
    found = build_lookup(boilerplate, "site", "line_hash").join(
        lines, salt=F.col("page")
    )
    return found.select(name, "line", "pages", "site_pages").distinct()


def _site_key(site: Column | str) -> Column:
    return null_safe_key(column(site) if isinstance(site, str) else site)


def _non_empty_lines(text: Column) -> Column:
    return F.array_remove(F.transform(F.split(text, "\n"), _trim_line), "")


def _find_boilerplate_hashes(
    docs: DataFrame, site: Column, text: Column, ratio: float, min_pages: int
) -> DataFrame:
    """``site`` and ``line_hash`` of the lines to drop, with their ``pages`` of ``site_pages``."""
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    hashes = F.array_distinct(
        F.transform(_non_empty_lines(text), lambda line: F.xxhash64(line))
    )
    pages = docs.select(site, F.xxhash64(text), hashes).toDF("site", "page", "hashes")
    pages = save(pages.distinct()).rows
    totals = build_lookup(
        save(pages.groupBy("site").agg(F.count("*").alias("site_pages"))), "site"
    )

    def frequent(marked: DataFrame) -> DataFrame:
        holders = F.count_if(~F.col("is_copy")) + F.max("is_copy").cast("int")
        lines = marked.select("site", "is_copy", F.explode("hashes").alias("line_hash"))
        counts = lines.groupBy("site", "line_hash").agg(holders.alias("pages"))
        counts = totals.join(
            counts.filter(F.col("pages") >= min_pages), salt=F.col("line_hash")
        )
        return counts.filter(F.col("pages") / F.col("site_pages") > ratio)

    def with_share_of(lines: DataFrame, own: Column) -> DataFrame:
        known = F.filter(
            own, lambda line_hash: _contains_line_hash(line_hash, F.col("filed"))
        )
        rows = join_as_struct(
            pages, F.col("site"), _build_line_hash_lookup(lines), "filed"
        )
        return rows.withColumn("share", F.try_divide(F.size(known), F.size("hashes")))

    candidates = frequent(pages.withColumn("is_copy", F.lit(False)))
    originals = with_share_of(candidates, F.col("hashes")).filter("share = 1")
    with_length = F.transform(
        "hashes", lambda line_hash: F.xxhash64(line_hash, F.size("hashes"))
    )
    copied = originals.select(
        "site", F.explode(with_length).alias("line_hash")
    ).distinct()
    return frequent(
        with_share_of(copied, with_length).withColumn("is_copy", F.col("share") > 0.5)
    )


def _build_line_hash_lookup(lines: DataFrame) -> Lookup:
    """For each ``site``, its line hashes in a map of ``slots``."""
    per_site = save(
        lines.groupBy("site", _hash_slot(F.col("line_hash")).alias("slot"))
        .agg(F.collect_list("line_hash").alias("hashes"))
        .groupBy("site")
        .agg(F.collect_list(F.struct("slot", "hashes")).alias("slots"))
    )
    maps = per_site.rows.withColumn("slots", F.map_from_entries("slots"))
    return build_lookup(replace(per_site, rows=maps), "site")


def _contains_line_hash(line_hash: Column, filed: Column) -> Column:
    hashes = F.try_element_at(filed["slots"], _hash_slot(line_hash))
    return F.coalesce(F.array_contains(hashes, line_hash), F.lit(False))
