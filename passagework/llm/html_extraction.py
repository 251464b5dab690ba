"""Extract the main text of web pages, learning each host's template from a suffix array.

The tokens of a host's pages, both tags and words, are concatenated and their suffixes sorted.
Adjacent suffixes with a long common prefix indicate a repeated n-gram (a ``run``), and an n-gram on
enough distinct pages belongs to the template. Blocks covered by these n-grams are removed. The
markup heuristics described in ``main_text`` then select from the remaining blocks.

A large host is split into shards (``cohorts``), each with its own suffix array. An n-gram on a
given fraction of the host's pages reaches that fraction in at least one shard, so recounting the
shards' candidates over the whole host gives the same template as a single suffix array would.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.llm import arrays
from passagework.llm.arrays import (
    flatten_lists,
    list_lengths,
    to_list_array,
    mix_hash,
    lengths_to_offsets,
    runs,
)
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
from passagework.llm.html_blocks import Page
from passagework.llm.line_dedup import extract_host
from passagework.llm.main_text import select_main_blocks
from passagework.llm.suffix_arrays import doubling_sort
from passagework.llm.texts import Texts, Words, to_struct_array, make_text_udf

COHORT_BYTES = 1 << 20
# In smaller shards, n-grams that are rare across the host would often appear frequent.
MIN_COHORT_PAGES = 64

_NOT_LINE_END = bytes(byte != ord("\n") for byte in range(256))
_RESULT_SCHEMA = (
    "text string, n_blocks long, n_template_blocks long, n_kept_blocks long"
)


@dataclass(frozen=True)
class FrequencyThreshold:
    """A minimum fraction (``share``) and count (``pages``) of a host's pages. Both must be met."""

    share: float
    pages: int

    def is_reached(self, pages: Column, total_pages: Column) -> Column:
        return (pages >= self.pages) & (pages / total_pages >= self.share)


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text of pages by removing each host's template.

    A template consists of the n-grams of ``run_tokens`` tokens that meet the ``template``
    threshold. Articles also quote and copy each other, so within an article element only n-grams
    that meet the ``fixture`` threshold count. A block is removed if these n-grams cover at least
    ``min_cover`` of its words.
    """

    run_tokens: int = 6
    template: FrequencyThreshold = FrequencyThreshold(share=0.2, pages=3)
    fixture: FrequencyThreshold = FrequencyThreshold(share=0.6, pages=5)
    min_cover: float = 0.7
    url_column: str = "url"
    html_column: str = "html"

    def extract(
        self, pages: DataFrame, templates: DataFrame | None = None
    ) -> DataFrame:
        """Add ``text``, with one kept block per line, and total, template and kept block counts.

        ``templates`` are learned from ``pages`` unless provided. Null HTML produces empty text, and
        pages without a host are grouped together. Every row is treated as a page and returned. If
        template removal would drop all of a page's text, the page is considered a duplicate of
        other pages and keeps its text.

        Pages are never truncated, and empty input produces empty output. Result columns overwrite
        input columns of the same name, and all other columns pass through.
        """
        templates = self.learn(pages) if templates is None else templates
        aggregates = (
            F.collect_list("run").alias("runs"),
            F.collect_list(F.when(F.col("is_fixture"), F.col("run"))).alias("fixtures"),
        )
        template_column = unused_column_name(pages, "template")
        host_templates = save(templates.groupBy("host").agg(*aggregates))
        joined_df = join_as_struct(
            pages, self._host(), build_lookup(host_templates, "host"), template_column
        )
        extract_udf = make_text_udf(self._extract, _RESULT_SCHEMA)
        result = extract_udf(
            self._html(),
            F.col(template_column)["runs"],
            F.col(template_column)["fixtures"],
        )
        return expand_struct(joined_df, result).drop(template_column)

    def learn(self, pages: DataFrame) -> DataFrame:
        """Learn templates as ``host``, ``run`` (n-gram hash), ``pages`` and ``is_fixture`` rows."""
        pages = pages.select(self._host(), self._html(), row_hash(pages))
        pages = pages.toDF("host", "html", "salt")
        shards_by_size = F.ceil(F.sum(F.octet_length("html")) / COHORT_BYTES)
        num_shards = F.greatest(
            F.least(shards_by_size, F.floor(F.count("*") / MIN_COHORT_PAGES)), F.lit(1)
        )
        host_stats_df = pages.groupBy("host").agg(
            F.count("*").alias("host_pages"), num_shards.alias("cohorts")
        )
        host_lookup = build_lookup(
            save(host_stats_df.filter(F.col("host_pages") >= self.template.pages)),
            "host",
        )
        pages = host_lookup.join(pages, salt=F.col("salt"))

        outlines = make_text_udf(_extract_outlines, "string")("html").alias("outline")
        candidates = save(
            pages.select(
                "host", F.pmod("salt", "cohorts").alias("cohort"), "cohorts", outlines
            )
            .groupBy("host", "cohort")
            .applyInArrow(
                lambda shard: self._frequent_runs(shard),
                "host string, is_whole boolean, run long, pages long",
            ),
            partial=F.count_if(~F.col("is_whole")),
        )
        counts_df = candidates.rows.filter("is_whole").select("host", "run", "pages")
        if candidates.facts["partial"]:
            counts_df = counts_df.union(
                self._recount(pages, candidates.rows.filter("NOT is_whole"))
            )
        frequency = F.col("pages"), F.col("host_pages")
        return (
            host_lookup.join(counts_df, salt=F.col("run"))
            .filter(self.template.is_reached(*frequency))
            .select(
                *counts_df.columns,
                self.fixture.is_reached(*frequency).alias("is_fixture")
            )
        )

    def _host(self) -> Column:
        return null_safe_key(extract_host(column(self.url_column)))

    def _html(self) -> Column:
        return F.make_valid_utf8(column(self.html_column))

    def _frequent_runs(self, shard: pa.Table) -> pa.Table:
        """Use a suffix array to find n-grams on at least ``template.share`` of a shard's pages."""
        tokens = Texts.of(shard["outline"].combine_chunks()).words()
        order, ranks = doubling_sort(tokens.hashes, self.run_tokens)
        page_ids = tokens.rows[order]
        fits_in_page = order + self.run_tokens <= tokens.offsets[page_ids + 1]
        order = order[fits_in_page]
        ranks = ranks[fits_in_page]
        page_ids = page_ids[fits_in_page]

        pairs = np.sort(ranks << 32 | page_ids)
        _, page_counts = runs(pairs[runs(pairs)[0]] >> 32)
        is_frequent = page_counts / len(shard) >= self.template.share
        starts = order[runs(ranks)[0][is_frequent]]
        return pa.table(
            {
                "host": pa.repeat(shard["host"][0], len(starts)),
                "is_whole": pa.repeat(shard["cohorts"][0].as_py() == 1, len(starts)),
                "run": arrays.window_hashes(tokens.hashes, self.run_tokens)[
                    starts
                ].view(np.int64),
                "pages": page_counts[is_frequent],
            }
        )

    def _recount(self, pages: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Compute host-wide page counts for the candidate n-grams from any of a host's shards."""

        def match_ngrams(html: pa.Array, wanted: pa.Array) -> pa.Array:
            tokens = Texts.of(_extract_outlines(html)).words()
            starts, hashes = self._find(tokens, wanted)
            return to_list_array(
                hashes, np.bincount(tokens.rows[starts], minlength=len(html))
            )

        lookup = build_lookup(
            save(candidates_df.groupBy("host").agg(F.collect_set("run").alias("runs"))),
            "host",
        )
        matches = F.array_distinct(
            make_text_udf(match_ngrams, "array<long>")("html", "runs")
        )
        matches = lookup.join(pages, salt=F.col("salt")).select(
            "host", matches.alias("runs")
        )
        exploded_df = matches.select("host", F.explode_outer("runs").alias("run"))
        return exploded_df.groupBy("host", "run").agg(F.count("run").alias("pages"))

    def _find(
        self, tokens: Words, wanted: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of n-grams in their page's ``wanted`` list."""
        starts = tokens.window_starts(self.run_tokens)
        page_salts = mix_hash(np.arange(len(wanted)))
        hashes = arrays.window_hashes(tokens.hashes, self.run_tokens)[starts]
        keys = flatten_lists(wanted).view(np.uint64) + np.repeat(
            page_salts, list_lengths(wanted)
        )
        is_match = np.asarray(
            pc.is_in(hashes + page_salts[tokens.rows[starts]], pa.array(keys))
        )
        return starts[is_match], hashes[is_match]

    def _extract(
        self, html: pa.Array, template: pa.Array, article_template: pa.Array
    ) -> pa.StructArray:
        pages = [Page(markup) for markup in html.to_pylist()]
        outlines = Texts.of(pa.array([page.outline() for page in pages], pa.string()))
        tokens = outlines.words()
        blocks = outlines.words(_NOT_LINE_END)
        first_word = np.searchsorted(tokens.starts, blocks.starts) + 1
        end_tag = np.searchsorted(tokens.starts, blocks.ends) - 1

        def flag_covered_blocks(wanted: pa.Array) -> np.ndarray:
            is_covered = np.zeros(len(tokens), bool)
            is_covered[
                self._find(tokens, wanted)[0][:, None] + np.arange(self.run_tokens)
            ] = True
            prefix_sums = lengths_to_offsets(is_covered)
            return prefix_sums[end_tag] - prefix_sums[first_word] >= self.min_cover * (
                end_tag - first_word
            )

        in_article = [block.article for page in pages for block in page.blocks]
        is_template = np.where(
            in_article,
            flag_covered_blocks(article_template),
            flag_covered_blocks(template),
        )
        texts, is_kept = [], np.zeros(len(blocks), bool)
        for page, start, end in zip(pages, blocks.offsets, blocks.offsets[1:]):
            main_indices = select_main_blocks(page, is_template[start:end].tolist())
            texts.append("\n".join(page.blocks[i].text for i in main_indices))
            is_kept[start:end][main_indices] = True
        return to_struct_array(
            text=pa.array(texts, pa.string()),
            n_blocks=blocks.counts,
            n_template_blocks=blocks.total(is_template & ~is_kept),
            n_kept_blocks=blocks.total(is_kept),
        )


def _extract_outlines(html: pa.Array) -> pa.Array:
    return pa.array(
        [Page(markup).outline() for markup in html.to_pylist()], pa.string()
    )
