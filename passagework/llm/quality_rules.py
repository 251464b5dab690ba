"""Quality rules with adaptive thresholds per language and source.

Signal distributions vary by language and type of site, so no rule has a fixed cutoff. Each signal
gets a quantile sketch per group, and its limits lie a few interquartile ranges beyond the
quartiles (Tukey's fences). Unlike a percentile cutoff, these limits reject nothing in a clean
group, and are robust to low-quality documents until those make up a quarter of the group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.llm import sketches
from passagework.llm.arrays import mix_hash, runs, window_hashes
from passagework.llm.corpus import (
    join_as_struct,
    column,
    build_lookup,
    null_safe_key,
    save,
    unused_column_name,
    expand_struct,
)
from passagework.llm.texts import Texts, to_struct_array, make_text_udf

_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_upper long, n_lower long"
)
_SKETCH_KEYS = ["signal", "of_units"]
_REPEAT_WINDOW = 3
_SYMBOLS, _UPPER, _LOWER = (
    bytes(chr(byte) in characters for byte in range(256))
    for characters in ("#*$%&|<>", ascii_uppercase, ascii_lowercase)
)
_UTF8_CONTINUATION = bytes(byte >> 6 == 0b10 for byte in range(256))
_NOT_LINE_END = bytes(byte != ord("\n") for byte in range(256))


@dataclass(frozen=True)
class Signal:
    """A non-negative SQL expression over the text counts, checked for unusually high values.

    ``expression`` is a per-unit mean (per word or line, for example), and ``units`` is a SQL
    expression for the number of units in the text.
    """

    name: str
    expression: str
    units: str
    has_lower_limit: bool = False


SIGNALS = (
    Signal(
        "word_length",
        "try_divide(word_chars, n_words)",
        "n_words",
        has_lower_limit=True,
    ),
    Signal("symbols_per_word", "try_divide(n_symbols, n_words)", "n_words"),
    Signal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", "n_lines"),
    Signal(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        f"n_words / {_REPEAT_WINDOW}",
    ),
    Signal("capitals", "try_divide(n_upper, n_upper + n_lower)", "n_upper + n_lower"),
)


@dataclass(frozen=True)
class QualityRules:
    """Outlier filter with limits ``reach`` times the spread beyond each ``by`` group's quartiles.

    The spread is the interquartile range plus an allowance for sampling noise: the maximum standard
    error of a proportion in a short text, one at the group's lower quartile of unit counts. Without
    it, a single symbol would be an outlier in a group where most documents score zero.

    Each group's sketch is smoothed with a prior of ``prior_size`` values from its parent group: its
    language, whose parent is the whole corpus. Small groups therefore shrink towards their parent,
    and the prior's weight falls as they grow. Two base rules apply to all groups: a text needs at
    least ``min_words`` words, of which at most ``max_repeat_percent`` percent are in repeated
    phrases. Texts that fail either rule are excluded from the sketches.

    A null text has no words and fails. A null language or source forms its own group. All rows are
    counted and evaluated, including duplicates, and limits are inclusive. Texts are never
    truncated, and empty input gives empty output. Output columns overwrite input columns of the
    same name, and all other columns pass through.
    """

    by: Sequence[str] = ("lang", "source")
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    prior_size: int = 20
    min_words: int = 50
    max_repeat_percent: int = 50
    text_column: str = "text"

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Fit limits on ``docs`` and apply ``judge``. The text column is read once and dropped."""
        counts_df = save(self.count(docs).drop(self.text_column)).rows
        return self.judge(counts_df, self.limits(self.sketch(counts_df)))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass. The texts are read twice to avoid materializing them."""
        limits = self.limits(self.sketch(self.count(docs)))
        row_column = unused_column_name(docs, "row")
        required_columns = map(column, [*self.by, self.text_column])
        counts_df = self.count(
            docs.select(*required_columns, F.struct("*").alias(row_column))
        )
        return self.judge(counts_df, limits).filter("kept").select(f"{row_column}.*")

    def count(self, docs: DataFrame) -> DataFrame:
        """Add the count columns that the signals use, and the ``base_failed`` flag.

        Words are separated by ASCII whitespace, and ``word_chars`` counts their code points.
        ``n_lines`` counts the non-blank lines, and ``n_dup_lines`` those that duplicate an earlier
        line. ``n_repeat_words`` counts the words in any trigram that is repeated within the text.
        """
        df = expand_struct(
            docs,
            make_text_udf(_compute_text_counts, _COUNTS_SCHEMA)(
                column(self.text_column)
            ),
        )
        num_words = F.col("n_words")
        num_repeated = F.col("n_repeat_words")
        failed = (num_words < self.min_words) | (
            100 * num_repeated > self.max_repeat_percent * num_words
        )
        return df.withColumn("base_failed", failed)

    def sketch(self, counts_df: DataFrame) -> DataFrame:
        """Build quantile sketches of the values and the unit counts per ``group`` and ``signal``.

        Sketches from multiple batches can be unioned.
        """
        values = [
            F.struct(
                F.lit(signal.name), F.lit(of_units), F.expr(expression).cast("double")
            )
            for signal in self.signals
            for of_units, expression in (
                (False, signal.expression),
                (True, signal.units),
            )
        ]
        values_df = counts_df.select(
            F.array(*(column(name).cast("string") for name in self.by)).alias("group"),
            F.inline(F.when(~F.col("base_failed"), F.array(*values))).alias(
                *_SKETCH_KEYS, "value"
            ),
        )
        return sketches.sketch(values_df, ["group", *_SKETCH_KEYS], F.col("value"))

    def limits(self, sketches_df: DataFrame) -> DataFrame:
        """Compute the ``low`` and ``high`` limits per ``scope`` and ``signal``."""
        smoothed_df = self._blended(save(sketches_df).rows)
        quartiles_df = sketches.estimate_quantiles(
            smoothed_df, ["scope", *_SKETCH_KEYS], first=0.25, third=0.75
        )

        def get_quartile(name: str, of_units: bool = False) -> Column:
            return F.max(F.when(F.col("of_units") == of_units, F.col(name)))

        q1 = get_quartile("first") * (1 - sketches.RELATIVE_ERROR)
        q3 = get_quartile("third") * (1 + sketches.RELATIVE_ERROR)
        std_error = 0.5 / F.sqrt(
            F.greatest(get_quartile("first", of_units=True), F.lit(1))
        )
        margin = self.reach * (q3 - q1 + std_error)
        has_lower_limit = F.col("signal").isin(
            [s.name for s in self.signals if s.has_lower_limit]
        )
        low = F.when(has_lower_limit, q1 - margin).otherwise(0.0).alias("low")
        return quartiles_df.groupBy("scope", "signal").agg(
            low, (q3 + margin).alias("high")
        )

    def _blended(self, sketches_df: DataFrame) -> DataFrame:
        """Merge the sketches of each ``scope`` with its parent's compressed sketches as a prior."""
        keys = ["scope", *_SKETCH_KEYS]
        group_columns = [F.col("group")[i] for i in range(len(self.by))]
        scopes = self._scopes(group_columns)[::-1]
        levels = [sketches.merge(sketches_df.withColumn("scope", scopes[0]), keys)]
        for parent_scope, scope in pairwise(scopes):
            compressed_df = sketches.compress_sketches(
                levels[-1], keys, self.prior_size
            )
            prior_bins = F.collect_list(F.struct(*_SKETCH_KEYS, "bin", "count")).alias(
                "prior"
            )
            priors = save(
                compressed_df.groupBy(F.col("scope").alias("wider")).agg(prior_bins)
            )
            hierarchy_df = sketches_df.select(
                scope.alias("scope"), parent_scope.alias("wider")
            ).distinct()
            prior_df = (
                build_lookup(priors, "wider")
                .join(hierarchy_df)
                .select("scope", F.inline("prior"))
            )
            observed_df = sketches_df.withColumn("scope", scope).select(
                prior_df.columns
            )
            levels.append(sketches.merge(observed_df.union(prior_df), keys))
        return reduce(DataFrame.union, levels)

    def judge(self, counts_df: DataFrame, limits: DataFrame) -> DataFrame:
        """Add ``failed_signals`` (names of signals outside ``limits``) and the ``kept`` flag."""
        limit_entries = F.collect_list(
            F.struct("signal", F.struct("low", "high"))
        ).alias("limits")
        limits_by_scope = build_lookup(
            save(limits.groupBy("scope").agg(limit_entries)), "scope"
        )
        df, temp_columns = counts_df, []
        for scope in self._scopes([column(name) for name in self.by]):
            temp_columns.append(unused_column_name(df, "limits"))
            df = join_as_struct(df, scope, limits_by_scope, temp_columns[-1])
        effective_limits = F.map_from_entries(
            F.coalesce(*(F.col(name)["limits"] for name in temp_columns))
        )

        def get_name_if_failed(signal: Signal) -> Column:
            limit = F.try_element_at(effective_limits, F.lit(signal.name))
            is_in_range = F.expr(signal.expression).between(limit["low"], limit["high"])
            return F.when(~is_in_range, signal.name)

        failed_signals = F.array_compact(
            F.array(*map(get_name_if_failed, self.signals))
        )
        df = df.withColumn("failed_signals", failed_signals).drop(*temp_columns)
        return df.withColumn(
            "kept", ~F.col("base_failed") & (F.size("failed_signals") == 0)
        )

    @staticmethod
    def _scopes(group_columns: list[Column]) -> list[Column]:
        """Return a group's rollup keys, from the most specific scope to the global one."""
        return [
            null_safe_key(F.lit(size), *group_columns[:size])
            for size in range(len(group_columns), -1, -1)
        ]


def _compute_text_counts(column: pa.Array) -> pa.StructArray:
    texts = Texts.of(column)
    words = texts.words()
    lines = texts.words(_NOT_LINE_END)
    row_salts = mix_hash(np.arange(len(texts)))

    has_word = (
        np.diff(np.searchsorted(words.starts, [lines.starts, lines.ends]), axis=0)[0]
        > 0
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(lines.hashes + row_salts[lines.rows], return_index=True)[1]
    ] = False

    starts = words.window_starts(_REPEAT_WINDOW)
    ngram_hashes = (
        window_hashes(words.hashes, _REPEAT_WINDOW)[starts]
        + row_salts[words.rows[starts]]
    )
    order = np.argsort(ngram_hashes)
    _, run_lengths = runs(ngram_hashes[order])
    repeated_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True

    return to_struct_array(
        n_words=words.counts,
        word_chars=words.total(words.ends - words.starts)
        - texts.count(_UTF8_CONTINUATION),
        n_symbols=texts.count(_SYMBOLS),
        n_dup_lines=lines.total(has_word & is_duplicate),
        n_repeat_words=words.total(is_repeated),
        n_lines=lines.total(has_word),
        n_upper=texts.count(_UPPER),
        n_lower=texts.count(_LOWER),
    )
