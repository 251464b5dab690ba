"""Finds license notices by an exact set-similarity join, with built-in functions only.

Texts are cut into overlapping blocks of words, so line breaks and comment marks do not matter. A
token is a pair of adjacent words, and a block matches a template if it holds enough of its tokens.
Tokens are ordered from rare to common over the whole corpus. The join then needs only the first few
of each set, and drops pairs by their sizes and positions before it compares them (Xiao and others,
2008). No match is lost.

Tokens that no template has cannot add to a match. They are dropped as the texts are read, so only a
few numbers per text are ever shuffled, and the copies of a text are merged before that.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.frames import create_literal_df, materialize, measure
from passagework.functions.text import lower_ascii
from passagework.llm.corpus import (
    join_as_struct,
    column,
    build_lookup,
    unused_column_name,
    expand_struct,
)
from passagework.llm.license_notices import LICENSE_NAMES, TEMPLATES, NoticeTemplate

# In lower-cased text: digits, a-z, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# In text as written: what stands between words, and what does so within a line.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_INLINE_SEPARATOR = rf"[{_SEPARATOR_CHARS}&&[^\r\n]]"

# Templates are broadcast, and these many words of them make a few dozen megabytes.
MAX_TEMPLATE_WORDS = 500_000

# A mark is a token and the place of its first word, as ``place * _PLACE + token``.
_POSITION_STRIDE = 1 << 20
_TEXT_END = _POSITION_STRIDE - 1
_NO_POSITION = 1 << 62

# In any one place, a notice that is to be cut out may have this many words more or fewer.
_POSITION_TOLERANCE = 3

_MATCH_COLUMNS = ["template", "family", "label", "containment"]


@dataclass(frozen=True)
class LicenseScanner:
    """Looks for the exact ``names`` of licenses, and for ``min_containment`` of any template.

    A null text is empty, and a text of any length is scanned whole. Rows need no id: equal texts
    get equal results, and every row is returned, repeated or not. An empty table gives an empty
    one. A result column replaces an input column of its name, and all others pass through.
    """

    templates: Sequence[NoticeTemplate] = TEMPLATES
    names: Mapping[str, str] = field(default_factory=LICENSE_NAMES.copy)
    min_containment: float = 0.8
    text_column: str = "text"

    def __post_init__(self):
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1")
        if min(map(len, self._wordings), default=0) < 2:
            raise ValueError(
                "there must be a name or a template, and each needs two words"
            )
        if sum(map(len, self._wordings)) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
            )

    @property
    def stride(self) -> int:
        """The words from block to block. Blocks are twice as long, so any notice fits in one."""
        return max(map(len, self._wordings))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add what each text says about its license.

        ``n_base`` counts the places at which a name begins, from ``first_word`` to ``last_word`` of
        its ``n_words``; both are null without any. ``base_labels`` are those names' labels, sorted.
        ``labels`` adds, for each family of matched templates, all those with the best containment.
        ``score`` is the best containment of a matched template, or 0.
        """
        blocks = self._blocks(docs)
        ends = blocks.select("key", F.array_max("marks").alias("mark"))
        ends = ends.filter(_unpack_token(F.col("mark")) == _TEXT_END)
        finds = ends.select("key", (_place(F.col("mark")) + 1).alias("n_words"))
        for more in self._named_places(blocks), self._matches(blocks).drop("block"):
            finds = finds.unionByName(more, allowMissingColumns=True)
        match = F.when(
            F.col("family").isNotNull(), F.struct("family", "label", "containment")
        )
        per_text = finds.groupBy("key").agg(
            F.max("n_words").alias("n_words"),
            F.count("place").alias("n_base"),
            F.min("place").alias("first_word"),
            F.max("place").alias("last_word"),
            F.collect_set(F.when(F.col("place").isNotNull(), F.col("label"))).alias(
                "named"
            ),
            F.collect_set(match).alias("matches"),
        )
        name = unused_column_name(docs, "licenses")
        per_text = build_lookup(measure(per_text), "key")
        rows = join_as_struct(docs, self._key(), per_text, name)
        found = F.col(name)
        named, matches = (
            F.coalesce(found[part], F.array()) for part in ("named", "matches")
        )
        result = F.struct(
            *(
                F.coalesce(found[count], F.lit(0)).alias(count)
                for count in ("n_words", "n_base")
            ),
            *(found[place].alias(place) for place in ("first_word", "last_word")),
            F.sort_array(named).alias("base_labels"),
            F.sort_array(F.array_union(named, _best_labels_per_family(matches))).alias(
                "labels"
            ),
            F.coalesce(F.array_max(matches["containment"]), F.lit(0.0)).alias("score"),
        )
        return expand_struct(rows, result).drop(name)

    def matching_blocks(self, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """A row for each document, block and template that matches it, as evidence for ``scan``.

        It has the id, the block's ``first_word``, and the ``template``'s number, ``family``,
        ``label`` and ``containment``.
        """
        matches = self._matches(self._blocks(docs))
        first_word = (F.col("block") * self.stride).alias("first_word")
        return self._by_id(
            docs, id_column, matches.select("key", first_word, *_MATCH_COLUMNS)
        )

    def notices(self, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Where the matches stand: ``matching_blocks`` with a ``first_word`` and a ``last_word``.

        They bound the block's shortest run of words that has all the tokens it shares with the
        template, and the first of equals. A run is left out if one of its family with a higher
        containment overlaps it, or an equally good one of its template from an earlier block. A
        notice is thus not also listed as another version. Texts without a match give no rows.
        """
        runs = _resolve_overlapping_spans(
            _find_shortest_spans(
                self._shared_tokens(docs), ["key", "block", *_MATCH_COLUMNS]
            )
        )
        return self._by_id(
            docs,
            id_column,
            runs.select("key", "first_word", "last_word", *_MATCH_COLUMNS),
        )

    def remove_notices(self, docs: DataFrame) -> DataFrame:
        """Cut the notices out of each text, and add ``n_notices`` and ``n_removed_words``.

        What goes is every run of words that holds ``min_containment`` of a template in that
        template's order. Runs that overlap or touch are one notice. Comment marks that open its
        first line go too, as does the punctuation after it on its last. Other words of its
        sentence stay, as does a mere name of a license. ``scan`` first, to keep the labels.
        """
        runs = _find_ordered_spans(self._shared_tokens(docs))
        span = F.struct("first_word", "last_word")
        per_text = _merge_spans(
            runs.filter(F.col("share") >= self.min_containment)
        ).groupBy("key")
        per_text = measure(
            per_text.agg(F.sort_array(F.collect_list(span)).alias("spans"))
        )

        name = unused_column_name(docs, "notices")
        text = column(self.text_column)
        spans = F.col(name)["spans"]
        none = F.lit(0).cast("long")
        removed = F.aggregate(
            spans, none, lambda n, at: n + at["last_word"] - at["first_word"] + 1
        )
        result = F.struct(
            F.when(spans.isNull(), text)
            .otherwise(_remove_spans(text, spans))
            .alias(self.text_column),
            F.coalesce(F.array_size(spans), none).alias("n_notices"),
            F.coalesce(removed, none).alias("n_removed_words"),
        )
        rows = join_as_struct(docs, self._key(), build_lookup(per_text, "key"), name)
        return expand_struct(rows, result).drop(name)

    def _shared_tokens(self, docs: DataFrame) -> DataFrame:
        """Each match, with every ``place`` in its block at which a ``token`` of the template is.

        ``origins`` are that token's places in the template, which has ``size`` different ones.
        """
        blocks = self._blocks(docs)
        match = ["key", "block", *_MATCH_COLUMNS]
        wanted = []
        for number, template in enumerate(self.templates):
            origins = defaultdict(list)
            for place, token in enumerate(self._tokens(template.text)):
                origins[token].append(place)
            for token, places in origins.items():
                wanted.append(
                    dict(
                        template=number, token=token, origins=places, size=len(origins)
                    )
                )
        fields = "template int, token int, origins array<int>, size int"
        wanted = create_literal_df(docs.sparkSession, wanted, fields)
        return (
            self._matches(blocks)
            .join(blocks, ["key", "block"])
            .select(*match, F.explode("marks").alias("mark"))
            .withColumns(
                {"token": _unpack_token(F.col("mark")), "place": _place(F.col("mark"))}
            )
            .join(F.broadcast(wanted), ["template", "token"])
        )

    def _by_id(self, docs: DataFrame, id_column: str, finds: DataFrame) -> DataFrame:
        """The ``finds`` of each text, once for every document that has this text."""
        listed = F.collect_list(F.struct(*finds.drop("key").columns)).alias("finds")
        per_text = measure(finds.groupBy("key").agg(listed))
        rows = docs.select(column(id_column).alias("id"), self._key().alias("key"))
        rows = build_lookup(per_text, "key").join(rows, salt=F.xxhash64("id"))
        return rows.select(F.col("id").alias(id_column), F.inline("finds"))

    @cached_property
    def _wordings(self) -> list[list[str]]:
        return [
            _words(text)
            for text in (*self.names, *(each.text for each in self.templates))
        ]

    @cached_property
    def _numbers(self) -> dict[tuple[str, str], int]:
        pairs = dict.fromkeys(
            pair for words in self._wordings for pair in pairwise(words)
        )
        return {pair: number for number, pair in enumerate(pairs)}

    def _tokens(self, text: str) -> list[int]:
        return [self._numbers[pair] for pair in pairwise(_words(text))]

    def _key(self) -> Column:
        return F.unhex(F.sha1(F.coalesce(column(self.text_column), F.lit(""))))

    def _blocks(self, docs: DataFrame) -> DataFrame:
        """The ``marks`` in each ``block`` of each text, and one more for its last word."""
        known = [
            {"0": a, "1": b, "token": number}
            for (a, b), number in self._numbers.items()
        ]
        known = create_literal_df(
            docs.sparkSession, known, "`0` string, `1` string, token int"
        )
        words = F.regexp_extract_all(
            lower_ascii(column(self.text_column)), F.lit(WORD), 0
        )
        pairs = F.arrays_zip("0", F.slice("0", 2, F.size("0")))
        own = F.floor(F.col("place") / self.stride)
        mark = F.col("place").cast("long") * _POSITION_STRIDE + F.coalesce(
            "token", F.lit(_TEXT_END)
        )
        return materialize(
            docs.select(self._key().alias("key"), words.alias("0"))
            .select("key", F.posexplode(pairs).alias("place", "pair"))
            .select("key", "place", "pair.*")
            .join(F.broadcast(known), ["0", "1"], "left")
            .filter(F.col("token").isNotNull() | F.col("1").isNull())
            .select(
                "key",
                mark.alias("mark"),
                F.explode(F.array(own - 1, own)).alias("block"),
            )
            .filter(F.col("block") >= 0)
            .groupBy("key", "block")
            .agg(F.collect_set("mark").alias("marks"))
        )

    def _named_places(self, blocks: DataFrame) -> DataFrame:
        """The ``key``, ``place`` and ``label`` wherever a name's tokens follow each other."""
        names = []
        for text, label in self.names.items():
            marks = [
                place * _POSITION_STRIDE + token
                for place, token in enumerate(self._tokens(text))
            ]
            names.append({"token": marks[0], "wanted": marks, "label": label})
        fields = "token long, wanted array<long>, label string"
        names = create_literal_df(blocks.sparkSession, names, fields)
        place = F.col("place")
        is_whole = F.forall(
            "wanted",
            lambda mark: F.array_contains("marks", place * _POSITION_STRIDE + mark),
        )
        return (
            blocks.withColumn("mark", F.explode("marks"))
            .withColumns(
                {"token": _unpack_token(F.col("mark")), "place": _place(F.col("mark"))}
            )
            .filter(place < (F.col("block") + 1) * self.stride)
            .join(F.broadcast(names), "token")
            .filter(is_whole)
            .select("key", "place", "label")
        )

    def _matches(self, blocks: DataFrame) -> DataFrame:
        """The join: ``key``, ``block``, ``template``, ``family``, ``label`` and ``containment``."""
        tokens = F.array_except(F.transform("marks", _unpack_token), F.lit([_TEXT_END]))
        sets = blocks.withColumn("held", tokens)
        counted = sets.select(F.explode("held").alias("token")).groupBy("token").count()
        frequency = dict(counted.collect())
        order = sorted(
            self._numbers.values(), key=lambda token: frequency.get(token, 0)
        )
        ranks = sorted(range(len(order)), key=order.__getitem__)
        templates = [
            self._ordered(number, ranks) for number in range(len(self.templates))
        ]
        least = min((template["needed"] for template in templates), default=1)

        rank_of = F.from_json(F.lit(str(ranks)), "array<int>")
        held = F.size("held")
        wanted = F.size("wanted")
        needed = F.col("needed")
        block_prefixes = (
            sets.filter(F.size("marks") >= least)
            .withColumn(
                "held", F.sort_array(F.transform("held", lambda token: rank_of[token]))
            )
            .select(
                "key",
                "block",
                "held",
                _explode_prefix_tokens("held", F.lit(least)).alias("in_block", "rank"),
            )
        )
        fields = (
            "template int, family string, label string, wanted array<int>, needed int"
        )
        templates = create_literal_df(blocks.sparkSession, templates, fields)
        template_prefixes = templates.select(
            "template",
            "needed",
            _explode_prefix_tokens("wanted", needed).alias("in_template", "rank"),
        )
        shared = F.array_intersect("wanted", "held")
        return (
            block_prefixes.join(F.broadcast(template_prefixes), "rank")
            # The block must be large enough, and so must what is left of it from this token on.
            .filter((held >= needed) & (held - F.col("in_block") >= needed))
            .join(F.broadcast(templates.drop("needed")), "template")
            # A pair that shares several tokens of its prefixes counts only at the first.
            .filter((F.size(shared) >= needed) & (F.array_min(shared) == F.col("rank")))
            .withColumn("containment", F.size(shared) / wanted)
            .select("key", "block", "template", "family", "label", "containment")
        )

    def _ordered(self, number: int, ranks: list[int]) -> dict:
        family, label, text = self.templates[number]
        wanted = sorted({ranks[token] for token in self._tokens(text)})
        needed = math.ceil(Fraction(str(self.min_containment)) * len(wanted))
        return dict(
            template=number, family=family, label=label, wanted=wanted, needed=needed
        )


def _words(text: str) -> list[str]:
    return re.findall(
        WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _unpack_token(mark: Column) -> Column:
    return (mark % _POSITION_STRIDE).cast("int")


def _place(mark: Column) -> Column:
    return F.call_function("div", mark, F.lit(_POSITION_STRIDE))


def _explode_prefix_tokens(ordered: str, needed: Column) -> Column:
    """A row for each of the first tokens, among which is the first of any ``needed`` of them."""
    return F.posexplode(
        F.slice(ordered, 1, F.greatest(F.size(ordered) - needed + 1, F.lit(0)))
    )


def _find_shortest_spans(shared: DataFrame, match: list[str]) -> DataFrame:
    """For each ``match``, the shortest run of words in which each of its tokens has a ``place``.

    A run must reach every token's first place, and the next place of each that it starts after.
    """
    block = Window.partitionBy(match)
    same_token = Window.partitionBy(*match, "token").orderBy("place")
    passed = block.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last_word = F.greatest(F.max("first").over(block), F.max("next").over(passed)) + 1
    run = F.struct(
        F.expr("last_word - place"), F.col("place").alias("first_word"), "last_word"
    )
    return (
        shared.withColumn("first", F.first("place").over(same_token))
        .withColumn("next", F.lead("place", 1, _NO_POSITION).over(same_token))
        .withColumn("last_word", last_word)
        .groupBy(match)
        .agg(F.min(run).alias("run"))
        .select(*match, "run.first_word", "run.last_word")
    )


def _find_ordered_spans(shared: DataFrame) -> DataFrame:
    """The runs of tokens that keep their template's order and spacing, and their ``share`` of it.

    Sets alone would take the end of one notice and the start of the next for a third one.
    """
    match = ["key", "block", "template", "size"]
    in_order = Window.partitionBy(match).orderBy("place")
    step = F.col("place") - F.col("previous.place")
    before = F.col("previous.origins")

    def follows(origin: Column) -> Column:
        return F.exists(
            before,
            lambda at: (at < origin)
            & (F.abs(origin - at - step) <= _POSITION_TOLERANCE),
        )

    return (
        shared.withColumn(
            "previous", F.lag(F.struct("place", "origins")).over(in_order)
        )
        .withColumn("is_break", ~F.exists("origins", follows))
        .withColumn("run", F.count_if("is_break").over(in_order))
        .groupBy(*match, "run")
        .agg(
            F.min("place").alias("first_word"),
            (F.max("place") + 1).alias("last_word"),
            (F.size(F.collect_set("token")) / F.col("size")).alias("share"),
        )
    )


def _merge_spans(runs: DataFrame) -> DataFrame:
    """The runs of each ``key``, with those that overlap or touch made one."""
    in_order = Window.partitionBy("key").orderBy("first_word")
    reach = F.max("last_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumn("is_apart", F.col("first_word") > reach + 1)
        .withColumn("notice", F.count_if("is_apart").over(in_order))
        .groupBy("key", "notice")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """``text`` less the sorted, separate ``spans`` of words, and the marks around each of them."""

    def rest(pieces: Column) -> Column:
        def before_span(number: Column) -> Column:
            start = F.coalesce(F.get(spans, number - 1)["last_word"] + 1, F.lit(0))
            end = F.coalesce(F.get(spans, number)["first_word"] + 1, F.size(pieces))
            stretch = F.slice(
                pieces, (start + 1).cast("int"), (end - start).cast("int")
            )
            kept = F.regexp_replace(
                F.array_join(stretch, ""),
                rf"\A[^{_SEPARATOR_CHARS}]+{_INLINE_SEPARATOR}*",
                "",
            )
            unmarked = F.regexp_replace(kept, rf"(?<=\n){_INLINE_SEPARATOR}++\z", "")
            return F.when(number < F.size(spans), unmarked).otherwise(kept)

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), before_span), ""
        )

    # A piece is a word and the gap after it. An added line end makes piece 0 what precedes them.
    pieces = F.regexp_extract_all(
        F.concat(F.lit("\n"), text),
        F.lit(f"[^{_SEPARATOR_CHARS}]*[{_SEPARATOR_CHARS}]*"),
        0,
    )
    # Passing the pieces through a function has them computed once, rather than for every span.
    return F.substr(F.transform(F.array(pieces), rest)[0], F.lit(2))


def _resolve_overlapping_spans(runs: DataFrame) -> DataFrame:
    """The runs that no better one of their family overlaps. Only three blocks can hold one."""
    nearby = Window.partitionBy("key", "family").orderBy("block").rangeBetween(-1, 1)
    own = F.struct("first_word", "last_word", "containment", "template", "block")

    def beats(rival: Column) -> Column:
        start = F.greatest(rival["first_word"], "first_word")
        overlaps = start <= F.least(rival["last_word"], "last_word")
        is_earlier = (rival["template"] == F.col("template")) & (
            rival["block"] < F.col("block")
        )
        lead = rival["containment"] - F.col("containment")
        return overlaps & ((lead > 0) | (lead == 0) & is_earlier)

    rivals = F.collect_list(own).over(nearby)
    return runs.withColumn("rivals", rivals).filter(~F.exists("rivals", beats))


def _best_labels_per_family(matches: Column) -> Column:
    def is_unbeaten(match: Column) -> Column:
        def beats(rival: Column) -> Column:
            is_better = rival["containment"] > match["containment"]
            return (rival["family"] == match["family"]) & is_better

        return ~F.exists(matches, beats)

    return F.filter(matches, is_unbeaten)["label"]
