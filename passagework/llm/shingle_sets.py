"""Build a compressed set of word shingles for each document, preserving all set overlaps.

Shingles that occur in exactly the same documents are interchangeable, so they collapse into one
token weighted by their count. A shingle unique to one document counts towards its set size but is
not stored. Two near-duplicates of any length therefore reduce to a few tokens each.

A shingle shared by many documents in a task is emitted once for that document group, and its token
is expanded to the members afterwards. This prevents frequent shingles from causing bucket skew.
"""

from collections.abc import Iterable, Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm import arrays
from passagework.llm.arrays import (
    assign_buckets,
    pack_by_bucket,
    flatten_lists,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from passagework.llm.corpus import Corpus, choose_group_count, group_by_bucket, save
from passagework.llm.texts import Texts, split_text_batches, to_struct_array

_MIN_DOC_GROUP_SIZE = 8
# The low bits of a document group ID hash its members. The high bits are constant within a batch.
_DOC_GROUP_BITS = 44
_BYTES_PER_SHINGLE = 6
_POSTINGS_SCHEMA = (
    "bucket long, value array<long>, holder array<long>, members array<int>, kind long"
)
_TOKEN_RECORDS_SCHEMA = (
    "kind long, holder long, value long, frequency long, weight long"
)
_TOKENS_SCHEMA = (
    "doc long, tokens array<struct<frequency: long, value: long, weight: long>>"
)


class _RecordKind(IntEnum):
    """How a record's ``value`` relates to its ``holder`` (a document or document group ID)."""

    HAS = 0
    CROWD_HAS = 1
    MEMBER = 2
    SIZE = 3


def build_shingle_sets(corpus: Corpus, width: int) -> DataFrame:
    """Return ``doc``, ``size``, the shared ``tokens`` (rarest first) and their ``weights``.

    A text with fewer than ``width`` words is a single shingle. A text with no words yields no row.
    """
    estimated_shingles = corpus.text_bytes // _BYTES_PER_SHINGLE
    n_buckets = choose_group_count(
        corpus.rows, estimated_shingles, arrays.BUCKET_RECORDS
    )
    postings = corpus.map_texts(
        lambda rows: _emit_postings(rows, width, n_buckets), _POSTINGS_SCHEMA
    )
    assigned = group_by_bucket(postings, n_buckets).applyInArrow(
        _assign_tokens, _TOKEN_RECORDS_SCHEMA
    )
    weight = F.sum("weight").alias("weight")
    records = save(
        assigned.groupBy("kind", "holder", "value", "frequency").agg(weight)
    ).rows

    def filter_by_kind(*kinds: _RecordKind) -> DataFrame:
        return records.filter(F.col("kind").isin([kind.value for kind in kinds]))

    doc = F.col("holder").alias("doc")
    token = F.struct("frequency", "value", "weight")
    group_records = filter_by_kind(_RecordKind.CROWD_HAS, _RecordKind.MEMBER)
    batches = group_records.withColumn(
        "batch", F.shiftright("holder", _DOC_GROUP_BITS)
    ).groupBy("batch")
    entries = (
        filter_by_kind(_RecordKind.HAS)
        .select(doc, F.array(token).alias("tokens"))
        .union(batches.applyInArrow(_expand_group_tokens, _TOKENS_SCHEMA))
        .unionByName(
            filter_by_kind(_RecordKind.SIZE).select(doc, "value"),
            allowMissingColumns=True,
        )
    )
    sorted_tokens = F.sort_array(F.flatten(F.collect_list("tokens"))).alias("listed")
    shingle_sets = entries.groupBy("doc").agg(
        F.max("value").alias("size"), sorted_tokens
    )
    # Duplicate input rows can assign the same token to a document twice.
    deduped = F.filter(
        "listed", lambda token, i: ~token.eqNullSafe(F.get("listed", i - 1))
    )
    tokens = deduped["value"].alias("tokens")
    weights = deduped["weight"].alias("weights")
    return shingle_sets.select("doc", "size", tokens, weights)


def _hash_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in split_text_batches(batches):
        texts = Texts.of(batch["text"])
        words = Texts(texts.data.lower(), texts.offsets).words()
        starts_by_width = {width: words.window_starts(width)}
        for n in np.intersect1d(words.counts, np.arange(1, width)).tolist():
            starts_by_width[n] = words.offsets[:-1][words.counts == n]
        hashes = [
            arrays.window_hashes(words.hashes, n)[idx]
            for n, idx in starts_by_width.items()
        ]
        row_idx = words.rows[np.concatenate(list(starts_by_width.values()))]
        yield np.concatenate(hashes), np.asarray(batch["doc"])[row_idx]


def _distinct_by_shingle(shingles: np.ndarray, owner_ids: np.ndarray) -> np.ndarray:
    """Return the index of each distinct (shingle, owner ID) pair, sorted by shingle."""
    order = np.argsort(shingles)
    _, sizes = runs(shingles[order])
    keep_mask = np.repeat(sizes == 1, sizes)
    shared_idx = np.flatnonzero(~keep_mask)
    pair_hashes = mix_hash(shingles[order[shared_idx]]) + mix_hash(
        owner_ids[order[shared_idx]]
    )
    pair_order = np.argsort(pair_hashes)
    keep_mask[shared_idx[pair_order[runs(pair_hashes[pair_order])[0]]]] = True
    return order[keep_mask]


def _emit_postings(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        kind: _RecordKind, routing_hash, values, owner_ids, n_members=1
    ) -> pa.RecordBatch:
        n_members = np.broadcast_to(n_members, len(values)).astype(np.int32)
        packed = pack_by_bucket(
            assign_buckets(routing_hash, n_buckets),
            value=values,
            holder=owner_ids,
            members=n_members,
        )
        return arrays.with_constant_column(packed, "kind", kind.value)

    for shingles, docs in arrays.coalesce_chunks(_hash_shingles(batches, width)):
        order = _distinct_by_shingle(shingles, docs)
        shingles, docs = shingles[order], docs[order]
        unique_docs, set_sizes = map(
            np.asarray, pa.array(docs).value_counts().flatten()
        )
        yield build_batch(
            _RecordKind.SIZE, mix_hash(unique_docs), set_sizes, unique_docs
        )

        run_starts, doc_counts = runs(shingles)
        is_frequent = doc_counts >= _MIN_DOC_GROUP_SIZE
        in_group = np.repeat(is_frequent, doc_counts)
        rare_shingles = shingles[~in_group]
        yield build_batch(
            _RecordKind.HAS, rare_shingles, rare_shingles, docs[~in_group]
        )

        frequent_shingles = shingles[run_starts[is_frequent]]
        doc_counts = doc_counts[is_frequent]
        docs = docs[in_group]
        starts = lengths_to_offsets(doc_counts)[:-1]
        batch_prefix = mix_hash(unique_docs).sum() >> _DOC_GROUP_BITS << _DOC_GROUP_BITS
        group_ids = (
            batch_prefix
            | np.add.reduceat(mix_hash(docs), starts) >> 64 - _DOC_GROUP_BITS
        )
        yield build_batch(
            _RecordKind.CROWD_HAS,
            frequent_shingles,
            frequent_shingles,
            group_ids,
            doc_counts,
        )
        group_ids, first_idx = np.unique(group_ids, return_index=True)
        members = docs[concat_ranges(starts[first_idx], doc_counts[first_idx])]
        yield build_batch(
            _RecordKind.MEMBER,
            mix_hash(members),
            members,
            np.repeat(group_ids, doc_counts[first_idx]),
        )


def _assign_tokens(rows: pa.Table) -> pa.Table:
    """Assign tokens to the owners of a bucket's shared shingles; pass metadata records through."""
    kind = np.repeat(
        np.asarray(rows["kind"], np.int8), arrays.list_lengths(rows["value"])
    )
    values, owner_ids, n_members = (
        flatten_lists(rows[name]) for name in ("value", "holder", "members")
    )
    is_posting = kind <= _RecordKind.CROWD_HAS
    posting_idx = np.flatnonzero(is_posting)
    metadata_idx = np.flatnonzero(~is_posting)

    order = posting_idx[
        _distinct_by_shingle(values[posting_idx], owner_ids[posting_idx])
    ]
    _, sizes = runs(values[order])
    order = order[np.repeat(sizes > 1, sizes) | (n_members[order] > 1)]
    starts, sizes = runs(values[order])
    frequency = np.add.reduceat(n_members[order], starts, dtype=np.int64)
    tokens = np.add.reduceat(mix_hash(owner_ids[order]), starts).view(np.int64)
    tokens, first_idx, weights = np.unique(
        tokens, return_index=True, return_counts=True
    )

    output_idx = np.append(
        order[concat_ranges(starts[first_idx], sizes[first_idx])], metadata_idx
    )
    return pa.table(
        {
            "kind": kind[output_idx].astype(np.int64),
            "holder": owner_ids[output_idx],
            "value": np.append(
                np.repeat(tokens, sizes[first_idx]), values[metadata_idx]
            ),
            "frequency": np.append(
                np.repeat(frequency[first_idx], sizes[first_idx]), 0 * metadata_idx
            ),
            "weight": np.append(np.repeat(weights, sizes[first_idx]), 0 * metadata_idx),
        }
    )


def _expand_group_tokens(facts: pa.Table) -> pa.Table:
    """For each document in a batch, collect the tokens of all the groups it belongs to."""
    is_member = np.asarray(facts["kind"]) == _RecordKind.MEMBER
    members = facts.filter(is_member).sort_by("value")
    tokens = facts.filter(~is_member).sort_by("holder")
    token_starts, token_ends = (
        np.searchsorted(
            np.asarray(tokens["holder"]), np.asarray(members["holder"]), side
        )
        for side in ("left", "right")
    )
    docs = np.repeat(np.asarray(members["value"]), token_ends - token_starts)
    doc_starts, counts = runs(docs)
    fields = {
        name: np.asarray(tokens[name]) for name in ("frequency", "value", "weight")
    }
    doc_tokens = to_struct_array(**fields).take(
        concat_ranges(token_starts, token_ends - token_starts)
    )
    return pa.table(
        {"doc": docs[doc_starts], "tokens": arrays.to_list_array(doc_tokens, counts)}
    )
