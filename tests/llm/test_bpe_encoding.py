import os
import random
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from passagework.llm.bpe_encoding import decode, encode
from passagework.llm.byte_bpe import ByteBpe
from tests.fakes import CallRecorder
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_random_text,
    table,
    with_conflicting_columns,
)

# Special cases for the pre-tokenizer, plus a letter newer than Java's Unicode tables.
TEXT_FRAGMENTS = [*" \n\t\r\v\x1c\x85 ᠎ 　​'.,-!\"<|>1²sté😀日\U00031350", "  "]
TEXT_FRAGMENTS += ["'ll", "'s", " word", "<|endoftext|>", "<|endoftext", "é"]


@dataclass(frozen=True)
class SpyTokenizer(ByteBpe):
    calls: CallRecorder

    def encode_words(self, words):
        self.calls.note(words.to_pylist())
        return super().encode_words(words)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ByteBpe.load(spark)


def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, tokenizer, any_limits
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(200))) for _ in range(200)
    ]
    texts += [*[None] * 15, *EDGE_CASE_TEXTS, make_random_text(0, 150_000)]
    docs = table(spark, enumerate(texts)).withColumn(
        "n_tokens", tokenizer.count(F.col("text"))
    )
    encoded = encode(docs, tokenizer).withColumn(
        "text", decode(F.col("token_ids"), tokenizer)
    )
    assert sorted(encoded.collect()) == [
        (doc_id, len(ids), ids, text or "")
        for doc_id, (text, ids) in enumerate(zip(texts, brute_force.token_ids(texts)))
    ]


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(spark, tokenizer):
    rng = random.Random(0)
    id_lists = [rng.choices(range(300), k=9) for _ in range(300)]
    id_lists += [list(range(tokenizer.size)), [], [50256, 999_999, 64]]
    df = table(
        spark, enumerate([*id_lists, None, [None, 64]]), "n long, ids array<int>"
    )
    actual = sorted(df.select("n", decode(F.col("ids"), tokenizer)).collect())
    expected = brute_force.load_reference_tokenizer().decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert [text for _, text in actual] == [*expected, "", "a"]


def test_each_distinct_word_is_encoded_once(spark, tokenizer, cramped, tmp_path):
    spy = SpyTokenizer(**vars(tokenizer), calls=CallRecorder(tmp_path))
    encode(
        table(spark, enumerate(["the end, the end.", "the end"] * 20)), spy
    ).collect()
    assert sorted(sum(spy.calls.entries(), [])) == [" end", " the", ",", ".", "the"]


def test_preserves_all_rows_and_passthrough_columns(spark, tokenizer):
    docs = table(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "c")])
    actual = collect_and_check_passthrough(
        encode(with_conflicting_columns(docs, "token_ids"), tokenizer)
    )
    pairs = sorted((row.token_ids, row.doc_id) for row in actual)
    assert pairs == [([64], 1), ([64], 1), ([65], 1), ([66], None)]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert encode(table(spark, []), tokenizer).collect() == []


def test_rejects_tokenizer_that_does_not_encode_words_independently(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
