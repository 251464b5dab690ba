"""Check that phrase jobs limit the size of the text batches sent to Python workers."""

import pytest

from passagework.llm.phrase_joining import join_collocations
from passagework.llm.phrase_streams import count_phrases
from tests.support import measure_max_batch_bytes


@pytest.mark.parametrize("job", ["counting", "joining"])
def test_batch_size_is_bounded_for_long_texts(spark, job):
    session = spark.newSession()
    docs = session.range(2000, numPartitions=1).selectExpr(
        "'en' lang", "repeat('a', 8000) text"
    )
    if job == "counting":
        count_phrases(docs.toDF("label", "text"), b".", 2, 1)
    else:
        join_collocations(docs, session.sql("SELECT 'en' lang, 'a b' phrase, 1 rank"))
    assert measure_max_batch_bytes(docs) < 9 << 20
