"""Answers to standing queries, cached with their evidence and regenerated only when it changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from passagework.frames import materialize
from passagework.functions import prompts
from passagework.joins import KeyedBatch
from passagework.operators.answering import OFFLINE_ANSWERER, Answerer, with_hits
from passagework.operators.search import PASSAGE_COLUMNS, nearest_passages
from passagework.plans.asking import AnswerRun
from passagework.plans.counts import Counts, report
from passagework.schemas import (
    QUESTION_SCHEMA,
    STORE_ROW_SCHEMA,
    STORE_EMBEDDING_DIM,
    STRING,
    TIMESTAMP,
    struct,
)
from passagework.sources.tables import FolderTable

_EVIDENCE_TYPE = ArrayType(
    struct(**{name: STORE_ROW_SCHEMA[name].dataType for name in PASSAGE_COLUMNS})
)
_SAVED_ANSWER_SCHEMA = struct(
    QUESTION_SCHEMA, evidence=_EVIDENCE_TYPE, answer=STRING, answered_at=TIMESTAMP
)
_REFRESH_COLUMNS = ["refreshed", "gained", "lost", "best_distance", "context"]


class StandingAnswers:
    """A table of questions in ``folder``, each with its ``answer`` and supporting ``evidence``.

    Each row also records the result of the last refresh: whether the answer was ``refreshed``, how
    many passages its evidence ``gained`` and ``lost``, and its ``best_distance`` and ``context``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 5,
        width: int = STORE_EMBEDDING_DIM,
    ):
        self.table = FolderTable(spark, f"{folder}/answers", _SAVED_ANSWER_SCHEMA)
        self.log_folder = f"{folder}/log"
        self._k, self._width = k, width

    def add(self, questions: DataFrame) -> int:
        """Append the questions with a new ``query_id``. The next refresh answers them."""
        unique_questions = questions.select(QUESTION_SCHEMA.names).dropDuplicates(
            ["query_id"]
        )
        return self.table.append(
            KeyedBatch.of(unique_questions, ["query_id"]).new_to(self.table.read())
        )

    def refresh(
        self, store_rows: DataFrame, answerer: Answerer = OFFLINE_ANSWERER
    ) -> Counts:
        """Rerun retrieval, then answer and log the questions whose hits changed in content or order.

        Score-only changes are ignored. New answers are committed in batches to limit the work lost
        on interruption. A question whose call fails keeps its old answer and is retried next time.
        """
        saved_answers = self.table.read().select(_SAVED_ANSWER_SCHEMA.names)
        answers_with_hits = with_hits(
            saved_answers,
            nearest_passages(saved_answers, store_rows, self._k, self._width),
        )
        new_evidence = F.transform("hits", _to_passage_struct)
        old_evidence = F.coalesce("evidence", F.array())
        compared = materialize(
            answers_with_hits.select(
                "*",
                F.lit(False).alias("refreshed"),
                _array_difference_size(new_evidence, old_evidence).alias("gained"),
                _array_difference_size(old_evidence, new_evidence).alias("lost"),
                F.get("hits.distance", 0).alias("best_distance"),
                prompts.context(F.col("hits")).alias("context"),
            )
        )
        total_count = self.table.overwrite(
            compared.drop("hits").repartitionByRange("query_id")
        )
        outdated = compared.filter(~new_evidence.eqNullSafe(F.col("evidence"))).drop(
            "answer", "answered_at"
        )
        run = AnswerRun(outdated, answerer, log_folder=self.log_folder)
        for batch_result in run:
            answered = batch_result.rows.filter(F.col("error").isNull())
            answered = answered.withColumns(
                {"evidence": new_evidence, "refreshed": F.lit(True)}
            )
            updates = KeyedBatch.of(
                answered.select(*_SAVED_ANSWER_SCHEMA.names, *_REFRESH_COLUMNS),
                ["query_id"],
            )
            self.table.replace(updates, updates.rows)
        return report(
            "refresh", unchanged=total_count - sum(run.counts.values()), **run.counts
        )


def _to_passage_struct(hit: Column) -> Column:
    return F.struct(*(hit[name].alias(name) for name in PASSAGE_COLUMNS))


def _array_difference_size(left: Column, right: Column) -> Column:
    return F.size(F.array_except(left, right))
