"""Batching, rate limiting, retries and concurrency limits for model calls."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

_UNPACED_ROWS_PER_COMMIT = 100_000_000


class QuotaExceeded(Exception):
    """Raised when a model's quota is exceeded and the request should be retried later."""


@dataclass(frozen=True)
class ModelResponse:
    """The result of one request. ``error`` is set if every attempt failed with a quota error."""

    value: Any
    attempts: int
    waited_seconds: int
    error: str | None = None


@dataclass(frozen=True)
class CallPolicy:
    """Batching, rate limit and retry settings for model calls.

    A job runs at most ``max_callers`` tasks, so it sends at most
    ``max_callers * batch_size / pause_seconds`` texts per second, regardless of cluster size.
    Disable speculative execution for these jobs, as it would launch additional callers.

    Jobs that write to a store or log commit after each caller processes about ``rows_per_commit``
    rows, which bounds the model work lost if the job is interrupted.
    """

    batch_size: int = 32
    pause_seconds: float = 0
    max_attempts: int = 1
    backoff_seconds: int = 0
    max_callers: int | None = None
    rows_per_commit: int = _UNPACED_ROWS_PER_COMMIT
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        for name in ("batch_size", "max_attempts", "max_callers", "rows_per_commit"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")

    def call(self, model: Callable, request: Any) -> ModelResponse:
        """Call ``model``, retrying quota errors. Any other error propagates."""
        for attempt in range(self.max_attempts):
            try:
                value = model(request)
            except QuotaExceeded:
                self.sleep(self.backoff_seconds)
                continue
            if self.pause_seconds:
                self.sleep(self.pause_seconds)
            return ModelResponse(value, attempt + 1, attempt * self.backoff_seconds)
        return ModelResponse(
            None, self.max_attempts, self.max_attempts * self.backoff_seconds, "quota"
        )

    def assign_callers(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``df`` into ``max_callers`` partitions if set, round-robin or by ``keys``."""
        return df.repartition(self.max_callers, *keys) if self.max_callers else df

    def without_waiting(self, max_callers: int) -> "CallPolicy":
        """Return a copy of this policy that never sleeps, for models without a real quota."""
        return replace(
            self,
            max_callers=max_callers,
            rows_per_commit=_UNPACED_ROWS_PER_COMMIT,
            sleep=_no_wait,
        )


def _no_wait(seconds: float) -> None:
    """No-op replacement for ``time.sleep``."""


IN_PROCESS_POLICY = CallPolicy()
RATE_LIMITED_POLICY = CallPolicy(
    batch_size=5,
    pause_seconds=10,
    max_attempts=3,
    backoff_seconds=60,
    max_callers=1,
    rows_per_commit=2000,
)
