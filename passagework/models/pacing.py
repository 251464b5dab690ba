"""Adaptive rate limiting for a changing word quota that can only be inferred from quota errors."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from passagework.models.calls import CallPolicy, QuotaExceeded, ModelResponse

_SECONDS_PER_MINUTE = 60


@dataclass
class SimulatedClock:
    """Fake clock for testing policies that advances only on ``sleep``. Each task gets a copy."""

    seconds: float = 0.0

    def now(self) -> float:
        return self.seconds

    def sleep(self, seconds: float) -> None:
        self.seconds += seconds


@dataclass
class CallerState:
    """Per-task limiter state: ``rate`` in words per minute and the next send time, ``free_at``.

    Also tracks successful ``calls``, quota errors (``refusals``) and total seconds ``waited``.
    """

    rate: float
    free_at: float = float("-inf")
    sent_at: float = 0.0
    calls: int = 0
    refusals: int = 0
    waited: float = 0.0


@dataclass(frozen=True)
class AdaptivePolicy(CallPolicy):
    """Token-bucket rate limiter that adapts to the quota. Usable wherever a ``CallPolicy`` is.

    Each call consumes one token per word, and the next call waits for the bucket to refill, up to
    ``backoff_seconds``. The rate starts at ``first_rate`` and doubles with each minute's worth of
    words until the first quota error. After that it grows by a factor of ``growth``, and each
    quota error multiplies it by ``cut``. The rate increases only while it is throttling calls, so
    it cannot grow without bound when the service is slow. ``pause_seconds`` is ignored.
    """

    batch_size: int = 5
    max_attempts: int = 24 * 60
    backoff_seconds: int = _SECONDS_PER_MINUTE
    max_callers: int | None = 1
    rows_per_commit: int = 10_000
    first_rate: float = 1000
    min_rate: float = 100
    growth: float = 1.2
    cut: float = 0.55
    now: Callable[[], float] = time.time

    def __post_init__(self):
        super().__post_init__()
        if not (
            0 < self.cut < 1 < self.growth and 0 < self.min_rate <= self.first_rate
        ):
            raise ValueError("a rate must be positive, rise by growth and fall by cut")

    @cached_property
    def caller(self) -> CallerState:
        """Limiter state for this task. Each task unpickles its own policy, so it is not shared."""
        return CallerState(self.first_rate)

    def call(self, model: Callable, request: Any) -> ModelResponse:
        """Send a text or list of texts under the rate limit, retrying on quota errors."""
        state = self.caller
        texts = [request] if isinstance(request, str) else request
        word_count = sum(len(text.split()) for text in texts)
        for attempt in range(self.max_attempts):
            wait_seconds = max(0.0, state.free_at - self.now())
            self.sleep(wait_seconds)
            state.sent_at, state.waited = self.now(), state.waited + wait_seconds
            try:
                result = model(request)
            except QuotaExceeded:
                state.refusals += 1
                state.rate = max(self.min_rate, state.rate * self.cut)
                state.free_at = self.now() + self.backoff_seconds
                continue
            refill_seconds = min(
                _SECONDS_PER_MINUTE * word_count / state.rate, self.backoff_seconds
            )
            state.calls, state.free_at = state.calls + 1, state.sent_at + refill_seconds
            if state.free_at > self.now():
                state.rate *= (self.growth if state.refusals else 2) ** (
                    refill_seconds / _SECONDS_PER_MINUTE
                )
            return ModelResponse(result, attempt + 1, attempt * self.backoff_seconds)
        return ModelResponse(
            None, self.max_attempts, self.max_attempts * self.backoff_seconds, "quota"
        )
