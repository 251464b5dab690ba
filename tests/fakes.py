"""Fake models and storage that record their calls and support fault injection."""

import json
import uuid
from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import TaskContext

from passagework.models.calls import QuotaExceeded
from passagework.models.embedders import HashingEmbedder
from passagework.models.pacing import SimulatedClock
from passagework.sources.filesystem import arrow_filesystem


@dataclass(frozen=True)
class CallRecorder:
    """Records calls from Python workers, writing one file per entry."""

    folder: Path

    def note(self, entry) -> None:
        self.folder.mkdir(parents=True, exist_ok=True)
        attempt_id = TaskContext.get().taskAttemptId()
        (self.folder / f"{attempt_id}-{uuid.uuid4().hex}").write_text(json.dumps(entry))

    def entries(self) -> list:
        return [json.loads(path.read_text()) for path in self.folder.glob("*")]

    def tasks(self) -> set[str]:
        return {path.name.partition("-")[0] for path in self.folder.glob("*")}


@dataclass(frozen=True)
class SpyEmbedder:
    """Hashing embedder that records calls and raises if a text contains a trigger word."""

    calls: CallRecorder
    over_quota_on: str | None = None
    crash_on: str | None = None
    width: int = 8
    name = "hashing"

    def __call__(self, texts: list[str]):
        words = " ".join(texts).split()
        if self.crash_on in words:
            raise ConnectionError("the service is down")
        self.calls.note(texts)
        if self.over_quota_on in words:
            raise QuotaExceeded()
        return HashingEmbedder(self.width)(texts)

    def texts(self) -> list[str]:
        return sorted(text for call in self.calls.entries() for text in call)


@dataclass(frozen=True)
class RateLimitedEmbedder:
    """Rejects calls once the per-minute word quota is reached, cycling through ``quotas``."""

    clock: SimulatedClock
    quotas: list[int]
    used: Counter = field(default_factory=Counter)
    name, width = "hashing", 8

    def admit(self, texts: list[str]) -> list[str]:
        minute = int(self.clock.now() // 60)
        if self.used[minute] >= self.quotas[minute % len(self.quotas)]:
            raise QuotaExceeded()
        self.used[minute] += sum(len(text.split()) for text in texts)
        return texts

    def __call__(self, texts: list[str]):
        return HashingEmbedder(self.width)(self.admit(texts))


@dataclass(frozen=True)
class SpyGenerator:
    """Records every prompt and returns a fixed answer. Times out on the ``fail_on`` question."""

    calls: CallRecorder
    fail_on: str = "nothing at all"

    def __call__(self, prompt: str) -> str:
        self.calls.note(prompt)
        if f"Question: {self.fail_on}" in prompt:
            raise TimeoutError("no reply")
        return "See Source 1."


class TaskFailingEmbedder(HashingEmbedder):
    """Fails the first attempt of every task to simulate executor loss."""

    def __call__(self, texts: list[str]):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return super().__call__(texts)


@dataclass(frozen=True)
class FaultyStorage:
    """Local filesystem that records every open and raises for paths containing ``fail_on``."""

    opened: CallRecorder
    fail_on: str = "nothing at all"

    def __call__(self, root: str) -> tuple:
        return self, arrow_filesystem(root)[1]

    def get_file_info(self, target):
        return self._reach(getattr(target, "base_dir", target)).get_file_info(target)

    def open_input_file(self, path: str):
        self.opened.note(Path(path).name)
        return self._reach(path).open_input_file(path)

    def _reach(self, path: str):
        if self.fail_on in path:
            raise OSError("checksum mismatch")
        return arrow_filesystem("file:/")[0]
