"""Helpers for optional model dependencies."""

import functools
import importlib
from contextlib import contextmanager
from types import ModuleType

from passagework.models.calls import QuotaExceeded

_TOO_MANY_REQUESTS = 429


def import_optional_dependency(module: str, package: str) -> ModuleType:
    """Import ``module``. Models call this on construction to fail fast if it is missing."""
    try:
        return importlib.import_module(module)
    except ImportError as error:
        raise ImportError(
            f"this model needs the package {package!r} on every machine"
        ) from error


@functools.cache
def genai_client():
    """Return this worker's cached Google Gen AI client. Credentials are resolved automatically."""
    return import_optional_dependency("google.genai", "google-genai").Client()


@contextmanager
def genai_quota():
    """Re-raise Google Gen AI rate-limit errors as ``QuotaExceeded``."""
    try:
        yield
    except import_optional_dependency(
        "google.genai.errors", "google-genai"
    ).APIError as error:
        if error.code == _TOO_MANY_REQUESTS:
            raise QuotaExceeded(str(error)) from error
        raise
