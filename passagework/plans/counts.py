"""Logging of job metrics."""

import logging

Counts = dict[str, int]

_logger = logging.getLogger("passagework")


def report(job_name: str, **counts: int) -> Counts:
    """Log a job's counts and return them."""
    _logger.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={count}" for name, count in counts.items()),
    )
    return counts
