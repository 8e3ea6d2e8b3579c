"""Table statuses for a pipeline run."""

from collections.abc import Collection

from tillhouse.quality import ERROR

OK = "ok"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"

# These statuses cause downstream models to be skipped, unless blocking is disabled.
BLOCKING_STATUSES = (FAILED, SKIPPED)


def status_from_severities(severities: Collection[str]) -> str:
    """Return a written table's status from the severities of its failed checks or tests."""
    if ERROR in severities:
        return FAILED
    return WARNED if severities else OK
