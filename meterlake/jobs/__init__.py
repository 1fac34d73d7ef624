"""Batch jobs that apply plans to lake tables and log each step. All jobs are idempotent."""


class CheckFailedError(RuntimeError):
    """Raised when a job's reconciliation or integrity check fails."""
