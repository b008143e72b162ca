"""Structured Streaming versions of the jobs: landed files are processed as they arrive."""

from loanrisk.streaming.landing import (
    current_customers,
    current_distribution,
    quarantine,
    run_landing_streams,
    start_customer_stream,
    start_distribution_stream,
    start_quarantine_stream,
)

__all__ = [
    "current_customers",
    "current_distribution",
    "quarantine",
    "run_landing_streams",
    "start_customer_stream",
    "start_distribution_stream",
    "start_quarantine_stream",
]
