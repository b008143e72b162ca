"""Readers for landed loan lines, the landing manifest, typed records and risk profiles."""

from loanrisk.sources.tables import (
    read_landing_files,
    read_loan_lines,
    read_loan_outcomes,
    read_loan_records,
    read_risk_profiles,
    table_path,
)
from loanrisk.sources.text_files import read_text_lines

__all__ = [
    "read_landing_files",
    "read_loan_lines",
    "read_loan_outcomes",
    "read_loan_records",
    "read_risk_profiles",
    "read_text_lines",
    "table_path",
]
