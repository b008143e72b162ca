"""Intermediate tables in the cluster's shared folder."""

from loanrisk.sinks import new_folder, stored

__all__ = ["new_folder", "stored"]
