"""Loan-portfolio risk analytics on Spark.

Landed loan CSV lines (or typed loan records) are parsed, validated, scored
under a configurable credit-score model and rolled up into per-customer
exposure and risk summaries, then reported by risk category.  Every step is a
``DataFrame -> DataFrame`` or ``Column -> Column`` function built from Spark's
own expressions, so plans stay inside the JVM and scale with the cluster.
"""

from loanrisk.functions.scoring import FLAT, TIERED, ScoringModel

__all__ = ["FLAT", "TIERED", "ScoringModel"]
