"""The learned risk score, trained and applied on the valid landed loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.scoring import TIERED
from loanrisk.operators import learned
from loanrisk.plans.lines import scored_lines
from loanrisk.sinks import shared_work_dir


def learned_risk_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid loan: the tiered score, the learned score and category, and whether it was held out."""
    scored = scored_lines(spark, tables_dir, TIERED)
    settings = learned.TrainingSettings()
    labelled = learned.with_label(scored, F.concat_ws(":", "source_file", "line_no"), settings)
    work = shared_work_dir(spark)
    labelled = labelled.checkpoint(eager=True)
    fitted = learned.fit(labelled, settings)
    learned.save(fitted, f"{work}/loanrisk/learned_risk_score_model")
    predictions = learned.learned_scores(fitted, labelled, TIERED)
    return predictions.select(
        "source_file",
        "line_no",
        "loan_id",
        "customer_id",
        "loan_amount",
        "interest_rate",
        "loan_term",
        "credit_risk_score",
        "risk_category",
        "learned_score",
        "learned_category",
        "held_out",
    )
