"""Customer id spellings against a Python brute force; the learned score on held-out loans."""

from __future__ import annotations

import collections
import tempfile
import unicodedata

from pyspark.sql import functions as F

from loanrisk.operators import identity, learned
from loanrisk.plans import learned as learned_plan
from loanrisk.plans import lines, quality
from loanrisk.plans.lines import scored_lines


def test_id_variants_brute_force(spark, odd):
    got = {
        r.normal_id: (r.variants, list(r.raw_ids), r.valid_loans)
        for r in quality.customer_id_variants(spark, odd).collect()
    }
    counts = collections.Counter(r.customer_id for r in lines.valid_loan_lines(spark, odd).collect())
    groups = collections.defaultdict(set)
    for raw in counts:
        text = unicodedata.normalize("NFKC", raw).strip()
        normal = text.lstrip("0") or ("0" if text else "")
        groups[normal].add(raw)
    expected = {
        k: (len(v), sorted(v), sum(counts[x] for x in v)) for k, v in groups.items() if k and len(v) >= 2
    }
    assert got == expected


def test_learned_score_held_out(spark, medium):
    predictions = learned_plan.learned_risk_score_model(spark, medium)
    held_out = learned.evaluation(predictions).where("held_out").first()
    assert held_out.loans > 1000
    assert held_out.mean_abs_error < 10
    assert held_out.category_accuracy > 0.9


def test_trees_grow_on_sums_of_all_training_rows(spark, monkeypatch):
    grown_on, fit = [], learned.Pipeline.fit
    monkeypatch.setattr(learned.Pipeline, "fit", lambda self, rows: grown_on.append(rows) or fit(self, rows))
    rows = spark.range(20_000).selectExpr(
        "cast(1000 + id % 997 as double) loan_amount", "if(id % 3 = 0, 6.0, 6.0 + id % 11) interest_rate", "12 + id % 5 loan_term",
        "if(interest_rate <= 6, 800.0, 500.0) label", "id % 5 = 0 held_out",
    )
    fitted = learned.fit(rows, learned.TrainingSettings(max_iter=3, max_depth=2, buckets=8))
    assert grown_on[0].count() < 1000 and grown_on[0].agg(F.sum("loans")).first()[0] == 16_000
    assert fitted.transform(rows).where("abs(raw_prediction - label) > 1").count() == 0


def test_learned_model_round_trip(spark, small):
    scored = scored_lines(spark, small)
    settings = learned.TrainingSettings(max_iter=5, max_depth=3)
    labelled = learned.with_label(scored, F.concat_ws(":", "source_file", "line_no"), settings)
    fitted = learned.fit(labelled, settings)
    path = tempfile.mkdtemp(prefix="loanrisk-model-") + "/model"
    learned.save(fitted, path)
    again = learned.load(path)
    a = learned.learned_scores(fitted, labelled).select("source_file", "line_no", "learned_score")
    b = learned.learned_scores(again, labelled).select("source_file", "line_no", "learned_score")
    assert a.exceptAll(b).count() == 0 and a.count() == labelled.count()


def test_id_normal_forms_on_odd_spellings(spark):
    # made-up customer id spellings for the test
    ids = ["0123", "123", "123 ", "123 ", "１２３", "000", "0", "", "  ", "77", "077"]
    valid = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    got = {r.normal_id: (r.variants, list(r.raw_ids), r.valid_loans) for r in identity.id_variants(valid).collect()}
    assert got == {
        "123": (5, sorted(["0123", "123", "123 ", "123 ", "１２３"]), 5),
        "0": (2, ["0", "000"], 2),
        "77": (2, ["077", "77"], 2),
    }
