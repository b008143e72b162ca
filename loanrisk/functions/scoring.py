"""Per-loan repayment figures and the credit-score models.

Both models compute ``clamp(trunc(((base + term) - amount) - rate), 300, 850)``
in IEEE doubles, in exactly that order, with

* ``term   = min(term_cap,   n / term_divisor)``
* ``amount = min(amount_cap, a / amount_divisor)``
* ``rate   = min(rate_cap,   r * rate_multiplier)``

where ``a`` is the principal, ``r`` the yearly rate in percent and ``n`` the
term in months.  The base may depend on the rate through tiers.  The tiered
model is the deployed one; the flat model is the original local-run model,
kept for comparison (it labels nearly every loan High Risk).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_RISK = "Low Risk"
MEDIUM_RISK = "Medium Risk"
HIGH_RISK = "High Risk"
RISK_CATEGORIES = (LOW_RISK, MEDIUM_RISK, HIGH_RISK)


@dataclass(frozen=True)
class ScoringModel:
    """Parameters of a credit-score model; see the module docstring."""

    name: str
    # (inclusive upper bound on the rate, base score) pairs, in rising rate order.
    rate_tiers: tuple[tuple[float, float], ...]
    default_base: float
    term_divisor: float
    term_cap: float
    amount_divisor: float
    amount_cap: float
    rate_multiplier: float
    rate_cap: float
    min_score: int = 300
    max_score: int = 850
    low_risk_from: int = 750
    medium_risk_from: int = 650
    collateral_factor: float = 1.25

    def base(self, rate: Column) -> Column:
        expr = None
        for upper, base in self.rate_tiers:
            cond = rate <= F.lit(upper)
            expr = F.when(cond, F.lit(base)) if expr is None else expr.when(cond, F.lit(base))
        if expr is None:
            return F.lit(self.default_base)
        return expr.otherwise(F.lit(self.default_base))

    def raw_score(self, amount: Column, rate: Column, term: Column) -> Column:
        term_factor = F.least(F.lit(self.term_cap), term.cast("double") / F.lit(self.term_divisor))
        amount_factor = F.least(F.lit(self.amount_cap), amount / F.lit(self.amount_divisor))
        rate_factor = F.least(F.lit(self.rate_cap), rate * F.lit(self.rate_multiplier))
        return ((self.base(rate) + term_factor) - amount_factor) - rate_factor

    def score(self, amount: Column, rate: Column, term: Column) -> Column:
        """Truncated toward zero and clamped; clamping first keeps the cast in range."""
        raw = self.raw_score(amount, rate, term)
        clamped = F.least(F.greatest(raw, F.lit(float(self.min_score))), F.lit(float(self.max_score)))
        return clamped.cast("bigint")

    def category(self, score: Column) -> Column:
        return (
            F.when(score >= F.lit(self.low_risk_from), F.lit(LOW_RISK))
            .when(score >= F.lit(self.medium_risk_from), F.lit(MEDIUM_RISK))
            .otherwise(F.lit(HIGH_RISK))
        )


# Deployed model: base 780 for rates up to 6, 700 up to 10, else 600;
# term adds min(30, n/3); amount takes min(50, a/2000); rate takes min(150, r*12).
TIERED = ScoringModel(
    name="tiered",
    rate_tiers=((6.0, 780.0), (10.0, 700.0)),
    default_base=600.0,
    term_divisor=3.0,
    term_cap=30.0,
    amount_divisor=2000.0,
    amount_cap=50.0,
    rate_multiplier=12.0,
    rate_cap=150.0,
)

# Original local-run model: base 600; term adds min(50, n/2);
# amount takes min(100, a/1000); rate takes min(100, r*10).
FLAT = ScoringModel(
    name="flat",
    rate_tiers=(),
    default_base=600.0,
    term_divisor=2.0,
    term_cap=50.0,
    amount_divisor=1000.0,
    amount_cap=100.0,
    rate_multiplier=10.0,
    rate_cap=100.0,
)

MODELS = {TIERED.name: TIERED, FLAT.name: FLAT}


def total_repayment(amount: Column, rate: Column, term: Column) -> Column:
    """Simple interest, not amortised: ``a * (1 + (r / 100) * (n / 12))``."""
    return amount * (F.lit(1.0) + (rate / F.lit(100.0)) * (term.cast("double") / F.lit(12.0)))


def monthly_payment(repayment: Column, term: Column) -> Column:
    return F.try_divide(repayment, term.cast("double"))


def dti_ratio(monthly: Column, amount: Column) -> Column:
    """Simplified payment ratio ``monthly / (a / 100)``; uses no income."""
    return F.try_divide(monthly, amount / F.lit(100.0))
