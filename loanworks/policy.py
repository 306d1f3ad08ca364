"""Underwriting policy: thresholds, weights, rates and how history is attached.

The defaults are the standard rules. Three switches change how the
pipeline treats repayment history and the bureau score scale:

* ``history``: ``"each"`` keeps one decision row per past loan of the customer;
  ``"worst"`` first reduces history to the worst past loan per customer.
* ``keep_first_time``: when true, applicants without any past loan are decided
  too (history attached by a left join) instead of being dropped.
* ``credit_scale``: ``None`` weights the raw bureau score; a ``(lo, hi)`` pair
  rescales it to 0-100 before weighting.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Policy:
    # Weights of the composite risk score, applied in this order.
    credit_weight: float = 0.35
    income_weight: float = 0.25
    employment_weight: float = 0.20
    assets_weight: float = 0.20

    # Composite score bands: at or above low_risk_min is LOW_RISK,
    # at or above medium_risk_min is MEDIUM_RISK, anything else HIGH_RISK.
    low_risk_min: float = 80.0
    medium_risk_min: float = 60.0

    # Debt-to-income limits for approval (LOW_RISK) and review (MEDIUM_RISK).
    approve_dti_max: float = 0.40
    review_dti_max: float = 0.35

    # Interest rates by risk category.
    low_risk_rate: float = 0.05
    medium_risk_rate: float = 0.07
    high_risk_rate: float = 0.09

    # Income factor: preferred income and minimum tenure in years.
    preferred_income: float = 80000.0
    min_employment_years: float = 1.0

    # Employment factor tenure steps in years.
    senior_employment_years: float = 5.0
    established_employment_years: float = 2.0

    # Bureau bands used by the credit risk level.
    excellent_credit: int = 800
    good_credit: int = 750

    # Pipeline switches.
    history: str = "each"
    keep_first_time: bool = False
    credit_scale: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        if self.history not in ("each", "worst"):
            raise ValueError(f"history must be 'each' or 'worst', not {self.history!r}")
        if self.credit_scale is not None:
            lo, hi = self.credit_scale
            if not hi > lo:
                raise ValueError(f"credit_scale needs lo < hi, got {self.credit_scale!r}")

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)


DEFAULT_POLICY = Policy()
WORST_HISTORY_POLICY = Policy(history="worst")
FIRST_TIME_POLICY = Policy(history="worst", keep_first_time=True)
SCALED_CREDIT_POLICY = Policy(history="worst", credit_scale=(300.0, 850.0))

# Decision labels and risk categories.
APPROVED = "APPROVED"
REVIEW_REQUIRED = "REVIEW_REQUIRED"
REJECTED = "REJECTED"
LOW_RISK = "LOW_RISK"
MEDIUM_RISK = "MEDIUM_RISK"
HIGH_RISK = "HIGH_RISK"

# Employment status labels the income and employment rules test.
FULL_TIME = "Full-time"
SELF_EMPLOYED = "Self-employed"

# Intended employment status values, as the application form offers them.
EMPLOYMENT_LABELS = ("Full-time", "Part-time", "Self-employed", "Unemployed", "Retired", "Contractor")
