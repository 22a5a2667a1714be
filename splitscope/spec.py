"""Experiment specification shared by every operator.

An :class:`ExperimentSpec` names the columns of the visit log, the two arm
labels, the page each arm must be served, the ordering that picks a user's
first visit, and the decision thresholds.  The defaults describe a
landing-page test with arms ``control``/``treatment`` served
``old_page``/``new_page``, keyed per experiment.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction


@dataclass(frozen=True)
class ExperimentSpec:
    # visit log columns
    experiment: str = "experiment_id"
    user: str = "user_id"
    visit_id: str = "visit_id"
    ts: str = "timestamp"
    arm: str = "group_name"
    page: str = "landing_page"
    outcome: str = "converted"
    received: str = "received_at"

    # arm labels and the page each arm is meant to see
    control: str = "control"
    treatment: str = "treatment"
    control_page: str = "old_page"
    treatment_page: str = "new_page"

    # ranking of a user's visits after the timestamp: the visit id, then the
    # remaining payload columns, all ascending with NULLs first
    tie_break: tuple[str, ...] = ("visit_id", "group_name", "landing_page", "converted")

    # two-sided critical values with their verdicts, strongest first
    critical_values: tuple[tuple[float, str], ...] = (
        (2.576, "Significant at 99% confidence (p < 0.01)"),
        (1.960, "Significant at 95% confidence (p < 0.05)"),
        (1.645, "Significant at 90% confidence (p < 0.10)"),
    )
    not_significant: str = "Not statistically significant — do not ship"

    # normal-approximation check: conversions and non-conversions per arm
    min_sample_count: int = 5

    # ship tiers compare the exact absolute lift with these fractions
    ship_threshold: Fraction = Fraction(5, 1000)
    borderline_threshold: Fraction = Fraction(1, 1000)

    # revenue projection
    monthly_visitors: int = 1_000_000
    revenue_per_conversion: int = 50

    keys: tuple[str, ...] = field(default=())

    @property
    def partition_keys(self) -> tuple[str, ...]:
        """Columns that separate one experiment from another."""
        return (self.experiment,) + tuple(self.keys)

    @property
    def unit_keys(self) -> tuple[str, ...]:
        """Columns that identify one experiment unit (a user in an experiment)."""
        return self.partition_keys + (self.user,)

    @property
    def rank_columns(self) -> tuple[str, ...]:
        """Columns ordering a user's visits; the first row is their cohort visit."""
        return (self.ts,) + tuple(self.tie_break)


DEFAULT_SPEC = ExperimentSpec()
