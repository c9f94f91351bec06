"""Threshold settings for the alert rules."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column


class SpikeTier(NamedTuple):
    """Spike threshold: monthly spend over ``min_spend`` and over ``min_percent`` above its mean."""

    min_spend: int
    min_percent: int


@dataclass(frozen=True)
class RuleSettings:
    """Alert rule thresholds. The defaults define the standard rules.

    Attributes:
        lapse_days: Maximum gap in days between two invoices that raises no alert.
        accrual_days: Maximum number of days billed in advance that raises no alert.
        trailing_days: Lookback for the trailing mean spend, measured between month starts.
        spike_tiers: A month is a large increase if it meets any of these tiers.
        months_required: Consecutive billed months required to classify a vendor as monthly.
        quarters_required: Consecutive billed quarters required to classify a vendor as quarterly.
        whole_calendar: If True, close two coverage gaps that the standard missing-invoice rules
            retain so results stay comparable with earlier alert files. First, the consecutive
            quarters must be in the same year as the missed quarter. Second, a month is monitored
            only if the prior month falls between the vendor's first and last billed months, chosen
            by lexicographic order without zero padding ("2022-10" sorts before "2022-9").
    """

    lapse_days: int = 90
    accrual_days: int = 90
    trailing_days: int = 365
    spike_tiers: tuple[SpikeTier, ...] = (
        SpikeTier(min_spend=10000, min_percent=50),
        SpikeTier(min_spend=1000, min_percent=200),
        SpikeTier(min_spend=100, min_percent=500),
    )
    months_required: int = 4
    quarters_required: int = 2
    whole_calendar: bool = False

    def __post_init__(self) -> None:
        if min(self.lapse_days, self.accrual_days, self.trailing_days) < 0:
            raise ValueError(f"numbers of days cannot be negative: {self}")
        if min(self.months_required, self.quarters_required) < 1:
            raise ValueError(f"at least one billed period must be required: {self}")


@dataclass(frozen=True, eq=False)
class RowSettings:
    """The ``RuleSettings`` fields as column expressions, for thresholds that vary by row."""

    lapse_days: Column
    accrual_days: Column
    trailing_days: Column
    spike_tiers: Column
    months_required: Column
    quarters_required: Column
    whole_calendar: Column


Thresholds = RuleSettings | RowSettings

STANDARD_RULE_SETTINGS = RuleSettings()
WHOLE_CALENDAR_RULE_SETTINGS = RuleSettings(months_required=3, whole_calendar=True)
