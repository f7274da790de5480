"""Default reporting parameters.

The warehouse reports as of one cut-off date. Every operator takes its dates,
windows and thresholds as arguments; these are the defaults they fall back to.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Stage labels of the CRM, in funnel order.
OPEN_STAGES = ("1-Discovery", "2-Qualified", "3-Proposal", "4-Negotiation")
WON_STAGE = "5-Closed Won"
LOST_STAGE = "6-Closed Lost"
CLOSING_STAGES = (WON_STAGE, LOST_STAGE)
DEFAULT_STAGE = "1-Discovery"

# Deal types that make up growth pipeline.
NEW_BUSINESS = "New Business"
EXPANSION = "Expansion"
GROWTH_TYPES = (NEW_BUSINESS, EXPANSION)

# Name fragments that mark an internal or test account.
TEST_NAME_FRAGMENTS = ("test", "demo", "do not use", "internal")
# Fragments that must stand as whole words under word matching.
WORD_NAME_FRAGMENTS = ("test", "demo")


@dataclass(frozen=True)
class Defaults:
    as_of: date = date(2026, 6, 30)
    spine_start: date = date(2025, 6, 30)
    periods: tuple = (
        (date(2026, 3, 31), date(2026, 6, 30)),
        (date(2025, 6, 30), date(2026, 6, 30)),
    )
    bookings_window: tuple = (date(2026, 4, 1), date(2026, 6, 30))
    win_rate_window: tuple = (date(2025, 7, 1), date(2026, 6, 30))
    health_month: date = date(2026, 6, 1)
    test_domains: tuple = ("example.test", "corp.example.com")
    pre_months: tuple = (date(2026, 1, 1), date(2026, 2, 1))
    post_months: tuple = (date(2026, 4, 1), date(2026, 5, 1), date(2026, 6, 1))
    reengagement_ratio: float = 0.80
    reengagement_risks: tuple = ("High", "Medium")
    reengagement_days: int = 180
    backtest_months: tuple = (date(2025, 6, 30), date(2025, 12, 31))
    capture_pre: tuple = (date(2026, 3, 1), date(2026, 3, 9))
    capture_incident: tuple = (date(2026, 3, 10), date(2026, 3, 31))
    capture_post: tuple = (date(2026, 4, 1), date(2026, 4, 9))
    engagement_before: tuple = (date(2026, 1, 1), date(2026, 2, 28))
    engagement_after: tuple = (date(2026, 4, 1), date(2026, 6, 30))
    health_coverage_months: int = 12
    max_requests: int = 100
    train_dates: tuple = (
        date(2024, 6, 30), date(2024, 9, 30), date(2024, 12, 31), date(2025, 3, 31),
        date(2025, 6, 30), date(2025, 9, 30), date(2025, 12, 31),
    )
    holdout_date: date = date(2026, 3, 31)
    horizon_days: int = 92
    trials: int = 50_000
    seed: int = 42
    top_k: int = 10
    churn_test_date: date = date(2025, 12, 31)
    churn_days: int = 180
    churn_training_months: int = 12
    refresh_since: str = "usage/2026/06/"
    monitor_window_days: int = 7
    monitor_threshold: float = 0.5
    extra: dict = field(default_factory=dict)


DEFAULTS = Defaults()
