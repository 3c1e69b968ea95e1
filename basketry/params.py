"""Run parameters and their defaults.

Every operator takes its parameters as arguments; these are only the defaults
used when a caller gives none.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The four regional feeds, each processed on its own.
REGIONS = ("atlantic", "quebec", "ontario", "west")

# Shopper keys that are not real customers: -1 = sale without a loyalty card,
# 1 = staff or test card.
SENTINEL_CUSTOMERS = (1, -1)

DEFAULT_REGION = "atlantic"
DEFAULT_RUN_DATE = dt.date(2031, 8, 1)
DEFAULT_AS_OF = DEFAULT_RUN_DATE - dt.timedelta(days=1)
# From this day on the raw calendar's fiscal fields are not trusted and are
# re-derived from the day's position in its fiscal year.
DEFAULT_FIX_DT = dt.date(2030, 5, 2)

HISTORY_WEEKS = 116  # 12 active + 104 back-fill weeks of sales kept per run
IN_SCOPE_WEEKS = 104
ACTIVE_WEEKS = 12
NEW_WEEKS = 8
BASKET_WEEKS = 13  # recent window whose basket counts rank hierarchy parents

# Hierarchy levels from the item upward; each adjacent pair is a child/parent edge.
HIERARCHY_LEVELS = (
    "ITEM_SK",
    "ITEM_NO",
    "MASTER_ARTICLE",
    "LVL4_ID",
    "LVL3_ID",
    "LVL2_ID",
    "LVL1_ID",
)


def weeks_before_date(day: dt.date, weeks: int) -> dt.date:
    return day - dt.timedelta(weeks=weeks)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunParams:
    """Parameters of one run of the preprocessing jobs."""

    region: str = DEFAULT_REGION
    as_of: dt.date = DEFAULT_AS_OF
    fix_dt: dt.date = DEFAULT_FIX_DT
    history_weeks: int = HISTORY_WEEKS
    in_scope_weeks: int = IN_SCOPE_WEEKS
    active_weeks: int = ACTIVE_WEEKS
    new_weeks: int = NEW_WEEKS
    basket_weeks: int = BASKET_WEEKS
    sentinels: tuple = field(default=SENTINEL_CUSTOMERS)

    def __post_init__(self):
        object.__setattr__(self, "as_of", as_date(self.as_of))
        object.__setattr__(self, "fix_dt", as_date(self.fix_dt))
        object.__setattr__(self, "region", self.region.lower())

    @classmethod
    def for_run_date(cls, run_date, **kw) -> "RunParams":
        """Parameters for a run on ``run_date``: the data is complete up to the day before."""
        return cls(as_of=as_date(run_date) - dt.timedelta(days=1), **kw)

    def weeks_back(self, weeks: int) -> dt.date:
        return self.as_of - dt.timedelta(weeks=weeks)

    @property
    def history_start(self) -> dt.date:
        return self.weeks_back(self.history_weeks)
