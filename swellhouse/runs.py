"""Run dates and the windows derived from them. The library never reads the system clock."""

from datetime import date, timedelta
from typing import NamedTuple

HORIZON_DAYS = 7

DEFAULT_AS_OF = date(2025, 3, 30)
DEFAULT_RUN_DATE = date(2025, 3, 31)
DEFAULT_LAST_RUN_DATE = date(2025, 4, 2)


class RunWindow(NamedTuple):
    """Inclusive date range that a daily run requests from the providers."""

    first_date: date
    last_date: date

    @property
    def days(self) -> int:
        return (self.last_date - self.first_date).days + 1


def get_run_window(run_date: date) -> RunWindow:
    """Return the date window for a run. It depends only on the run date, so retries use the same window."""
    return RunWindow(run_date, run_date + timedelta(days=HORIZON_DAYS))
