"""Parameters of the two runs of the quarterly recipe.

Training builds features from July to December 2019 for the Q4 roster, with
the Q3 class as history and the Q4 class as target. Scoring builds them from
October 2019 to March 2020 for the Q1 roster, with the Q4 class as history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Calendar months of each quarter, and the first day after it (the quarter's cut-off).
QUARTER_MONTHS = {"Q3": (7, 8, 9), "Q4": (10, 11, 12), "Q1": (1, 2, 3)}
QUARTER_END_DAY = {
    "Q3": dt.datetime(2019, 10, 1),
    "Q4": dt.datetime(2020, 1, 1),
    "Q1": dt.datetime(2020, 4, 1),
}
QUARTERS = ("Q3", "Q4", "Q1")


@dataclass(frozen=True)
class Run:
    name: str
    months: tuple[int, ...]
    roster_quarter: str
    history_quarter: str
    target_quarter: str | None

    @property
    def end_day(self) -> dt.datetime:
        return QUARTER_END_DAY[self.roster_quarter]


TRAINING = Run("training", (7, 8, 9, 10, 11, 12), "Q4", "Q3", "Q4")
SCORING = Run("scoring", (10, 11, 12, 1, 2, 3), "Q1", "Q4", None)
RUNS = (TRAINING, SCORING)
