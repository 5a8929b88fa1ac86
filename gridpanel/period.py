"""Inclusive date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    def holds_date(self, column: str) -> Column:
        """Return a predicate that checks whether a date column falls within the period."""
        return F.expr(
            f"`{column}` >= DATE '{self.first}' AND `{column}` <= DATE '{self.last}'"
        )

    def holds_time(self, column: str) -> Column:
        """Return a predicate that checks whether a timestamp column falls within the period.

        The column is compared directly with literals to allow predicate pushdown.
        """
        return F.expr(
            f"`{column}` >= TIMESTAMP_NTZ '{self.first} 00:00:00' "
            f"AND `{column}` <= TIMESTAMP_NTZ '{self.last} 23:59:59.999999'"
        )

    def months(self) -> Column:
        """Return an array column with the first day of each month that overlaps the period."""
        return F.expr(
            f"sequence(DATE '{self.first.replace(day=1)}', DATE '{self.last}', INTERVAL 1 MONTH)"
        )


STUDY_PERIOD = Period(date(2018, 1, 1), date(2024, 12, 31))
