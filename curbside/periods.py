"""Month and date range types used as job arguments."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as ``yyyy-MM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"Month must be from 1 to 12, not {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> Self:
        year, month = text.split("-")
        return cls(int(year), int(month))

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    def plus(self, months: int) -> "Month":
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month + 1)

    def through(self, last: "Month") -> list["Month"]:
        """Return every month from this one to ``last``, inclusive."""
        if last < self:
            raise ValueError(
                f"The last month {last} lies before the first month {self}"
            )
        num_months = (last.year - self.year) * 12 + last.month - self.month + 1
        return [self.plus(offset) for offset in range(num_months)]


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def of_day(cls, day: date) -> Self:
        return cls(day, day + timedelta(days=1))

    @classmethod
    def of_month(cls, month: Month) -> Self:
        return cls(month.first_day, month.plus(1).first_day)

    @classmethod
    def of_years(cls, first: int, last: int | None = None) -> Self:
        return cls(date(first, 1, 1), date((last or first) + 1, 1, 1))

    @property
    def days(self) -> int:
        return (self.end - self.start).days
