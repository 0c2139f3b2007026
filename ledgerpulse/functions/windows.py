"""Time windows over epoch-second columns.

Hourly reports look back over an *open* hour: a run at ``as_of`` counts times
``t`` with ``as_of - 3600 < t < as_of``.  A time that lies exactly on a run
boundary is therefore counted by no run.  :class:`HourlyRuns` describes a
whole series of such runs, ``as_of = first, first + 3600, ..., last``, and
labels each row with the single run whose window holds it, so one pass over the
data computes every hour of a backfill at once.  A single run is the series of
length one.

Calendar reports use half-open UTC periods instead (``d <= t < d + period``);
:class:`Periods` labels rows with their period start.

Both emit plain range predicates as well, so Parquet scans can skip row groups
outside the requested range.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400


def _lit(v: int) -> Column:
    """A BIGINT literal, so epoch seconds never narrow to INT."""
    return F.lit(int(v)).cast("long")


@dataclass(frozen=True)
class HourlyRuns:
    """Runs at ``first, first + step, ..., last``, each over the open window before it."""

    first: int
    last: int
    width: int = HOUR
    step: int = HOUR

    def __post_init__(self) -> None:
        if self.last < self.first or (self.last - self.first) % self.step:
            raise ValueError("last must be first plus a whole number of steps")
        if self.width != self.step:
            raise ValueError("runs must tile time: width must equal step")

    @classmethod
    def single(cls, as_of: int, width: int = HOUR) -> "HourlyRuns":
        return cls(int(as_of), int(as_of), width, width)

    @property
    def run_times(self) -> list[int]:
        return list(range(self.first, self.last + 1, self.step))

    @property
    def is_single(self) -> bool:
        return self.first == self.last

    def in_range(self, c: Column) -> Column:
        """Plain bounds of the union of windows, for scan pushdown."""
        return (c > _lit(self.first - self.width)) & (c < _lit(self.last))

    def run_of(self, c: Column) -> Column:
        """The run time whose open window holds ``c``; NULL if none does."""
        if self.is_single:
            return F.when(self.in_range(c), _lit(self.first))
        rel = c - _lit(self.first)
        j = F.floor(rel / _lit(self.step)).cast("long") + _lit(1)
        on_boundary = F.pmod(rel, _lit(self.step)) == 0
        return F.when(self.in_range(c) & ~on_boundary, _lit(self.first) + j * _lit(self.step))

    def run_time_column(self) -> Column:
        """A column holding every run time; a generator for multi-run spines."""
        if self.is_single:
            return _lit(self.first)
        return F.explode(F.sequence(_lit(self.first), _lit(self.last), _lit(self.step)))


def epoch_day(c: Column) -> Column:
    """UTC calendar date of an epoch-second column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(c / _lit(DAY)).cast("int"))


def in_window(c: Column, as_of: int, width: int = HOUR) -> Column:
    """``as_of - width < c < as_of``; NULL fails."""
    return (c > _lit(int(as_of) - width)) & (c < _lit(int(as_of)))


@dataclass(frozen=True)
class ChosenRuns:
    """Runs at any ``times`` at least an hour apart, each over the open hour before it, for rows of several runs in one pass."""

    times: tuple[int, ...]

    is_single = False

    def in_range(self, c: Column) -> Column:
        return reduce(Column.__or__, [in_window(c, run) for run in self.times])

    def run_of(self, c: Column) -> Column:
        return F.coalesce(*[F.when(in_window(c, run), _lit(run)) for run in self.times])

    def run_time_column(self) -> Column:
        return F.explode(F.array(*map(_lit, self.times)))


def day_start(d: dt.date | str) -> int:
    """Epoch second of 00:00 UTC on day ``d``."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


@dataclass(frozen=True)
class Periods:
    """Half-open periods ``[start + k*step, start + (k+1)*step)`` up to ``end`` (exclusive)."""

    start: int
    end: int
    step: int

    def __post_init__(self) -> None:
        if self.end <= self.start or (self.end - self.start) % self.step:
            raise ValueError("range must hold a whole, non-zero number of periods")

    @classmethod
    def days(cls, first_day: dt.date | str, last_day: dt.date | str) -> "Periods":
        return cls(day_start(first_day), day_start(last_day) + DAY, DAY)

    @classmethod
    def hours(cls, start_hour: int, end_hour: int) -> "Periods":
        return cls(int(start_hour), int(end_hour), HOUR)

    def in_range(self, c: Column) -> Column:
        return (c >= _lit(self.start)) & (c < _lit(self.end))

    def start_of(self, c: Column) -> Column:
        """Start (epoch second) of the period holding ``c``; NULL outside the range."""
        rel = c - _lit(self.start)
        return F.when(self.in_range(c), c - F.pmod(rel, _lit(self.step)))

    # The same labelling interface as HourlyRuns, so windowed metrics accept either.
    is_single = False

    def run_of(self, c: Column) -> Column:
        return self.start_of(c)

    def run_time_column(self) -> Column:
        return self.starts_column()

    def day_of(self, c: Column) -> Column:
        """UTC date of the period holding ``c`` (for daily periods)."""
        return epoch_day(self.start_of(c))

    def starts_column(self) -> Column:
        """A generator column with every period start."""
        return F.explode(F.sequence(_lit(self.start), _lit(self.end - self.step), _lit(self.step)))

    def days_column(self) -> Column:
        return epoch_day(self.starts_column())
