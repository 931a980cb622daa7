"""Sets of hours for a run to process. All hours are naive datetimes in UTC."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, time, timedelta, timezone

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = 24
EPOCH = datetime(1970, 1, 1)

_HOUR_CEIL_OFFSET = HOUR - timedelta.resolution
# Half-open bounds of the supported datetime range, in hours since the epoch.
_FIRST = (datetime.min - EPOCH) // HOUR
_END = (datetime.max - EPOCH) // HOUR + 1


def to_utc_hour(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to UTC and truncate it to the hour. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc)
    return moment.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def midnight(day: date) -> datetime:
    """Return 00:00 on the day of the given date or datetime."""
    return datetime.combine(day, time(0))


def last_hour_of_day(day: date) -> datetime:
    """Return 23:00 on the day of the given date or datetime."""
    return datetime.combine(day, time(HOURS_PER_DAY - 1))


class Hours(Sequence[datetime]):
    """A sorted set of hours, which may have gaps. Stored as ranges, so long spans use no extra memory.

    For any job with an ``hours`` parameter, ``None`` selects all data and an empty set selects none.
    """

    def __init__(self, hours: Iterable[datetime | str] = ()):
        self._ranges = _merge_ranges(
            (epoch_hour, epoch_hour + 1) for epoch_hour in map(_to_epoch_hour, hours)
        )

    @classmethod
    def _of_ranges(cls, ranges: Iterable[tuple[int, int]]) -> Hours:
        hours = cls()
        hours._ranges = _merge_ranges(ranges)
        return hours

    @classmethod
    def between(
        cls, first: datetime | str, last: datetime | str | None = None
    ) -> Hours:
        """Return the hours from ``first`` to ``last`` inclusive. ``last`` defaults to ``first``."""
        return cls._of_ranges(
            [(_to_epoch_hour(first), _to_epoch_hour(last or first) + 1)]
        )

    @classmethod
    def between_days(cls, first: date, last: date | None = None) -> Hours:
        """Return all hours of the days from ``first`` to ``last`` inclusive. ``last`` defaults to ``first``."""
        return cls.between(midnight(first), last_hour_of_day(last or first))

    @classmethod
    def of_days(cls, days: Iterable[date]) -> Hours:
        """Return all hours of the given days, which need not be consecutive."""
        return cls(map(midnight, days)).padded(after=HOURS_PER_DAY - 1)

    @classmethod
    def of_periods(cls, periods: Sequence[date]) -> Hours:
        """Build a set from either hours (datetimes) or whole days (dates)."""
        return (
            cls(periods)
            if all(isinstance(period, datetime) for period in periods)
            else cls.of_days(periods)
        )

    def __len__(self) -> int:
        return sum(stop - start for start, stop in self._ranges)

    def __iter__(self) -> Iterator[datetime]:
        return (
            _from_epoch_hour(epoch_hour)
            for bounds in self._ranges
            for epoch_hour in range(*bounds)
        )

    def __getitem__(self, index):
        return tuple(self)[index]

    def __contains__(self, hour: datetime | str) -> bool:
        epoch_hour = _to_epoch_hour(hour)
        return any(start <= epoch_hour < stop for start, stop in self._ranges)

    def __eq__(self, other: object) -> bool:
        return (
            self._ranges == other._ranges
            if isinstance(other, Hours)
            else tuple(self) == other
        )

    def __or__(self, other: Hours) -> Hours:
        return self._of_ranges(self._ranges + other._ranges)

    def __and__(self, other: Hours) -> Hours:
        return self.without(other._complement())

    def __repr__(self) -> str:
        return f"Hours({', '.join(f'{_from_epoch_hour(start)}..{_from_epoch_hour(stop - 1)}' for start, stop in self._ranges)})"

    @property
    def first(self) -> datetime:
        return _from_epoch_hour(self._ranges[0][0])

    @property
    def last(self) -> datetime:
        return _from_epoch_hour(self._ranges[-1][1] - 1)

    @property
    def days(self) -> list[date]:
        """The distinct dates of these hours, in ascending order."""
        day_ranges = (
            range(start, stop, HOURS_PER_DAY)
            for start, stop in self.since_midnight()._ranges
        )
        return [
            _from_epoch_hour(epoch_hour).date()
            for day_starts in day_ranges
            for epoch_hour in day_starts
        ]

    def after(self, hour: datetime | None) -> Hours:
        """Return the hours strictly after ``hour``, or all hours if it is ``None``."""
        return self if hour is None else self.without(Hours.between(datetime.min, hour))

    def through(self, hour: datetime) -> Hours:
        """Return the hours up to and including ``hour``."""
        return self & Hours.between(datetime.min, hour)

    def without(self, excluded: Iterable[datetime]) -> Hours:
        """Return the hours that are not in ``excluded`` (set difference)."""
        return (
            self._complement()
            | (excluded if isinstance(excluded, Hours) else Hours(excluded))
        )._complement()

    def padded(self, before: int = 0, after: int = 0) -> Hours:
        """Extend each range by ``before`` and ``after`` hours, clamped to the supported datetime range."""
        return self._of_ranges(
            (max(start - before, _FIRST), min(stop + after, _END))
            for start, stop in self._ranges
        )

    def since_midnight(self) -> Hours:
        """Extend each range back to the start of its first day."""
        return self._of_ranges(
            (start - start % HOURS_PER_DAY, stop) for start, stop in self._ranges
        )

    def cover(self, column: str) -> str:
        """Build a SQL predicate matching rows whose ``TIMESTAMP_NTZ`` ``column`` falls within these hours."""
        predicates = [
            f"{column} BETWEEN TIMESTAMP_NTZ '{_from_epoch_hour(start)}' AND TIMESTAMP_NTZ '{_from_epoch_hour(stop - 1) + _HOUR_CEIL_OFFSET}'"
            for start, stop in self._ranges
        ]
        return f"({' OR '.join(predicates) or 'false'})"

    def _complement(self) -> Hours:
        bounds = [_FIRST, *(bound for pair in self._ranges for bound in pair), _END]
        return self._of_ranges(zip(bounds[::2], bounds[1::2]))


def _to_epoch_hour(moment: datetime | str) -> int:
    return (to_utc_hour(moment) - EPOCH) // HOUR


def _from_epoch_hour(epoch_hour: int) -> datetime:
    return EPOCH + epoch_hour * HOUR


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open epoch-hour ranges, dropping empty ones and merging those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(pair for pair in ranges if pair[0] < pair[1]):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged
