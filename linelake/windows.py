"""The time window processed by a job run."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from linelake.functions.times import DAY, EPOCH, HOUR

DEFAULT_SINCE = "hour-1"

_RELATIVE_TIME_PATTERN = re.compile(r"(hour|day)-([0-9]+)")
_UNITS = {"hour": HOUR, "day": DAY}


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


@dataclass(frozen=True)
class TimeWindow:
    """The half-open UTC interval [start, end)."""

    start: datetime
    end: datetime

    @classmethod
    def between(cls, start: datetime | str, end: datetime | str) -> TimeWindow:
        return cls(as_utc(start), as_utc(end))

    @classmethod
    def since(
        cls, since: str = DEFAULT_SINCE, now: datetime | str | None = None
    ) -> TimeWindow:
        """Build a window of the last N complete UTC hours or days (`hour-N`, `day-N`), or from an ISO timestamp to `now`."""
        now = as_utc(now or datetime.now(UTC))
        try:
            if relative_match := _RELATIVE_TIME_PATTERN.fullmatch(since):
                unit = _UNITS[relative_match[1]]
                end = now - (now - EPOCH) % unit
                return cls(end - int(relative_match[2]) * unit, end)
            return cls(as_utc(since), now)
        except (ValueError, OverflowError):
            raise ValueError(
                f"since must be hour-N, day-N or an ISO-8601 instant, not {since!r}"
            ) from None

    @property
    def is_empty(self) -> bool:
        return self.end <= self.start

    def overlaps(self, start: datetime, duration: timedelta) -> bool:
        return not self.is_empty and start < self.end and self.start - start < duration

    def covers(self, start: datetime, duration: timedelta) -> bool:
        return self.start <= start and self.end - start >= duration
