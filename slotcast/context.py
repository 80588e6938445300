"""Run context: one injected clock reading plus the day offset and version tag.

Every job derives its time stamps from a single ``as_of`` so a run can never straddle midnight.
``T`` is ``as_of`` shifted by ``day`` whole days with the time of day kept; ``D`` is its date.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta

DEFAULT_AS_OF = datetime(2024, 2, 15, 9, 5, 32)
DEFAULT_STB_VER = "v532"
# Policy documents carry this polling interval, as a string.
POLLING_TIME = "4"
# Prompt kind of channel-specific prompts.
CHANNEL_NUDGE_ID = "14"
POLICY_SNAPSHOT_NAME = "index-nudge-policy-v532"
DEVICE_SNAPSHOT_NAME = "index-nudge-stb-info"


def parse_as_of(value: datetime | str | None) -> datetime:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


@dataclass(frozen=True)
class RunContext:
    as_of: datetime = DEFAULT_AS_OF
    day: int = 1
    stb_ver: str = DEFAULT_STB_VER

    @classmethod
    def of(cls, as_of=None, day: int = 1, stb_ver: str = DEFAULT_STB_VER) -> "RunContext":
        return cls(parse_as_of(as_of), int(day), stb_ver)

    @property
    def target(self) -> datetime:
        return self.as_of + timedelta(days=self.day)

    @property
    def t(self) -> str:
        """Target instant as ``yyyyMMddHHmmss``."""
        return self.target.strftime("%Y%m%d%H%M%S")

    @property
    def d8(self) -> str:
        """Target date as ``yyyyMMdd``; also the history ``save_date``."""
        return self.target.strftime("%Y%m%d")

    @property
    def day_start(self) -> str:
        return self.d8 + "000000"

    @property
    def day_end(self) -> str:
        return self.d8 + "235959"

    @property
    def save_date(self) -> str:
        return self.d8

    @property
    def log_time(self) -> str:
        return self.target.strftime("%Y.%m.%d")

    @property
    def version_stamp(self) -> str:
        """Unshifted clock as ``yyyy.MM.dd.HHmmss``: snapshot version suffix and ``service_day``."""
        return self.as_of.strftime("%Y.%m.%d.%H%M%S")

    @property
    def iso_timestamp(self) -> str:
        return self.as_of.strftime("%Y-%m-%dT%H:%M:%S")

    def shifted(self, hours: float = 0, days: int = 0) -> "RunContext":
        return RunContext(self.as_of + timedelta(hours=hours, days=days), self.day, self.stb_ver)


DEFAULT_RANGE_FIRST = date(2024, 1, 1)
DEFAULT_RANGE_LAST = date(2024, 3, 31)
DEFAULT_TIME_OF_DAY = time(9, 5, 32)


def _as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def _as_time(value) -> time:
    if isinstance(value, time):
        return value
    return time.fromisoformat(str(value))


@dataclass(frozen=True)
class DateRange:
    """Dates ``first`` to ``last`` inclusive; each is run as ``as_of = date at time_of_day``, day 0."""

    first: date = DEFAULT_RANGE_FIRST
    last: date = DEFAULT_RANGE_LAST
    time_of_day: time = DEFAULT_TIME_OF_DAY
    stb_ver: str = field(default=DEFAULT_STB_VER)

    @classmethod
    def of(cls, first=None, last=None, time_of_day=None, stb_ver: str = DEFAULT_STB_VER) -> "DateRange":
        return cls(
            _as_date(first) if first is not None else DEFAULT_RANGE_FIRST,
            _as_date(last) if last is not None else DEFAULT_RANGE_LAST,
            _as_time(time_of_day) if time_of_day is not None else DEFAULT_TIME_OF_DAY,
            stb_ver,
        )

    def dates(self) -> list[date]:
        if self.last < self.first:
            return []
        n = (self.last - self.first).days + 1
        return [self.first + timedelta(days=i) for i in range(n)]

    def d8_list(self) -> list[str]:
        return [d.strftime("%Y%m%d") for d in self.dates()]

    @property
    def hms(self) -> str:
        return self.time_of_day.strftime("%H%M%S")

    def contexts(self) -> list[RunContext]:
        return [RunContext(datetime.combine(d, self.time_of_day), 0, self.stb_ver) for d in self.dates()]
