"""Domain model shared by all jobs: measures, periods and measurement campaigns."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from enum import Enum

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Names used by the sensor platform and in the hourly tables, in column order.
POLLUTANTS = ("CO", "NO", "NO2", "O3", "PM10", "PM100", "PM25")
WEATHER = ("TA", "RH", "PA")
MEASURES = POLLUTANTS + WEATHER
CARS = "traffic_pkw_total"
SPEED = "traffic_pkw_avg_speed"
TRAFFIC_COLUMNS = (CARS, SPEED)
PARAMETER_SUFFIX = "_PT10S"
CAR_VEHICLE_TYPE = "Car"
ENVIRONMENT_PREFIX = "sensordata_environment_"
TRAFFIC_PREFIX = "sensordata_traffic_"
MISSPELT_TRAFFIC_PREFIX = "sensordata_traffix_"

ENVIRONMENT = "environment"
TRAFFIC = "traffic"

# A reading belongs to a site if it is within this many degrees of the centre on both axes.
BOX_HALF_WIDTH = 0.0003

# NO2 above this level counts as high.
HIGH_NO2_THRESHOLD = 40.0


@dataclass(frozen=True)
class Period:
    """An inclusive date range in wall-clock time, divided into time slots of length `step`."""

    first_day: date
    last_day: date
    step: timedelta = HOUR

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"period ends on {self.last_day}, before its start {self.first_day}"
            )
        if self.step <= timedelta(0) or self.step.microseconds or DAY % self.step:
            raise ValueError(
                f"step must be whole seconds that divide a day, not {self.step}"
            )

    @classmethod
    def week(cls, first_day: date, step: timedelta = HOUR) -> Period:
        """Create a seven-day period starting on `first_day`."""
        return cls(first_day, first_day + WEEK - DAY, step)

    @property
    def start(self) -> datetime:
        """The start timestamp of the period."""
        return datetime.combine(self.first_day, time())

    @property
    def days(self) -> list[date]:
        """All dates in the period."""
        return [
            self.first_day + n * DAY
            for n in range((self.last_day - self.first_day).days + 1)
        ]

    @property
    def slots(self) -> int:
        """The number of slots in the period, e.g. 168 for a week of hourly slots."""
        return (self.last_day + DAY - self.first_day) // self.step


class TrafficRules(Enum):
    """Rules for aggregating a counter file into an hourly table.

    SPARSE outputs the hours with traffic, even outside the period, and fails on malformed numbers.
    DENSE outputs exactly the hours of the period, skips malformed numbers and rounds the speed.
    """

    SPARSE = "sparse"
    DENSE = "dense"


class JoinRules(Enum):
    """Rules for validating and joining two hourly tables.

    STRICT infers each table's date order, rejects duplicate hours and keeps all extra columns.
    COLLAPSING parses dates month first, merges duplicate hours before counting the result, and
    keeps only the numeric extra columns of the environment table.
    """

    STRICT = "strict"
    COLLAPSING = "collapsing"


@dataclass(frozen=True)
class Campaign:
    """A measurement period, the files expected from every feed, and their processing rules."""

    period: Period
    slices: tuple[str, ...]
    traffic_rules: TrafficRules = TrafficRules.DENSE
    join_rules: JoinRules = JoinRules.COLLAPSING
    environment_prefix: str = ENVIRONMENT_PREFIX
    traffic_prefix: str = TRAFFIC_PREFIX

    def __post_init__(self) -> None:
        if not self.slices or len(set(self.slices)) < len(self.slices):
            raise ValueError(
                f"a campaign needs one or more distinct slices, not {self.slices}"
            )

    @property
    def environment_files(self) -> list[str]:
        """The names of a feed's environment files, one per day and time slice."""
        return [
            f"{self.environment_prefix}{day}_{time_slice}.json"
            for day in self.period.days
            for time_slice in self.slices
        ]

    @property
    def traffic_file(self) -> str:
        """The name of a feed's single traffic counter file."""
        return (
            f"{self.traffic_prefix}{self.period.first_day}_{self.period.last_day}.json"
        )

    @property
    def files(self) -> list[str]:
        """The names of all files that a feed must deliver."""
        return [*self.environment_files, self.traffic_file]

    def later(self, num_periods: int) -> Campaign:
        """Return a copy of the campaign shifted forward by `num_periods` times its duration."""
        shift = len(self.period.days) * num_periods * DAY
        period = Period(
            self.period.first_day + shift,
            self.period.last_day + shift,
            self.period.step,
        )
        return replace(self, period=period)


SEPTEMBER = Campaign(
    period=Period.week(date(2025, 9, 8)),
    slices=("00-12", "12-00"),
    traffic_rules=TrafficRules.SPARSE,
    join_rules=JoinRules.STRICT,
    traffic_prefix=MISSPELT_TRAFFIC_PREFIX,
)
DECEMBER = Campaign(
    period=Period.week(date(2025, 12, 6)), slices=("00-08", "08-16", "16-00")
)
CAMPAIGNS = (SEPTEMBER, DECEMBER)

# The week whose records are stored unpacked in the env_readings and traffic_samples tables.
ARCHIVE_WEEK = Period.week(date(2025, 10, 20))
