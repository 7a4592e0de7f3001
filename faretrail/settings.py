"""Collector search parameters and reporting periods."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

LOCAL_ZONE = "Europe/Berlin"
HOME_CURRENCY = "EUR"
HORIZON_DAYS = 70
MAX_DETAIL_LENGTH = 1800


@dataclass(frozen=True)
class SearchRules:
    """Search parameters for one run: travel dates as day offsets, local time window and transfer limit."""

    zone: str = LOCAL_ZONE
    offsets: tuple[int, ...] = tuple(range(1, HORIZON_DAYS + 1, 3))
    first_departure: time = time(8, 0)
    last_arrival: time = time(20, 15)
    max_transfers: int = 3
    debug_route_id: int = 1
    debug_offset: int = 60


@dataclass(frozen=True)
class Period:
    """An inclusive range of local calendar days."""

    first_day: date
    last_day: date
    zone: str = LOCAL_ZONE

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def start(self) -> datetime:
        return datetime.combine(self.first_day, time(0, 0, 0), ZoneInfo(self.zone))

    @property
    def end(self) -> datetime:
        return datetime.combine(self.last_day, time(23, 59, 59), ZoneInfo(self.zone))

    @property
    def utc_days(self) -> list[date]:
        """The UTC dates that overlap the period, which are the store partitions to read."""
        start_date = self.start.astimezone(UTC).date()
        end_date = self.end.astimezone(UTC).date()
        return [
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        ]

    @property
    def label(self) -> str:
        return f"{self.first_day}_{self.last_day}"


DEFAULT_RULES = SearchRules()

# Default reporting and scheduling parameters for the predefined queries.
REPORT_PERIOD = Period(date(2026, 6, 4), date(2026, 7, 5))
REPORT_ROUTE_ID = 1
NEXT_RUN = datetime(2026, 8, 25, 22, 30, tzinfo=UTC)
ARCHIVE_CUTOFF = datetime(2026, 8, 1, tzinfo=ZoneInfo(LOCAL_ZONE))
NEXT_ARCHIVE_CUTOFF = datetime(2026, 9, 1, tzinfo=ZoneInfo(LOCAL_ZONE))
