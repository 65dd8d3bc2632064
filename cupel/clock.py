"""Run timestamp helpers. Each run resolves its timestamp once and passes it to every step for consistency."""

from datetime import datetime, timezone

# Fixed default that makes jobs called without ``as_of`` reproducible.
DEFAULT_RUN_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)


def run_clock(as_of: datetime | str | None = None) -> datetime:
    """Return ``as_of`` as a UTC datetime, defaulting to now. Naive timestamps are treated as UTC."""
    if as_of is None:
        return datetime.now(timezone.utc)
    run_time = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return (
        run_time.astimezone(timezone.utc)
        if run_time.tzinfo
        else run_time.replace(tzinfo=timezone.utc)
    )


def get_month_starts(as_of: datetime, count: int) -> list[datetime]:
    """Return the last ``count`` UTC month starts at or before ``as_of``, oldest first."""
    run_time = run_clock(as_of)
    last_index = run_time.year * 12 + run_time.month - 1
    months = (
        divmod(index, 12) for index in range(last_index - count + 1, last_index + 1)
    )
    return [datetime(year, month + 1, 1, tzinfo=timezone.utc) for year, month in months]
