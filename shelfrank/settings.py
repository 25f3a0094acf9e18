"""Default business parameters shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

# Default as-of timestamp for point-in-time jobs.
AS_OF = datetime(2024, 1, 28, tzinfo=UTC)

# Implicit feedback weight per event type. Unlisted types carry no weight.
EVENT_WEIGHTS: Mapping[str, int] = {"view": 1, "click": 2, "purchase": 5}

# Inactivity longer than this starts a new user session.
SESSION_GAP = timedelta(hours=6)

# Events delayed by more than this are late: streaming jobs leave them to the backfill.
ALLOWED_LATENESS = timedelta(minutes=10)

# Click attribution window, measured from the recommendation's impression.
CLICK_WINDOW = timedelta(hours=1)


@dataclass(frozen=True)
class RankingParams:
    """Parameters for candidate generation and ranking."""

    weights: Mapping[str, int] = field(default_factory=lambda: dict(EVENT_WEIGHTS))
    session_gap: timedelta = SESSION_GAP
    basket_size: int = 50
    neighbours: int = 20
    affinity_lookback: timedelta = timedelta(days=2)
    trending_lookback: timedelta = timedelta(days=7)
    trending_size: int = 20
    list_size: int = 5

    def __post_init__(self) -> None:
        for name in ("basket_size", "neighbours", "trending_size", "list_size"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("session_gap", "affinity_lookback", "trending_lookback"):
            if getattr(self, name) <= timedelta(0):
                raise ValueError(f"{name} must be positive")


DEFAULT_RANKING = RankingParams()
