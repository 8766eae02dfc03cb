"""Run configuration and the run calendar.

Every rule constant of the nightly capacity job lives in :class:`RunConfig`.
Nothing in the library reads the wall clock: the run instant ``as_of`` is a
field, and every date bound is derived from it by :class:`RunCalendar`.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
from dataclasses import dataclass, field

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def clock_micros(hours: int, minutes: int = 0, seconds: int = 0) -> int:
    """Microseconds since midnight of a wall-clock time."""
    return ((hours * 60 + minutes) * 60 + seconds) * MICROS_PER_SECOND


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings of the duration model.

    ``max_depth`` 6 allows at most 64 leaves, the nearest depth-wise match to
    a 63-leaf tree. ``patience`` is the number of rounds without a holdout
    improvement after which boosting stops.
    """

    step_size: float = 0.03
    max_rounds: int = 3000
    patience: int = 100
    max_depth: int = 6
    min_instances_per_node: int = 10
    min_info_gain: float = 0.0
    max_bins: int = 255
    seed: int = 42
    # Rounds fitted per attempt; the fit is extended until patience runs out.
    chunk_rounds: int = 400


# Full-budget settings: learning rate 0.03, up to 3000 rounds, patience 100.
STANDARD_BOOSTING = BoostingParams()

# Faster preset for interactive and scheduled runs on one machine: a larger
# step reaches the holdout optimum in far fewer rounds. Same stopping rule.
FAST_BOOSTING = BoostingParams(step_size=0.3, chunk_rounds=112)


# Fields of a configuration that are no rules of the kept tables: the run's dates and the model's settings.
NOT_RULES = ("as_of", "departure_dates", "holdout_fraction", "holdout_seed", "boosting", "forest_trees")


@dataclass(frozen=True)
class RunConfig:
    """Constants of one nightly run. Defaults are the production rules."""

    # Run instant, naive UTC.
    as_of: dt.datetime = dt.datetime(2024, 6, 3, 3, 10, 0)
    # Local time is a fixed offset from UTC (KST, no daylight saving).
    utc_offset_hours: int = 9
    # Look-back of the shift jobs: local departure dates from the UTC date of
    # as_of minus this many days, up to that date (91 dates).
    lookback_days: int = 90
    # Explicit local departure dates (first, last) replacing the look-back,
    # for jobs that process chosen days of history.
    departure_dates: tuple[dt.date, dt.date] | None = None

    # Local clock windows, in microseconds since local midnight; inclusive.
    training_departure_window: tuple[int, int] = (clock_micros(17), clock_micros(20))
    availability_departure_window: tuple[int, int] = (clock_micros(17), clock_micros(21))
    completion_window: tuple[int, int] = (clock_micros(17), clock_micros(23, 59, 59))
    # Training also accepts completions strictly before this local clock time.
    overnight_until: int = clock_micros(3)

    # Shift-level rules.
    min_items: int = 15
    max_items: int = 70  # exclusive
    max_seconds_per_item: int = 1200
    excluded_couriers: tuple[int, ...] = (464,)

    # Sector rules: code that marks a cancelled sector.
    cancelled_code: str = "취소"

    # Backlog rules.
    backlog_hours: int = 72
    internal_shops: tuple[int, ...] = (1, 3)

    # Roster rules.
    active_statuses: tuple[str, ...] = ("SUBMITTED", "CONFIRMED", "UNDISPATCHED", "REFUSED", "PENDING")
    excluded_types: tuple[str, ...] = ("OFFROAD",)
    covering_type: str = "BLUE"

    # Training-set rules.
    min_volume: int = 50  # exclusive floor of parcels per area-day
    iqr_k: float = 1.5

    # Model settings.
    holdout_fraction: float = 0.2
    holdout_seed: int = 42
    boosting: BoostingParams = field(default_factory=lambda: FAST_BOOSTING)
    forest_trees: int = 100

    @property
    def rules_key(self) -> str:
        """Short name of the rules: equal for all nights, different once a rule changes.

        Tables that are kept between runs carry it in their folder's name. The
        model's settings don't count, since no kept table depends on them.
        """
        rules = {k: v for k, v in dataclasses.asdict(self).items() if k not in NOT_RULES}
        return hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:12]

    def with_as_of(self, as_of: dt.datetime) -> "RunConfig":
        return dataclasses.replace(self, as_of=as_of)

    def for_departure_dates(self, first: dt.date, last: dt.date) -> "RunConfig":
        return dataclasses.replace(self, departure_dates=(first, last))

    @property
    def calendar(self) -> "RunCalendar":
        return RunCalendar(self)


@dataclass(frozen=True)
class RunCalendar:
    """Dates and instants derived from ``as_of``.

    The look-back is anchored on the UTC date of ``as_of``; today,
    tomorrow and the weekday are local.
    """

    config: RunConfig

    @property
    def offset(self) -> dt.timedelta:
        return dt.timedelta(hours=self.config.utc_offset_hours)

    @property
    def local_now(self) -> dt.datetime:
        return self.config.as_of + self.offset

    @property
    def local_today(self) -> dt.date:
        return self.local_now.date()

    @property
    def local_tomorrow(self) -> dt.date:
        return self.local_today + dt.timedelta(days=1)

    @property
    def tomorrow_key(self) -> str:
        """Local tomorrow as ``yyyyMMdd``, the key of a deferred delivery."""
        return self.local_tomorrow.strftime("%Y%m%d")

    @property
    def run_day(self) -> str:
        """Lower-case English weekday of local today."""
        return self.local_today.strftime("%A").lower()

    @property
    def lookback_last(self) -> dt.date:
        return self.config.as_of.date()

    @property
    def lookback_first(self) -> dt.date:
        return self.lookback_last - dt.timedelta(days=self.config.lookback_days)

    def local_date_bounds_utc(self, first: dt.date, last: dt.date) -> tuple[dt.datetime, dt.datetime]:
        """Half-open UTC instant range whose local dates are ``first..last``.

        Comparing the raw UTC column with these bounds keeps the predicate
        on a bare column, so it reaches the Parquet scan.
        """
        start = dt.datetime.combine(first, dt.time()) - self.offset
        end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time()) - self.offset
        return start, end

    @property
    def lookback_bounds_utc(self) -> tuple[dt.datetime, dt.datetime]:
        if self.config.departure_dates is not None:
            return self.local_date_bounds_utc(*self.config.departure_dates)
        return self.local_date_bounds_utc(self.lookback_first, self.lookback_last)

    @property
    def backlog_created_from(self) -> dt.datetime:
        return self.config.as_of - dt.timedelta(hours=self.config.backlog_hours)


DEFAULT_CONFIG = RunConfig()
