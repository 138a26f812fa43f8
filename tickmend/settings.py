"""Deployment configuration. No job depends on the system clock or time zone."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

# Maps the feed's finishing margin labels to distances in lengths.
MARGIN_LABELS = {
    "SHORT_HEAD": 0.08,
    "HEAD": 0.1,
    "NOSE": 0.05,
    "SHORT_NECK": 0.15,
    "NECK": 0.25,
    "DEAD_HEAT": 0.0,
    "FAR": 40.0,
}

# Maps the letter after a finishing position in a form (recent results) string to its category code.
FORM_CATEGORIES = {"i": 1, "t": 2, "p": 3, "j": 4, "a": 5, "x": 6}

# Maps programme category names to category codes.
CATEGORY_CODES = {
    "sprint": 1,
    "relay": 2,
    "flat": 3,
    "jump": 4,
    "harness": 5,
    "cross": 6,
}

# Maps each target column of the conformed roster table to its source header in the roster file.
ROSTER_COLUMN_MAP = {
    "num_service": "num_service",
    "result_order": "result_order",
    "rate_a": "metric_A_return_rate",
    "time_a_ms": "metric_A_timestamp",
    "organization_name": "organization",
    "revision_no": "feed_revision",
}


@dataclass(frozen=True)
class CountdownGrid:
    """A time grid in seconds before the close, with a step growing from `min_step` to `min_step + widening`."""

    nearest: float = 30
    furthest: float = 10500
    min_step: float = 10
    widening: float = 140
    max_points: int = 300

    def labels(self) -> list[int]:
        """Return the distinct grid points as integer seconds, in ascending order."""
        points = [self.nearest]
        for _ in range(self.max_points - 1):
            points.append(
                points[-1]
                + (self.widening * points[-1] / self.furthest + self.min_step)
            )
        return sorted(
            {int(point) for point in points[: self.max_points] if point < self.furthest}
        )


@dataclass(frozen=True)
class Settings:
    """Configuration for all jobs. The default dates target the 2023/24 season; override them for other seasons."""

    # Root directory for tables, exports, models and stream checkpoints. If unset, each run uses a new scratch path.
    output: str | None = None
    # Whether jobs on the main warehouse, and the audit of loaded days, first ingest and reconcile new data.
    update_warehouse: bool = True

    # History is loaded from `history_floor` through `today - delay_days`.
    today: date = date(2024, 4, 13)
    delay_days: int = 1
    history_floor: date = date(2023, 12, 20)
    days_wanted: int = 10
    # Query for the events considered already loaded. Reference input tables in braces and catalog tables as usual.
    stored_events_sql: str = (
        "SELECT feed_day, num_session, num_event FROM {event_schedule}"
    )
    # Events before this date were loaded into the history store by a later backfill.
    backfilled_before: date = date(2024, 2, 1)

    # Local wall-clock time used to plan live capture.
    now: datetime = datetime(2024, 2, 10, 14)
    capture_cutoff_s: int = 300
    roster_deadline_s: int = 300
    load_margin_s: int = 1800
    # Minimum number of missed scheduled polls for a gap in a live feed to be reported.
    gap_missed_polls: int = 1

    # A decrease of at most this fraction of a value is treated as rounding noise and repaired.
    dip_tolerance: float = 0.05
    # Maximum time difference when matching pool A to the pool B snapshots that supply its shares.
    match_tolerance_s: int = 10
    # A tick is late if it is collected more than this many seconds after its feed time.
    late_after_s: int = 600
    # Backward repair never reduces an estimate below this value.
    repair_floor: int = 500
    top_pairs: int = 8
    countdown: CountdownGrid = CountdownGrid()

    stop_words: Sequence[str] = ("MR", "MRS", "STABLE", "LTD")
    margin_labels: Mapping[str, float] = field(default_factory=MARGIN_LABELS.copy)
    form_categories: Mapping[str, int] = field(default_factory=FORM_CATEGORIES.copy)
    category_codes: Mapping[str, int] = field(default_factory=CATEGORY_CODES.copy)
    # Finishing position imputed for a start with no result.
    form_placeholder: int = 9
    roster_column_map: Mapping[str, str] = field(default_factory=ROSTER_COLUMN_MAP.copy)

    # Each filter is 'all', a log level to include, or a log level prefixed with '!' to exclude.
    log_severities: Sequence[str] = ("all", "ERROR", "!INFO")
    log_tail_lines: int = 10
    alert_window_s: int = 600
    alert_errors: int = 3

    # Models train on events before this date and score the rest.
    train_before: date = date(2024, 3, 1)
    forecast_lead_s: int = 900
    # The backtest starts at the month containing this date and retrains every `retrain_months` months.
    backtest_from: date = date(2024, 2, 1)
    retrain_months: int = 1

    # Trigger interval, e.g. "30 seconds". If unset, a stream processes all available data and stops.
    stream_interval: str | None = None
    stream_files_per_batch: int = 10_000
    stream_batches_per_compaction: int = 50
    # Average rows per key range, which a stream reads and rewrites when one key changes. Each range is a partition
    # directory, so increase this for tables with billions of rows. Safe to change at any time.
    range_rows: int = 16_384

    jdbc_url: str | None = None
    jdbc_properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    jdbc_connections: int = 4
    # Approximate number of rows published per transaction.
    jdbc_transaction_rows: int = 500_000

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a TOML file. Missing keys use their defaults and unknown keys raise an error."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        return cls(
            **{**values, "countdown": CountdownGrid(**values.get("countdown", {}))}
        )


DEFAULT_SETTINGS = Settings()
