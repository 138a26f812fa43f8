"""Helpers for building test input tables. All rows, names and file contents written by the tests are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmend.sources.tables import SCHEMAS

# DST starts on this day in the test session's time zone (02:00 to 03:00), so this local time does not exist there.
DAY = date(2024, 3, 10)
BASE_TIME = datetime(2024, 3, 10, 2, 30)

_TABLES_WITH_DUPLICATES = ("amount_ticks", "rate_ticks", "flag_polls", "live_polls")
_NON_NULL_COLUMNS = {
    *(
        "event_id",
        "entity_id",
        "payout_id",
        "poll_id",
        "file_id",
        "dim_id",
        "line_id",
        "phase_no",
    ),
    *(
        "feed_day",
        "num_session",
        "num_event",
        "collected_at",
        "polled_at",
        "landed_at",
        "modified_at",
    ),
    *(
        "feed",
        "collector",
        "file_name",
        "dim_name",
        "log_day",
        "log_stage",
        "line_text",
        "offset_s",
        "repetition_s",
    ),
}


def time_at(seconds):
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def add_file(data_dir, name, rows, part=None):
    """Append a Parquet file, or overwrite `part` if given. The write is atomic, so streams never see a partial file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )
    pq.write_table(table, table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{part or len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir, tables):
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_dirty_tables(source_dir, target_dir):
    rng = random.Random(7)

    def corrupt_row(row):
        """Corrupt random nullable columns, seeding from the row so that duplicates stay identical."""
        row_rng = random.Random(repr(row))
        columns_to_corrupt = [
            column
            for column in row
            if column not in _NON_NULL_COLUMNS and row_rng.random() < 0.02
        ]
        invalid_float = row_rng.choice([None, float("nan"), float("inf"), -1.0])
        return row | {
            column: invalid_float if isinstance(row[column], float) else None
            for column in columns_to_corrupt
        }

    tables = {}
    for name in SCHEMAS:
        rows = [corrupt_row(row) for row in read_rows(source_dir, name)]
        rows += (
            rng.sample(rows, len(rows) // 20) if name in _TABLES_WITH_DUPLICATES else []
        )
        rng.shuffle(rows)
        tables[name] = rows
    return write_tables(target_dir, tables)


def make_event(event_id, **overrides):
    row = {
        "event_id": event_id,
        "feed_day": DAY,
        "num_session": 1,
        "num_event": event_id,
        "start_time": time_at(160),
    }
    return row | {"online_only": False} | overrides


def make_entry(event_id, member_number, **overrides):
    return {
        "entity_id": event_id * 100 + member_number,
        "event_id": event_id,
        "num_service": member_number,
    } | overrides


def make_snapshot(event_id, pool, seconds, amounts, total, collected=None):
    """Build the amount ticks for members 1, 2, ... at one timestamp, skipping members whose amount is None."""
    common_fields = {
        "event_id": event_id,
        "feed_day": DAY,
        "typeoperation": f"option_type_{pool}",
        "pool_total": total,
    }
    timestamps = {
        "update_time": time_at(seconds),
        "collected_at": time_at(collected or seconds or 0),
    }
    member_amounts = [
        (member, amount)
        for member, amount in enumerate(amounts, 1)
        if amount is not None
    ]
    return [
        common_fields | timestamps | {"combinaison": [member], "amount": amount}
        for member, amount in member_amounts
    ]


def make_rate_ticks(event_id, seconds, rates):
    common_fields = {
        "event_id": event_id,
        "feed_day": DAY,
        "update_time": time_at(seconds),
        "collected_at": time_at(seconds),
    }
    return [
        common_fields | {"num_service": member, "return_rate": rate}
        for member, rate in enumerate(rates, 1)
    ]


def make_flag_poll(event_id, seconds, is_open):
    return {
        "event_id": event_id,
        "polled_at": time_at(seconds),
        "available_flag": is_open,
    }


def make_poll(poll_id, feed, seconds, payload, event_id=1):
    """Build a poll with no ingestion delay (`landed_at` equals `polled_at`)."""
    timestamps = {"polled_at": time_at(seconds), "landed_at": time_at(seconds)}
    return {
        "poll_id": poll_id,
        "event_id": event_id,
        "feed": feed,
        "payload": json.dumps(payload),
    } | timestamps


def make_landed_file(file_id, feed, file_name, body, day=DAY):
    defaults = {"collector": "one", "modified_at": time_at(0.9995)}
    return defaults | {
        "file_id": file_id,
        "feed": feed,
        "feed_day": day,
        "file_name": file_name,
        "body": body,
    }


def make_example_event(event_id=1):
    """Build the input tables for an event with known anomalies.

    Member 3 is missing at 60 s, the total decreases at 120 s, member 2 dips at 180 s and member 4 is withdrawn.
    """
    return {
        "event_schedule": [make_event(event_id)],
        "roster_entries": [
            make_entry(event_id, n, statut="NON_active_entry" if n == 4 else None)
            for n in (1, 2, 3, 4)
        ],
        "flag_polls": [
            make_flag_poll(event_id, 170, True),
            make_flag_poll(event_id, 190, False),
        ],
        "rate_ticks": make_rate_ticks(event_id, 60, [1.8, 3.0, 4.5]),
        "amount_ticks": [
            *make_snapshot(event_id, "B", 0, [5000, 3000, 2000, 0], 10000),
            *make_snapshot(event_id, "B", 60, [10000, 6000], 20000),
            *make_snapshot(event_id, "B", 120, [7500, 4500, 3000], 15000),
            *make_snapshot(event_id, "B", 180, [20000, 5800, 4200], 30000),
            *make_snapshot(event_id, "A", 64, [4000], 10000),
        ],
    }


def merge_event_tables(*events):
    return {
        name: [row for event_tables in events for row in event_tables[name]]
        for name in events[0]
    }


def get_parquet_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")}
