"""Test the report of UTC offsets inferred for the roster and rates feeds."""

from collections import Counter, defaultdict

from tests import plain_readers as plain
from tests.compare import assert_rows_equal, assert_scalable_plan
from tests.day_files import (
    HOUR_MS,
    START_MS,
    amount_file,
    programme_file,
    rate_file,
    roster_file,
)
from tests.tables import DAY, read_rows
from tickmend.jobs import monitoring

OTHER_DAY = DAY.replace(day=11)


def reference_utc_offsets(files):
    """Yield the expected report rows. Each day uses the candidate offset with the lowest sort key."""
    candidates = defaultdict(list)
    for file, _, events, offset in plain.iter_programmes(files):
        if events:
            candidates[file["feed_day"], "programme"].append(
                (file["file_id"], offset, file["file_id"])
            )
    for file in plain.filter_by_feed(files, "amounts"):
        for record in plain.parse_csv(file)[1]:
            update_time, offset = (
                plain.parse_integer(record.get(name))
                for name in ("updateTime", "updateTimeOffset")
            )
            if offset is not None:
                candidates[file["feed_day"], "amounts"].append(
                    (update_time, offset, file["file_id"])
                )
    for feed, source_feed in (("roster", "programme"), ("rates", "amounts")):
        for day, n_files in Counter(
            file["feed_day"] for file in plain.filter_by_feed(files, feed)
        ).items():
            selected_offset = min(
                (c for c in candidates[day, source_feed] if c[0] is not None),
                default=(None, None),
            )[1]
            file_offsets = {
                (offset, file_id)
                for _, offset, file_id in candidates[day, source_feed]
                if offset is not None
            }
            conflicting_ids = {
                file_id
                for offset, file_id in file_offsets
                if selected_offset not in (None, offset)
            }
            status = (
                "waiting"
                if selected_offset is None
                else "disputed" if conflicting_ids else "agreed"
            )
            n_source_files = len({file_id for _, file_id in file_offsets})
            yield day, feed, source_feed, n_files, selected_offset, n_source_files, len(
                conflicting_ids
            ), min(conflicting_ids, default=None), status


def test_offset_status_is_waiting_disputed_or_agreed(spark, tables):
    files = [
        roster_file(1, 1),
        roster_file(2, 2),
        programme_file(3, [1]),
        programme_file(4, [2]),
        rate_file(5, 1),
    ]
    files += [amount_file(6, [1]), amount_file(7, [2], 2 * HOUR_MS, START_MS - HOUR_MS)]
    files += [rate_file(8, 1, OTHER_DAY), programme_file(9, [1], day=OTHER_DAY)]
    expected = [
        (DAY, "roster", "programme", 2, HOUR_MS, 2, 0, None, "agreed"),
        (DAY, "rates", "amounts", 1, 2 * HOUR_MS, 2, 1, 6, "disputed"),
        (OTHER_DAY, "rates", "amounts", 1, None, 0, 0, None, "waiting"),
    ]
    assert_rows_equal(
        monitoring.borrowed_clocks(spark, tables(landing_files=files)), expected
    )


def test_offsets_match_reference_on_sample_files(spark, rough_dir):
    offsets_df = monitoring.borrowed_clocks(spark, rough_dir)
    assert_scalable_plan(offsets_df)
    assert_rows_equal(
        offsets_df, reference_utc_offsets(read_rows(rough_dir, "landing_files"))
    )
