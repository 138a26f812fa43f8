"""Reference implementations of the Spark feed readers, parsing one landed file at a time with the standard library."""

import ast
import csv
import io
import json
import math
import re
from datetime import datetime, timedelta


def parse_number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def parse_integer(text, bits=64):
    value = parse_number(text)
    return (
        int(value)
        if value is not None and value.is_integer() and abs(value) < 2 ** (bits - 1)
        else None
    )


def to_wall_time(epoch_ms, offset_ms):
    if None in (epoch_ms, offset_ms):
        return None
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms + offset_ms)


def truncate_to_seconds(timestamp):
    return timestamp and timestamp.replace(microsecond=0)


def parse_csv(file):
    """Return a file's header and its records as dicts. Duplicate column names resolve to the first occurrence."""
    text = (file["body"] or "").removeprefix("\ufeff")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return header, [
        {name: cell or None for name, cell in reversed(list(zip(header, record)))}
        for record in records
    ]


def parse_json(file, expected_type):
    try:
        parsed = json.loads(file["body"] or "")
    except ValueError:
        return expected_type()
    return parsed if isinstance(parsed, expected_type) else expected_type()


def filter_by_feed(files, feed):
    return sorted(
        (file for file in files if file["feed"] == feed),
        key=lambda file: file["file_id"],
    )


def iter_event_files(files, feed, suffix_pattern):
    for file in filter_by_feed(files, feed):
        if re.fullmatch(rf"(Z\d+F|R\d+C)\d+{suffix_pattern}", file["file_name"]):
            yield file, *map(int, re.findall(r"\d+", file["file_name"]))


def iter_programmes(files):
    for file in filter_by_feed(files, "programme"):
        sessions = (parse_json(file, dict).get("programme") or {}).get("sessions") or []
        raw_events = [
            event for session in sessions for event in session.get("events") or []
        ]
        yield file, sessions, raw_events, (
            parse_integer(raw_events[0].get("timezoneOffset")) if raw_events else None
        )


def parse_event_numbers(event):
    order = (
        event.get("numOrder") if event.get("numOrdre") is None else event["numOrdre"]
    )
    return parse_integer(event.get("numsession")), parse_integer(order)


def iter_sessions(files, dimensions=()):
    def lookup_dim_id(dim_name, natural_key):
        ids = [
            row["dim_id"]
            for row in dimensions
            if (row["dim_name"], row["natural_key"]) == (dim_name, natural_key)
        ]
        return None if natural_key is None else min(ids, default=None)

    for file, sessions, _, offset in iter_programmes(files):
        for position, session in enumerate(sessions, 1):
            start = to_wall_time(sessions[0].get("datesession"), offset)
            location = session.get("location")
            weather = session.get("weather")
            yield (
                *(file["file_id"], position, file["feed_day"], start and start.date()),
                *(
                    parse_integer(session.get("numsession")),
                    location,
                    weather,
                    len(session.get("events") or []),
                ),
                *(
                    lookup_dim_id("location", location),
                    lookup_dim_id("weather", weather),
                ),
            )


def events(files):
    for file, _, raw_events, offset in iter_programmes(files):
        for position, event in enumerate(raw_events, 1):
            session, order = parse_event_numbers(event)
            reference_id = (
                None
                if None in (session, order)
                else f"{file['feed_day']:%Y%m%d}_R{session}F{order}"
            )
            condition = str(
                (event.get("condition_metric") or {}).get("valeurMesure")
            ).replace(",", ".")
            yield (
                *(
                    file["file_id"],
                    position,
                    file["feed_day"],
                    session,
                    order,
                    reference_id,
                    offset,
                ),
                truncate_to_seconds(
                    to_wall_time(parse_integer(event.get("start_time")), offset)
                ),
                *(
                    event.get("status"),
                    event.get("category"),
                    event.get("status") == "finish",
                    parse_number(condition),
                ),
            )


def event_lists(files):
    for file, _, raw_events, _ in iter_programmes(files):
        for position, event in enumerate(raw_events, 1):
            start_ms = parse_integer(event.get("start_time"))
            first_operation = (event.get("operations") or [{}])[0]
            yield (
                *(
                    file["file_id"],
                    position,
                    file["feed_day"],
                    start_ms and start_ms // 1000,
                    *parse_event_numbers(event),
                ),
                *(event.get("courseExclusiveInternet"), event.get("observation_type")),
                *(
                    first_operation.get("typeoperation"),
                    first_operation.get("input_valueBase"),
                ),
            )


def members(files):
    offsets = {
        file["feed_day"]: offset
        for file, _, raw_events, offset in reversed(list(iter_programmes(files)))
        if raw_events
    }
    for file, session, order in iter_event_files(files, "roster", r"\.csv"):
        header, records = parse_csv(file)
        for position, record in enumerate(
            records if "num_service" in header else [], 1
        ):
            yield (
                *(file["file_id"], position, file["feed_day"], session, order),
                f"{file['feed_day']:%Y%m%d}_{file['file_name'][:-4]}",
                *(parse_integer(record.get("num_service"), 32), record.get("subject")),
                {"NON_active_entry": True, "active_entry": False}.get(
                    record.get("statut")
                ),
                *(
                    parse_integer(record.get("result_order"), 32) or 0,
                    parse_number(record.get("metric_A_return_rate")),
                ),
                truncate_to_seconds(
                    to_wall_time(
                        parse_integer(record.get("metric_A_timestamp")),
                        offsets.get(file["feed_day"]),
                    )
                ),
                truncate_to_seconds(file["modified_at"]),
            )


def payouts(files):
    for file, session, order in iter_event_files(files, "payouts", r"\.json"):
        payout_rates = [
            (payout, rate)
            for payout in parse_json(file, list)
            for rate in payout.get("return_rates") or []
        ]
        base_time = file["modified_at"] - timedelta(
            microseconds=file["modified_at"].microsecond % 1000
        )
        for position, (payout, rate) in enumerate(payout_rates, 1):
            combination = rate.get("combinaison")
            yield (
                *(file["file_id"], position, file["feed_day"], session, order),
                *map(
                    payout.get,
                    (
                        "typeoperation",
                        "input_valueBase",
                        "adjusted_value",
                        "observation_type",
                    ),
                ),
                *(
                    payout.get("familleoperation"),
                    rate.get("label"),
                    parse_number(rate.get("rate")),
                ),
                (
                    None
                    if combination is None
                    else "-".join(
                        member for member in combination if member is not None
                    )
                ),
                base_time + timedelta(milliseconds=position - 1),
            )


def _parse_tick(file, position, record, update_ms, offset):
    collected_at = parse_number(record.get("collected_at"))
    event_key = parse_integer(record.get("numerosession")), parse_integer(
        record.get("numeroCourse")
    )
    timestamps = to_wall_time(update_ms, offset), to_wall_time(
        collected_at and round(collected_at * 1000), offset
    )
    return (
        (file["file_id"], position, file["feed_day"], *event_key),
        timestamps,
        parse_integer(record.get("totaltransaction_value")),
    )


def amounts(files):
    for file in filter_by_feed(files, "amounts"):
        for position, record in enumerate(parse_csv(file)[1], 1):
            try:
                combination, amount = ast.literal_eval(
                    record.get("listeCombinaisons") or ""
                ).values()
            except SyntaxError:
                continue
            member_numbers = [
                (
                    99
                    if x == "NP"
                    else None if isinstance(x, str) else parse_integer(x, 32)
                )
                for x in combination
            ]
            if None not in member_numbers:
                time_and_offset = parse_integer(
                    record.get("updateTime")
                ), parse_integer(record.get("updateTimeOffset"))
                keys, timestamps, total = _parse_tick(
                    file, position, record, *time_and_offset
                )
                operation_type = record.get("typeoperation")
                pool_match = re.fullmatch(
                    "option_type_([AB])(_INTERNATIONAL)?", operation_type or ""
                )
                member_fields = "-".join(map(str, member_numbers)), (
                    member_numbers[0] if len(member_numbers) == 1 else None
                )
                yield *keys, operation_type, pool_match and pool_match[
                    1
                ], *member_fields, *timestamps, parse_integer(amount), total


def rates(files):
    amount_updates = [
        (
            parse_integer(record.get("updateTime")),
            parse_integer(record.get("updateTimeOffset")),
            file["feed_day"],
        )
        for file in filter_by_feed(files, "amounts")
        for record in parse_csv(file)[1]
    ]
    offsets = {
        day: offset
        for _, offset, day in sorted(
            (update for update in amount_updates if None not in update), reverse=True
        )
    }
    for file in filter_by_feed(files, "rates"):
        header, records = parse_csv(file)
        for position, record in enumerate(
            records if "return_rate" in header else [], 1
        ):
            update_ms = parse_integer(record.get("live_update_ts")) or parse_integer(
                record.get("dateMajDirect")
            )
            keys, timestamps, total = _parse_tick(
                file, position, record, update_ms, offsets.get(file["feed_day"])
            )
            yield *keys, parse_integer(
                record.get("num_service")
            ), *timestamps, parse_number(record.get("return_rate")), total


def flags(files):
    for file, session, order, polled_at, *_ in iter_event_files(
        files, "flags", r"_\d+(\.\d+)?\.csv"
    ):
        header, records = parse_csv(file)
        if "available_flag" in header and records:
            is_open = {"true": True, "false": False}.get(
                (records[0].get("available_flag") or "").lower()
            )
            yield file["file_id"], file["feed_day"], session, order, polled_at, is_open
