"""Builders for synthetic landing files that describe small, reconcilable events."""

import json

from tests.tables import DAY, make_landed_file

START_MS = 1_710_072_000_000
HOUR_MS = 3_600_000


def programme_file(file_id, event_numbers, offset_ms=HOUR_MS, day=DAY):
    events = [
        {
            "numsession": 1,
            "numOrdre": n,
            "start_time": START_MS,
            "timezoneOffset": offset_ms,
        }
        for n in event_numbers
    ]
    body = json.dumps(
        {
            "programme": {
                "sessions": [
                    {"numsession": 1, "datesession": START_MS, "events": events}
                ]
            }
        }
    )
    return make_landed_file(file_id, "programme", f"{day:%Y%m%d}.json", body, day)


def roster_file(file_id, event_number, members=(1, 2), day=DAY):
    body = "num_service,metric_A_timestamp\n" + "".join(
        f"{member},{START_MS}\n" for member in members
    )
    return make_landed_file(file_id, "roster", f"Z1F{event_number}.csv", body, day)


def payout_file(file_id, event_number, day=DAY):
    body = json.dumps(
        [
            {
                "return_rates": [
                    {"combinaison": ["1"], "rate": 2},
                    {"combinaison": ["3"], "rate": 5},
                ]
            }
        ]
    )
    return make_landed_file(file_id, "payouts", f"Z1F{event_number}.json", body, day)


def amount_file(
    file_id, event_numbers, offset_ms=HOUR_MS, base_time_ms=START_MS - 600_000, day=DAY
):
    header = "typeoperation,updateTime,updateTimeOffset,totaltransaction_value,listeCombinaisons"
    header += ",numerosession,numeroCourse"
    records = (
        f"option_type_{pool},{base_time_ms + 100_000 * step},{offset_ms},{3000 * step},"
        f"\"{{'combinaison': [{member}], 'totaltransaction_value': {1000 * member * step}}}\",1,{event_number}"
        for event_number in event_numbers
        for pool in "AB"
        for step in (1, 2, 3)
        for member in (1, 2)
    )
    return make_landed_file(
        file_id, "amounts", f"{day:%Y%m%d}.csv", "\n".join([header, *records]), day
    )


def rate_file(file_id, event_number, day=DAY):
    body = f"num_service,return_rate,dateMajDirect,collected_at,numerosession,numeroCourse\n1,3,{START_MS},5,1,{event_number}"
    return make_landed_file(file_id, "rates", f"Z1F{event_number}.csv", body, day)


def flag_file(file_id, event_number, is_open, day=DAY):
    return make_landed_file(
        file_id,
        "flags",
        f"Z1F{event_number}_{START_MS // 1000 + file_id}.csv",
        f"available_flag\n{is_open}",
        day,
    )


def event_files(event_number, day=DAY, base_id=0):
    """Return all files for one closed event, with file ids starting at `base_id + 100 * event_number`."""
    base_id += 100 * event_number
    return [
        roster_file(base_id, event_number, day=day),
        payout_file(base_id + 1, event_number, day),
        amount_file(base_id + 2, [event_number], day=day),
        rate_file(base_id + 3, event_number, day),
        flag_file(base_id + 4, event_number, False, day),
    ]
