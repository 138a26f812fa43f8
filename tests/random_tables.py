"""Generate small random tables from a narrow set of values, so ties, boundary values and edge cases are common."""

import random
from datetime import timedelta

from tests.tables import DAY, time_at

NAN, INFINITY = float("nan"), float("inf")
_TYPES = ["option_type_B"] * 4 + ["option_type_A"] * 3
_TYPES += [
    "option_type_B_INTERNATIONAL",
    "option_type_A_INTERNATIONAL",
    "couple_type_B",
    "OPTION_TYPE_B",
    None,
]
_NAME_PARTS = [
    "Al",
    "Roe",
    "B",
    "é",
    "7",
    "42",
    "MR",
    "and",
    "_",
    "&",
    "/",
    "//",
    ",",
    "(",
    ")",
    ".",
    *"    \t",
]
_FORM_PARTS = [*"0127DAaapim()", "(23)", "(22)", "(98)"]
_MARGIN_PARTS = [*"0123 .LL/", " L ", "1/2"]


def generate_random_tables(seed, n_events):
    rng = random.Random(seed)
    choice = rng.choice

    def random_text(parts, max_parts):
        return choice(
            [None, *["".join(rng.choices(parts, k=rng.randrange(max_parts)))] * 9]
        )

    def random_timestamp():
        return time_at(rng.randrange(-2, 12) * 10 + choice([0, 0, 0, 0, 0, 0.000001]))

    def random_rate():
        return choice([None, NAN, INFINITY, -2.0, 0.0, 1.25, 2.0, 2.0, 4.0, 10.0])

    def random_event_id():
        return rng.randrange(-1, n_events)

    def random_tick():
        update_time = random_timestamp()
        total = choice(
            [
                None,
                0,
                -100,
                *[10000 + 100 * int((update_time - time_at(0)).total_seconds() // 10)]
                * 12,
            ]
        )
        collected_at = update_time + timedelta(
            seconds=choice([0, 0, 1, 600, 601, 90000])
        )
        timestamps = {
            "update_time": choice([None, *[update_time] * 30]),
            "collected_at": collected_at,
        }
        return {
            "event_id": random_event_id(),
            "feed_day": DAY,
            "pool_total": total,
        } | timestamps

    def random_event(event_id):
        days_ago = timedelta(days=choice([0, 0, 0, 50, 90]))
        return {
            "event_id": event_id,
            "feed_day": DAY - days_ago,
            "num_session": choice([1, 2, 2**40]),
            "num_event": choice([1, 2, -3]),
            "start_time": choice([None, *[random_timestamp() - days_ago] * 9]),
            "offset_ms": choice([None, 0, 3600000, -12600500]),
            "online_only": choice([None, True, False, False]),
            "observation_type": choice([None, "NATIONAL", "LOCAL", "local"]),
            "event_status": choice([None, "finish", "Finish"]),
            "category_code": choice([None, 3, 5]),
            "operations": choice([None, [], [None], rng.choices(_TYPES, k=2)]),
        }

    def random_entry(index):
        names = {
            f"{role}_name": random_text(_NAME_PARTS, 12)
            for role in ("operator", "supervisor", "owner", "organization")
        }
        return names | {
            "entity_id": index - 5,
            "event_id": random_event_id(),
            "num_service": choice([None, 1, 2, 3, 1, 2, 3, 99]),
            "statut": choice(
                [
                    None,
                    "active_entry",
                    "active_entry",
                    "NON_active_entry",
                    "NON_ACTIVE_ENTRY",
                ]
            ),
            "subject_name": choice([None, "", "ZED", "ZED", "zed", "ZED ", "YAK"]),
            "margin_text": choice(
                ["NECK", random_text(_MARGIN_PARTS, 8), random_text(_MARGIN_PARTS, 8)]
            ),
            "form_text": choice(["00a", *[random_text(_FORM_PARTS, 40)] * 9]),
            "result_order": choice([None, -1, 0, 1, 1, 2, 3, 4]),
            "metric_a_return_rate": random_rate(),
        }

    def random_payout(payout_id):
        members = rng.choices(
            ["1", " 2 ", "03", "NP", "99", "x", "", "1\t", None], k=rng.randrange(4)
        )
        return {
            "payout_id": payout_id,
            "event_id": random_event_id(),
            "typeoperation": choice(_TYPES),
            "combinaison": choice([None, members, members]),
            "payout_rate": choice([random_rate(), rng.randrange(2000) / 100]),
            "collected_at": time_at(0),
        }

    def random_amount_tick():
        members = choice(
            [None, [], [None], [1, 2], [2, 1], [1, None], [4], *[[1], [2], [3]] * 8]
        )
        cents = choice([None, 0, -250, 50, 3150, 3250, 3300, 3350, 3400, 3500])
        return random_tick() | {
            "typeoperation": choice(_TYPES),
            "combinaison": members,
            "amount": cents,
        }

    def random_rate_tick():
        return random_tick() | {
            "num_service": choice([None, 1, 2, 3, 4]),
            "return_rate": random_rate(),
        }

    def random_flag_poll():
        return {
            "event_id": random_event_id(),
            "polled_at": random_timestamp(),
            "available_flag": choice([None, True, False, False]),
        }

    return {
        "event_schedule": [random_event(i) for i in range(n_events)],
        "roster_entries": [random_entry(i) for i in range(7 * n_events)],
        "payouts": [random_payout(i) for i in range(5 * n_events)],
        "amount_ticks": [random_amount_tick() for _ in range(150 * n_events)],
        "rate_ticks": [random_rate_tick() for _ in range(20 * n_events)],
        "flag_polls": [random_flag_poll() for _ in range(4 * n_events)],
    }
