"""Synthetic test data. All accounts, locations and malformed lines are fictitious."""

import csv
import io
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stayline.schema import EVENT_FIELDS, EVENT_SCHEMA, LATE_EVENT_SCHEMA
from stayline.sources.csv_format import HEADER_NAMES
from tests.support import at, event

# Small enough to compute expected results by hand.
EXAMPLE_LOG = [
    event(9, "A", "click", event_time=at("08:30:15"), click_page="wolf", city="X"),
    event(9, "A", "flow_exposure", event_time=at("09:00:00"), tab="hot", rid="r1"),
    event(9, "A", "flow_exposure", event_time=at("09:00:01"), tab="hot", rid="r1"),
    event(9, "A", "flow_exposure", event_time=at("09:00:02"), tab="hot"),
    event(9, "A", "flow_click", event_time=at("09:01:00"), tab="hot", rid="r1"),
    event(
        9,
        "A",
        "exit_room",
        event_time=at("10:45:48"),
        register_time=at("23:59:00", day=1),
    ),
    event(9, "A", "ta_app_end", event_time=at("11:00:00"), duration=120.0),
    event(9, "B", "game_match", event_time=at("12:00:00"), game_type="wolf"),
    event(9, "B", "game_match", event_time=at("12:00:10"), game_type="wolf"),
    event(
        9,
        "B",
        "game_match_success",
        event_time=at("12:00:20"),
        game_type="wolf",
        duration=10.0,
    ),
    event(
        9, "B", "party_page", event_time=at("12:05:00"), click_button="search", city="Z"
    ),
    event(
        9, "B", "view_user_homepage", event_time=at("12:05:00"), myself=False, city="Y"
    ),
    event(9, "C", "ai_guide", event_time=at("13:00:00"), guide_from="home"),
    event(9, "D", "push_send", event_time=at("14:00:00")),
    event(9, None, "click", event_time=at("15:00:00"), click_page="wolf"),
    event(10, "A", "click", event_time=at("08:00:00", day=10), click_page="visitor"),
    event(10, "B", "ta_app_end", event_time=at("08:00:00", day=10), duration=5.0),
    event(10, "C", "push_send", event_time=at("08:00:00", day=10)),
    event(12, "A", "view_shop_page", event_time=at("08:00:00", day=12)),
]

EVENT_NAMES = """push_send xs_user_online ta_app_start new_grade skilled_player ta_app_end ai_guide
    quit_ai_guide finish_ai_guide click party_page view_page view_shop_page view_skill_page
    view_user_homepage flow_exposure flow_click enter_room exit_room create_room room_click
    room_search_click room_invite room_public_chat on_mic room_off_mic game_match
    game_match_success total Click""".split()

PERIODS = (2, 9, 10, 11, 13, 20, 21, 22, 100, 3_000_000_000)
INACTIVE_PERIOD = 12

_TEXTS = (None, "", "a", "A", 'q"`,.\\{}')
_TIMES = (
    None,
    at("08:30:15"),
    at("08:30:15"),
    at("23:59:59.999"),
    datetime(1969, 12, 31, 23, 30),
)
_AMOUNTS = (None, math.nan, 0.0, -1.0, 2.5, 7.0, 90_000.25)
_CHOICES = dict.fromkeys(EVENT_FIELDS, _TEXTS) | {
    "event_name": (
        None,
        "",
        "enter_room ",
        *EVENT_NAMES,
        *["flow_exposure"] * 12,
        *["ta_app_end"] * 3,
    ),
    "event_time": _TIMES,
    "register_time": (*_TIMES, at("00:00:00", day=3), at("12:00:00", day=1)),
    "screen_width": (None, 0, 1080),
    "screen_height": (None, 1920),
    "duration": _AMOUNTS,
    "mic_duration": _AMOUNTS,
    "is_win": (None, True, False),
    "myself": (None, True, False),
    "click_page": (*_TEXTS, "wolf", "visitor", "msg_moment", "main_tab_msg"),
    "page_name": (None, "shop", "Shop", "shop__2", "a.b", "a_b", "café", "cafe\u0301"),
    "tab": (None, "hot", "hot", "hot", "", "hot_roomCnt"),
    "rid": (None, "", *(f"r{n}" for n in range(8))),
    "room_type": (None, "", "party", "Party"),
    "game_type": (None, "", "wolf6", "juben"),
}


def edge_case_events(n_events: int = 2500, seed: int = 7) -> list[dict]:
    """Generate events with nulls, NaNs, tied timestamps and strings that collide when normalized.

    The data is skewed: about a third of the events belong to one account.
    """
    rng = random.Random(seed)
    accounts = [
        None,
        "",
        "7",
        "07",
        "7 ",
        *(f"u{n}" for n in range(55)),
        *["shared"] * 30,
    ]
    events = [
        {name: rng.choice(values) for name, values in _CHOICES.items()}
        | {"period": rng.choice(PERIODS), "account_id": rng.choice(accounts)}
        for _ in range(n_events)
    ]
    events += [*events[:20], event(INACTIVE_PERIOD, "u1", "push_send")]
    return [e | {"seq": 3 * seq} for seq, e in enumerate(events)]


def edge_case_late_events(events: list[dict]) -> list[dict]:
    """Generate late-arriving updates and inserts, out of order and with duplicates.

    Merging them adds a new period and leaves an existing period empty.
    """
    rng = random.Random(8)
    versions = {
        (rng.randrange(300), rng.randint(1, 3)): e
        | {"period": rng.choice((21, 22, 50))}
        for e in edge_case_events(150, seed=9)
    }
    versions[events[-1]["seq"], 1] = events[-1] | {"period": 13}
    late_events = [
        e | {"seq": seq, "delivery": delivery}
        for (seq, delivery), e in versions.items()
    ]
    return rng.sample(late_events + late_events[:10], len(late_events) + 10)


def csv_line(fields: list, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(fields)
    return buffer.getvalue().rstrip("\r\n")


def build_csv_export(events: list[dict]) -> dict[str, list[str]]:
    """Return CSV lines by file name, one file per period, with varying column order and quoting."""
    files = {}
    for period in sorted({e["period"] for e in events}):
        columns = random.Random(period).sample(list(HEADER_NAMES), len(HEADER_NAMES))
        rows = [
            [e.get(name) for name in columns] for e in events if e["period"] == period
        ]
        header = [HEADER_NAMES[name] for name in columns]
        files[f"{period}.csv"] = [
            csv_line(row, period % 2 == 0) for row in [header, *rows]
        ]
    return files


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def write_log(output_dir: Path, events: list[dict]) -> str:
    table = pa.Table.from_pylist(events, to_arrow_schema(EVENT_SCHEMA))
    pq.write_table(table, output_dir / "app_log.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> None:
    events = edge_case_events()
    write_log(output_dir, events)
    files = build_csv_export(events[:400])
    files["9.csv"] += ["", "cut,short", files["9.csv"][0], files["9.csv"][1] + ",extra"]
    files["10.csv"][0] = "\ufeff" + files["10.csv"][0]
    files |= {
        "009.csv": ["#account_id,note", "u1,x"],
        "5.csv": [],
        "6.CSV": files["2.csv"],
    }
    lines = [
        (name, line) for name, file_lines in files.items() for line in file_lines[1:]
    ] + [("77.csv", "x")]
    tables = {
        "late_events": pa.Table.from_pylist(
            edge_case_late_events(events), to_arrow_schema(LATE_EVENT_SCHEMA)
        ),
        "export_files": pa.table(
            {
                "file_name": list(files),
                "header_line": [
                    file_lines[0] if file_lines else None
                    for file_lines in files.values()
                ],
                "modified_at": [at("03:00:00")] * len(files),
            }
        ),
        "export_lines": pa.table(
            [range(len(lines)), *zip(*lines)], ["line_id", "file_name", "line_text"]
        ),
        "events": pa.table(
            {
                "event_id": [seq // 2 for seq in range(300)],
                "ts": [
                    _TIMES[seq % 5] if seq % 2 else at("12:00:00", 11)
                    for seq in range(300)
                ],
                "user_id": [seq % 41 or None for seq in range(300)],
                "event_type": [
                    (None, "click", "purchase")[seq % 3] for seq in range(300)
                ],
                "value": [_AMOUNTS[seq % 7] for seq in range(300)],
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def events_with_signal(
    n_periods: int = 6, n_accounts: int = 250, signal: float = 0.4
) -> list[dict]:
    """Generate an event log in which only ``on_mic`` events raise the probability of retention."""
    rng = random.Random(11)
    events, retained_accounts = [], []
    for period in range(1, n_periods + 1):
        accounts = retained_accounts + [
            f"{period}-{n}" for n in range(n_accounts - len(retained_accounts))
        ]
        retained_accounts = []
        for account in accounts:
            profile = {"city": rng.choice((None, "X", "Y", f"rare{rng.randrange(99)}"))}
            events.append(
                event(period, account, "click", click_page=rng.choice("abc"), **profile)
            )
            used_mic = rng.random() < 0.5
            if used_mic:
                events.append(event(period, account, "on_mic", **profile))
            if rng.random() < 0.5 + (signal if used_mic else -signal):
                retained_accounts.append(account)
    return [e | {"seq": seq} for seq, e in enumerate(events)]
