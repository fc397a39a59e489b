"""Brute-force reference features and metrics, implemented without Spark or the library."""

import math
from collections import defaultdict
from datetime import datetime
from statistics import fmean

SYSTEM_EVENTS = {
    "push_send",
    "xs_user_online",
    "ta_app_start",
    "new_grade",
    "skilled_player",
}

STATS = ("sum", "mean", "max", "min")


def group_events_by_visit(events: list[dict]) -> dict[tuple, list[dict]]:
    """Group events by (period, account_id), excluding system events and null account IDs."""
    grouped = defaultdict(list)
    for event in events:
        if event["account_id"] is not None and event["event_name"] not in SYSTEM_EVENTS:
            grouped[event["period"], event["account_id"]].append(
                defaultdict(lambda: None, event)
            )
    return grouped


def pairwise_auc(labeled_scores: list[tuple[int, float | None]]) -> float | None:
    """Compute AUC as the fraction of correctly ranked (retained, churned) pairs.

    Null scores rank lowest, and ties count as half.
    """
    retained, churned = (
        [
            -math.inf if score is None else score
            for label, score in labeled_scores
            if label == target
        ]
        for target in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in retained for neg in churned
    )
    return (
        concordant_pairs / (len(retained) * len(churned))
        if retained and churned
        else None
    )


def _non_null_values(rows: list[dict], field: str) -> list:
    return [row[field] for row in rows if row[field] is not None]


def _stat(stat: str, rows: list[dict], field: str = "duration") -> float | None:
    values = [value for value in _non_null_values(rows, field) if not math.isnan(value)]
    if not values:
        return 0.0 if rows and stat == "sum" else None
    return {"sum": sum, "mean": fmean, "max": max, "min": min}[stat](values)


def _ratio(numerator_items: list, denominator_items: list) -> float | None:
    return len(numerator_items) / len(denominator_items) if denominator_items else None


def compute_features(rows: list[dict], category: str | None) -> dict:
    """Return one account's features by name, evaluating pivoted features for ``category``."""

    def on(event_name: str, **filters) -> list[dict]:
        conditions = {"event_name": event_name, **filters}
        return [
            row
            for row in rows
            if all(row[field] == conditions[field] for field in conditions)
        ]

    def n(event_name: str, **filters) -> int | None:
        return len(on(event_name, **filters)) or None

    def n_distinct(events: list[dict], field: str) -> int | None:
        return len(set(_non_null_values(events, field))) if events else None

    def last(event_name: str, field: str):
        ordered = sorted(
            on(event_name),
            key=lambda row: (row["event_time"] or datetime.max, row["seq"]),
        )
        return ordered[-1][field] if ordered else None

    def null_if_empty(source_items: list, feature_group: dict) -> dict:
        return feature_group if source_items else dict.fromkeys(feature_group)

    behaviour_events = [row for row in rows if row["event_name"] != "ta_app_end"]
    features = {
        "event_CNT_unique": n_distinct(behaviour_events, "event_name"),
        "CNT_total": len(_non_null_values(behaviour_events, "event_name")),
        "CNT_{}": n(category),
        "ai_guide_LAST_from": last("ai_guide", "guide_from"),
        "quit_ai_guide_LAST_stage": last("quit_ai_guide", "stage"),
        "quit_ai_guide_LAST_juben_title": last("quit_ai_guide", "juben_title"),
        "finish_ai_guide_LAST_juben_title": last("finish_ai_guide", "juben_title"),
        "finish_ai_guide_LAST_is_win": last("finish_ai_guide", "is_win"),
        "VIEW_page_{}": n("view_page", page_name=category),
        "VIEW_page_shop": n("view_shop_page"),
        "VIEW_page_skill": n("view_skill_page"),
        "VIEW_page_my_home": n("view_user_homepage", myself=True),
        "VIEW_page_others_home": n("view_user_homepage", myself=False),
        "VIEW_page_others_home_nunique": n_distinct(
            on("view_user_homepage", myself=False), "target_uid"
        ),
        "CNT_enter_room": n("enter_room"),
        "enter_room_TYPE_{}": n("enter_room", room_type=category),
        "enter_room_uniqueType": n_distinct(on("enter_room"), "room_type"),
        "enter_room_REFER_{}": n("enter_room", refer=category),
        "enter_room_uniqueRefer": n_distinct(on("enter_room"), "refer"),
        "CNT_create_room": n("create_room"),
        "create_room_TYPE_{}": n("create_room", room_type=category),
        "create_room_uniqueType": n_distinct(on("create_room"), "room_type"),
        "CNT_room_click_profile": n("room_click"),
        "CNT_room_click_invite": n("room_invite"),
        "room_invite_ROOMTYPE_{}": n("room_invite", room_type=category),
        "room_invite_GAMETYPE_{}": n("room_invite", game_type=category),
        "CNT_room_search_click": n("room_search_click"),
        "CNT_room_chat": n("room_public_chat"),
        "room_chat_TYPE{}": n("room_public_chat", msg_type=category),
        "CNT_on_mic": n("on_mic"),
        "on_mic_ROOMTYPE_{}": n("on_mic", room_type=category),
        "on_mic_GAMETYPE_{}": n("on_mic", game_type=category),
    }
    for suffix, events in (("", behaviour_events), ("_{}", on(category))):
        hours = [
            time.hour + time.minute / 60
            for time in _non_null_values(events, "event_time")
        ]
        min_hour = min(hours, default=0)
        max_hour = max(hours, default=0)
        names = (f"time_{stat}{suffix}" for stat in ("min", "max", "range"))
        features |= null_if_empty(
            hours, dict(zip(names, (min_hour, max_hour, max_hour - min_hour)))
        )

    click_targets = _non_null_values(on("click"), "click_page")
    areas = {
        "game_page": "guess juben party under wolf wolf12 wolf6",
        "mine_page": "daily_bonus visitor",
        "message_page": "msg_moment",
        "navigate_bar": "main_tab_home main_tab_live main_tab_msg main_tab_profile",
    }
    clicks = {
        f"CLICK_in_{area}": sum(map(click_targets.count, areas[area].split()))
        for area in areas
    }
    features |= null_if_empty(
        click_targets,
        clicks | {("CLICK_BUTTON_{}", "click"): click_targets.count(category)},
    )
    tabs, buttons = (
        _non_null_values(on("party_page"), field)
        for field in ("click_tab", "click_button")
    )
    rooms_page_features = {
        "CLICK_TAB_{}": tabs.count(category),
        ("CLICK_BUTTON_{}", "party_page"): buttons.count(category),
        "CLICK_in_rooms_page": len(tabs + buttons),
    }
    features |= null_if_empty(tabs, rooms_page_features)

    feed_features, room_ids, tab_room_ids = {}, {}, {}
    for action, event_name in (("VIEW", "flow_exposure"), ("CLICK", "flow_click")):
        room_ids[action], tab_room_ids[action] = _non_null_values(
            on(event_name), "rid"
        ), _non_null_values(on(event_name, tab=category), "rid")
        feed_features[action + "_rooms_roomCnt"] = len(room_ids[action])
        feed_features[action + "_rooms_uniqueRoomCnt"] = len(set(room_ids[action]))
        feed_features[action + "_rooms_TAB_{}"] = len(on(event_name, tab=category))
        feed_features[action + "_rooms_TAB_{}_roomCnt"] = len(tab_room_ids[action])
        feed_features[action + "_rooms_TAB_{}_uniqueRoomCnt"] = len(
            set(tab_room_ids[action])
        )
    feed_features["is_slide_TAB_{}"] = int(len(set(tab_room_ids["VIEW"])) > 5)
    feed_features["RATE_click_rooms"] = _ratio(room_ids["CLICK"], room_ids["VIEW"])
    feed_features["RATE_click_rooms_TAB_{}"] = _ratio(
        tab_room_ids["CLICK"], tab_room_ids["VIEW"]
    )
    features |= null_if_empty(on("flow_exposure") + on("flow_click"), feed_features)

    attempts = on("game_match", game_type=category)
    successes = on("game_match_success", game_type=category)
    game_features = {
        "game_match_TYPE_{}": len(attempts),
        "game_match_success_TYPE_{}": len(successes),
        "RATE_game_match_success_TYPE_{}": _ratio(successes, attempts),
    }
    for stat in STATS:
        game_features[f"DURATION_game_match_success_{stat}"] = (
            _stat(stat, on("game_match_success")) or 0
        )
        game_features[f"DURATION_game_match_success_{stat}_TYPE_{{}}"] = (
            _stat(stat, successes) or 0
        )
        features[f"Duration_{stat}"] = _stat(stat, on("ta_app_end"))
        features[f"DURATION_room_{stat}"] = _stat(stat, on("exit_room"))
        features[f"DURATION_room_{stat}_TYPE_{{}}"] = _stat(
            stat, on("exit_room", room_type=category)
        )
        features[f"DURATION_on_mic_{stat}"] = _stat(
            stat, on("room_off_mic"), "mic_duration"
        )
    return features | null_if_empty(
        _non_null_values(on("game_match"), "game_type") + on("game_match_success"),
        game_features,
    )
