"""App feature definitions: profile features and twelve families, each keyed by a short code."""

from collections.abc import Iterable

from stayline.features.spec import (
    AnyFeature,
    Feature,
    Last,
    Tally,
    count,
    distinct,
    rate,
    span,
    statistic,
    summary,
    zero_filled,
)
from stayline.functions.scalars import LEGACY_TIME_OF_DAY, REGISTER_DAYS, TIME_OF_DAY
from stayline.functions.sql import is_one_of
from stayline.schema import PROFILE_FIELDS

# The click targets that make up each area of the app.
APP_AREAS = {
    "game_page": ("guess", "juben", "party", "under", "wolf", "wolf12", "wolf6"),
    "mine_page": ("daily_bonus", "visitor"),
    "message_page": ("msg_moment",),
    "navigate_bar": (
        "main_tab_home",
        "main_tab_live",
        "main_tab_msg",
        "main_tab_profile",
    ),
}

# Number of rooms visible in a feed tab without scrolling.
ROOMS_PER_SCREEN = 5

PROFILE = [
    *(
        Last(
            field, "CAST(register_time AS DATE)" if field == "register_time" else field
        )
        for field in PROFILE_FIELDS
    ),
    Last("register_days", REGISTER_DAYS),
]


def _guided_game_features() -> list[Last]:
    return [
        Last("ai_guide_LAST_from", "guide_from", ("ai_guide",)),
        Last("quit_ai_guide_LAST_stage", "stage", ("quit_ai_guide",)),
        Last("quit_ai_guide_LAST_juben_title", "juben_title", ("quit_ai_guide",)),
        Last("finish_ai_guide_LAST_juben_title", "juben_title", ("finish_ai_guide",)),
        Last("finish_ai_guide_LAST_is_win", "is_win", ("finish_ai_guide",)),
    ]


def _click_features() -> list[Feature]:
    target_clicks = Tally("click", where="click_page IS NOT NULL")
    tab_clicks = Tally("party_page", where="click_tab IS NOT NULL")
    button_clicks = Tally("party_page", where="click_button IS NOT NULL")
    return [
        *zero_filled(
            [target_clicks],
            count("CLICK_BUTTON_{}", "click", by="click_page"),
            *(
                count(
                    f"CLICK_in_{area}", "click", where=is_one_of("click_page", targets)
                )
                for area, targets in APP_AREAS.items()
            ),
        ),
        *zero_filled(
            [tab_clicks],
            count("CLICK_TAB_{}", "party_page", by="click_tab"),
            count("CLICK_BUTTON_{}", "party_page", by="click_button"),
            Feature(
                "CLICK_in_rooms_page",
                ((tab_clicks, "events"), (button_clicks, "events")),
                "{0} + {1}",
            ),
        ),
    ]


def _page_view_features() -> list[Feature]:
    visits = Tally("view_user_homepage", where="NOT myself", item="target_uid")
    return [
        count("VIEW_page_{}", "view_page", by="page_name"),
        count("VIEW_page_shop", "view_shop_page"),
        count("VIEW_page_skill", "view_skill_page"),
        count("VIEW_page_my_home", "view_user_homepage", where="myself"),
        statistic("VIEW_page_others_home", visits, "events"),
        statistic("VIEW_page_others_home_nunique", visits, "distinct_items"),
    ]


def _feed_action_features(prefix: str, room_tally: Tally) -> list[Feature]:
    by_tab = room_tally.per("tab")
    return [
        statistic(prefix + "_rooms_roomCnt", room_tally, "items"),
        statistic(prefix + "_rooms_uniqueRoomCnt", room_tally, "distinct_items"),
        statistic(prefix + "_rooms_TAB_{}", by_tab, "events"),
        statistic(prefix + "_rooms_TAB_{}_roomCnt", by_tab, "items"),
        statistic(prefix + "_rooms_TAB_{}_uniqueRoomCnt", by_tab, "distinct_items"),
    ]


def _room_feed_features() -> list[Feature]:
    impressions = Tally("flow_exposure", item="rid")
    clicks = Tally("flow_click", item="rid")
    scrolled_formula = f"IF({{0}} > {ROOMS_PER_SCREEN}, 1, 0)"
    return zero_filled(
        [impressions, clicks],
        *_feed_action_features("VIEW", impressions),
        *_feed_action_features("CLICK", clicks),
        Feature(
            "is_slide_TAB_{}",
            ((impressions.per("tab"), "distinct_items"),),
            scrolled_formula,
        ),
        rate("RATE_click_rooms", clicks, impressions, "items"),
        rate(
            "RATE_click_rooms_TAB_{}",
            clicks.per("tab"),
            impressions.per("tab"),
            "items",
        ),
    )


def _matchmaking_features() -> list[Feature]:
    attempts = Tally("game_match", by="game_type")
    wait_times = Tally("game_match_success", amount="duration")
    successes = wait_times.per("game_type")
    return zero_filled(
        [Tally("game_match", where="game_type IS NOT NULL"), wait_times],
        statistic("game_match_TYPE_{}", attempts, "events"),
        statistic("game_match_success_TYPE_{}", successes, "events"),
        *summary("DURATION_game_match_success_{stat}", wait_times),
        *summary("DURATION_game_match_success_{stat}_TYPE_{}", successes),
        rate("RATE_game_match_success_TYPE_{}", successes, attempts, "events"),
    )


def _in_room_features() -> list[Feature]:
    dwell_times = Tally("exit_room", amount="duration")
    return [
        count("CNT_enter_room", "enter_room"),
        count("enter_room_TYPE_{}", "enter_room", by="room_type"),
        distinct("enter_room_uniqueType", "enter_room", "room_type"),
        count("enter_room_REFER_{}", "enter_room", by="refer"),
        distinct("enter_room_uniqueRefer", "enter_room", "refer"),
        *summary("DURATION_room_{stat}", dwell_times),
        *summary("DURATION_room_{stat}_TYPE_{}", dwell_times.per("room_type")),
        count("CNT_create_room", "create_room"),
        count("create_room_TYPE_{}", "create_room", by="room_type"),
        distinct("create_room_uniqueType", "create_room", "room_type"),
        count("CNT_room_click_profile", "room_click"),
        count("CNT_room_click_invite", "room_invite"),
        count("room_invite_ROOMTYPE_{}", "room_invite", by="room_type"),
        count("room_invite_GAMETYPE_{}", "room_invite", by="game_type"),
        count("CNT_room_search_click", "room_search_click"),
        count("CNT_room_chat", "room_public_chat"),
        count("room_chat_TYPE{}", "room_public_chat", by="msg_type"),
        count("CNT_on_mic", "on_mic"),
        count("on_mic_ROOMTYPE_{}", "on_mic", by="room_type"),
        count("on_mic_GAMETYPE_{}", "on_mic", by="game_type"),
        *summary(
            "DURATION_on_mic_{stat}", Tally("room_off_mic", amount="mic_duration")
        ),
    ]


def _time_of_day_features(formula: str) -> dict[str, list[Feature]]:
    time_of_day = Tally(amount=formula)
    return {
        "get": span("time_{stat}", time_of_day),
        "getbe": span("time_{stat}_{}", time_of_day.per("event_name")),
    }


FAMILIES: dict[str, list[AnyFeature]] = {
    "cue": [distinct("event_CNT_unique", None, "event_name")],
    "cte": [statistic("CNT_total", Tally(item="event_name"), "items")],
    "cee": [count("CNT_{}", None, by="event_name")],
    **_time_of_day_features(TIME_OF_DAY),
    "ai": _guided_game_features(),
    "cb": _click_features(),
    "vp": _page_view_features(),
    "vcr": _room_feed_features(),
    "gm": _matchmaking_features(),
    "ir": _in_room_features(),
    "dur": summary("Duration_{stat}", Tally("ta_app_end", amount="duration")),
}

LEGACY_FAMILIES = FAMILIES | _time_of_day_features(LEGACY_TIME_OF_DAY)

# Default feature families for training the churn model.
MODEL_FAMILIES = ("ai", "cb", "vp", "vcr", "gm", "ir", "dur")


def select_features(
    codes: Iterable[str] = MODEL_FAMILIES,
    profile: bool = True,
    legacy_clock: bool = False,
) -> list[AnyFeature]:
    """Return the profile features, if enabled, followed by the features of the given families."""
    families = LEGACY_FAMILIES if legacy_clock else FAMILIES
    selected = list(PROFILE) if profile else []
    for code in dict.fromkeys(codes):
        if code not in families:
            raise ValueError(
                f"unknown feature family {code!r}; choose from {', '.join(families)}"
            )
        selected += families[code]
    return selected


def get_features_by_name(*names: str, event: str | None = None) -> list[AnyFeature]:
    """Look up features by name. Use ``event`` to disambiguate features with the same name."""
    candidates = select_features(FAMILIES)
    if event is not None:
        candidates = [
            f for f in candidates if isinstance(f, Feature) and f.event == event
        ]
    selected = []
    for name in names:
        matches = [feature for feature in candidates if feature.name == name]
        if len(matches) != 1:
            raise ValueError(f"{len(matches)} features are named {name!r}")
        selected += matches
    return selected


def alias_features(**names: str) -> dict[str, AnyFeature]:
    """Look up features by name and return them keyed by output column alias."""
    return dict(zip(names, get_features_by_name(*names.values())))
