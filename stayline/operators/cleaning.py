"""Rules and filters for selecting the events that count as account activity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayline.functions.sql import is_one_of


@dataclass(frozen=True)
class EventRules:
    """Event classification rules. Events with unlisted or null names count as *behaviour*.

    ``system`` events are not user-initiated and are ignored. ``passive`` events show that the user
    was active, so they count towards retention, but do not produce a feature row on their own.
    """

    system: tuple[str, ...] = ()
    passive: tuple[str, ...] = ()


# Events emitted automatically by the app's backend or analytics SDK.
APP_RULES = EventRules(
    system=(
        "push_send",
        "xs_user_online",
        "ta_app_start",
        "new_grade",
        "skilled_player",
    ),
    passive=("ta_app_end",),
)


def _event_name_not_in(names: tuple[str, ...]) -> str:
    return f"(event_name IS NULL OR NOT {is_one_of('event_name', names)})"


def filter_activity_events(
    events: DataFrame, rules: EventRules = APP_RULES
) -> DataFrame:
    """Keep non-system events with a non-null ``account_id`` and add an ``is_behaviour`` flag."""
    return events.where(
        f"account_id IS NOT NULL AND {_event_name_not_in(rules.system)}"
    ).selectExpr("*", f"{_event_name_not_in(rules.passive)} AS is_behaviour")


def filter_behaviour_events(
    events: DataFrame, rules: EventRules = APP_RULES
) -> DataFrame:
    """Keep behaviour events, including those without an account, and add a ``date`` column."""
    behaviour = events.where(_event_name_not_in(rules.system + rules.passive))
    return behaviour.withColumn("date", behaviour["event_time"].cast("date"))
