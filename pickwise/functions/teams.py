"""Expressions for team strings such as ``7,42,52,48,19`` and ten-slot draft arrays (radiant 0..4, dire 5..9)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    col,
    concat,
    concat_ws,
    sort_array,
    split,
    when,
)

from pickwise.game import NUM_HEROES, PADDING_ID, SIDES, TEAM_SIZE

# Possessive quantifiers prevent backtracking, so matching takes linear time and long strings can't overflow the stack.
_HERO_ID_PATTERN = r" *+[+-]?+[0-9]{1,9}+ *+"


def is_parsable(team: Column) -> Column:
    """Check that every comma-separated entry is an integer of at most nine digits. Never returns null."""
    return team.isNotNull() & team.rlike(
        rf"\A{_HERO_ID_PATTERN}(?:,{_HERO_ID_PATTERN})*+\z"
    )


def is_full_team(team: Column) -> Column:
    """Check that the string is parsable and has exactly five entries. Never returns null."""
    return team.isNotNull() & team.rlike(
        r"\A" + ",".join([_HERO_ID_PATTERN] * TEAM_SIZE) + r"\z"
    )


def _split_hero_ids(text: Column) -> Column:
    return split(text, ",").try_cast("array<int>")


def parse_team(team: Column) -> Column:
    """Parse a team string of any length into hero ids, preserving order; return null if it is malformed."""
    return when(is_parsable(team), _split_hero_ids(team))


def hero_lists() -> list[Column]:
    """Return the parsed radiant_heroes and dire_heroes columns."""
    return [parse_team(col(f"{side}_team")).alias(f"{side}_heroes") for side in SIDES]


def parse_draft(radiant_team: Column, dire_team: Column) -> Column:
    """Parse two team strings into an array of ten hero ids. Assumes both teams are complete."""
    return _split_hero_ids(concat_ws(",", radiant_team, dire_team))


def is_scorable(draft: Column, num_heroes: int = NUM_HEROES) -> Column:
    """Check that every hero id is within the model's embedding range."""
    return (array_min(draft) >= 0) & (array_max(draft) < num_heroes)


def radiant(draft: Column) -> Column:
    return F.slice(draft, 1, TEAM_SIZE)


def dire(draft: Column) -> Column:
    return F.slice(draft, TEAM_SIZE + 1, TEAM_SIZE)


def swap_sides(draft: Column) -> Column:
    return concat(dire(draft), radiant(draft))


def side_for_slot(slot: Column) -> Column:
    return when(slot < TEAM_SIZE, SIDES[0]).otherwise(SIDES[1])


def hero_set(team: Column) -> Column:
    """Return a team's distinct hero ids in ascending order, excluding padding."""
    return sort_array(array_distinct(array_remove(team, PADDING_ID)))


def format_hero_ids(hero_ids: Column) -> Column:
    return array_join(hero_ids.cast("array<string>"), ",")
