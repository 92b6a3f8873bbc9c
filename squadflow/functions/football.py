"""Football vocabulary of the roster file: skills, position codes, cohorts.

These values define the questions the jobs answer, so they are stated here
once, in the order the analysis lists them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 34 skill rating columns, in the order of the player file.
SKILLS = (
    "crossing", "finishing", "heading_accuracy", "short_passing", "volleys",
    "dribbling", "curve", "fk_accuracy", "long_passing", "ball_control",
    "acceleration", "sprint_speed", "agility", "reactions", "balance",
    "shot_power", "jumping", "stamina", "strength", "long_shots",
    "aggression", "interceptions", "positioning", "vision", "penalties",
    "composure", "marking", "standing_tackle", "sliding_tackle", "gk_diving",
    "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes",
)

# Every valid playing position code.
POSITION_CODES = (
    "GK", "CB", "RCB", "LCB", "RB", "LB", "RWB", "LWB", "CDM", "LDM", "RDM",
    "CM", "RCM", "LCM", "CAM", "LAM", "RAM", "RM", "LM", "RWM", "LWM", "RW",
    "LW", "CF", "RF", "LF", "ST", "LS", "RS",
)

# Positions that count as midfield for the left-footed cohort question.
MIDFIELD_CODES = ("RWM", "RM", "RCM", "CM", "CAM", "CDM", "LCM", "LM", "LWM")

# Coarse role of each position code.
ROLE_OF_POSITION = {
    "GK": "GK",
    "CB": "DEF", "RCB": "DEF", "LCB": "DEF", "RB": "DEF", "LB": "DEF", "RWB": "DEF", "LWB": "DEF",
    "CDM": "MID", "LDM": "MID", "RDM": "MID", "CM": "MID", "RCM": "MID", "LCM": "MID",
    "CAM": "MID", "LAM": "MID", "RAM": "MID", "RM": "MID", "LM": "MID", "RWM": "MID", "LWM": "MID",
    "RW": "FWD", "LW": "FWD", "CF": "FWD", "RF": "FWD", "LF": "FWD", "ST": "FWD", "LS": "FWD",
    "RS": "FWD",
}

# A "good" player is rated at least this overall.
GOOD_OVERALL = 74

# Club text that the feed uses as a placeholder for "no club".
CLUB_PLACEHOLDER = "Null"

# The line-up rule the analysis questions use.
DEFAULT_FORMATION = "4-4-2"

# The 4-4-2 rule as (position, slot, quota): 17 eligible positions folded into
# 9 slots whose quotas total 11.  The formations table carries the same rule;
# this copy lets the line-up operators run on a players table alone.
FOUR_FOUR_TWO = (
    ("GK", "GK", 1),
    ("RB", "RB", 1),
    ("LB", "LB", 1),
    ("CB", "CB", 2), ("RCB", "CB", 2), ("LCB", "CB", 2),
    ("RM", "RM", 1), ("RWM", "RM", 1),
    ("LM", "LM", 1), ("LWM", "LM", 1),
    ("CM", "CM", 2), ("RCM", "CM", 2), ("LCM", "CM", 2),
    ("CF", "CF", 1), ("RF", "CF", 1), ("LF", "CF", 1),
    ("ST", "ST", 1),
)


def club_present(club: str | Column = "club") -> Column:
    """True when the club is a real value: neither NULL nor the placeholder text."""
    c = F.col(club) if isinstance(club, str) else club
    return c.isNotNull() & (c != F.lit(CLUB_PLACEHOLDER))


def role_of(position: str | Column = "position") -> Column:
    """GK, DEF, MID or FWD for an exact position code; NULL for other text."""
    p = F.col(position) if isinstance(position, str) else position
    pairs = [F.lit(x) for kv in ROLE_OF_POSITION.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), p)
