"""The league schema: ten typed tables, their keys, references and limits.

Everything that validation, loading and extraction need to know about the
tables lives here, so the jobs themselves stay free of table-specific lists.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "decimal(3,2)": DecimalType(3, 2),
    "decimal(4,2)": DecimalType(4, 2),
    "decimal(5,2)": DecimalType(5, 2),
    "decimal(10,2)": DecimalType(10, 2),
}

# Counters of one appearance, in table order; xg/xa and psxg_against are decimals.
PLAYER_STAT_COUNTERS_1 = [
    "minutes", "goals", "assists", "pens_made", "pens_attempted", "shots_attempted",
    "shots_on_target", "yellow_cards", "red_cards", "touches", "tackles",
    "interceptions", "blocks",
]
PLAYER_STAT_COUNTERS_2 = [
    "passes_attempted", "passes_completed", "dribbles_attempted", "dribbles_completed",
    "crosses", "throw_ins", "corner_kicks", "shots_blocked", "passes_blocked",
    "clearances", "fouls_committed", "fouls_drawn", "offsides", "pens_won",
    "pens_conceded", "own_goals", "shot_creating_actions", "goal_creating_actions",
    "recoveries", "aeriel_duels_won", "aeriel_duels_lost", "sot_against",
    "goals_against", "saves",
]

COLUMNS: dict[str, list[tuple[str, str]]] = {
    "venue": [("name", "string"), ("city", "string"), ("capacity", "int"), ("year_opened", "int")],
    "club": [("name", "string"), ("founding_year", "int"), ("stadium", "string")],
    "club_member": [
        ("member_id", "bigint"), ("name", "string"), ("date_of_birth", "date"),
        ("nationality", "string"), ("club", "string"), ("height", "decimal(3,2)"),
    ],
    "player": [
        ("member_id", "bigint"), ("position", "string"), ("shirt_number", "int"),
        ("market_value_euros", "decimal(10,2)"),
    ],
    "manager": [("member_id", "bigint"), ("titles", "int"), ("years_of_service", "int")],
    "contract": [
        ("member_id", "bigint"), ("start_date", "date"),
        ("weekly_wage_pounds", "decimal(10,2)"), ("end_date", "date"),
    ],
    "fixture": [("match_id", "bigint"), ("date", "date"), ("home_club", "string"), ("away_club", "string")],
    "club_stat": [
        ("club_stat_id", "bigint"), ("match_id", "bigint"), ("club", "string"),
        ("goals_scored", "int"), ("possession", "decimal(5,2)"),
    ],
    "goal": [
        ("goal_id", "bigint"), ("minute", "string"), ("half", "int"), ("xg", "decimal(4,2)"),
        ("psxg", "decimal(4,2)"), ("yards_out", "int"), ("body_part", "string"),
        ("method", "string"), ("match_id", "bigint"), ("scorer_id", "bigint"),
        ("assist_id", "bigint"), ("club", "string"),
    ],
    "player_stat": (
        [("stat_id", "bigint"), ("match_id", "bigint"), ("member_id", "bigint")]
        + [(c, "int") for c in PLAYER_STAT_COUNTERS_1]
        + [("xg", "decimal(4,2)"), ("xa", "decimal(4,2)")]
        + [(c, "int") for c in PLAYER_STAT_COUNTERS_2]
        + [("psxg_against", "decimal(4,2)"), ("subbed_in", "boolean"),
           ("subbed_off", "boolean"), ("started", "boolean")]
    ),
}

PAGE_STORE_COLUMNS = [("page_id", "bigint"), ("url", "string"), ("fetched_at", "timestamp"), ("html", "string")]

# Parents before children: the order in which a full refresh writes tables.
LOAD_ORDER = [
    "venue", "club", "club_member", "player", "manager", "contract",
    "fixture", "club_stat", "goal", "player_stat",
]

TABLES = LOAD_ORDER


def struct_type(table: str) -> StructType:
    """Spark schema of a league table (or of ``page_store``)."""
    cols = PAGE_STORE_COLUMNS if table == "page_store" else COLUMNS[table]
    return StructType([StructField(n, _TYPES[t], True) for n, t in cols])


def column_names(table: str) -> list[str]:
    return [n for n, _ in COLUMNS[table]]


def column_type(table: str, column: str) -> str:
    return dict(COLUMNS[table])[column]


def primary_key(table: str) -> str:
    """Every table is keyed by its first column."""
    return COLUMNS[table][0][0]


# The fifteen references of the schema: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("club", "stadium", "venue", "name"),
    ("club_member", "club", "club", "name"),
    ("player", "member_id", "club_member", "member_id"),
    ("manager", "member_id", "club_member", "member_id"),
    ("contract", "member_id", "club_member", "member_id"),
    ("fixture", "home_club", "club", "name"),
    ("fixture", "away_club", "club", "name"),
    ("club_stat", "club", "club", "name"),
    ("club_stat", "match_id", "fixture", "match_id"),
    ("goal", "match_id", "fixture", "match_id"),
    ("goal", "scorer_id", "club_member", "member_id"),
    ("goal", "assist_id", "club_member", "member_id"),
    ("goal", "club", "club", "name"),
    ("player_stat", "match_id", "fixture", "match_id"),
    ("player_stat", "member_id", "club_member", "member_id"),
]

# Allowed values of the two goal enumerations.
ENUMS = {
    ("goal", "body_part"): ["Left Foot", "Right Foot", "Head", "Other"],
    ("goal", "method"): ["Open Play", "Penalty", "Free Kick"],
}

# Maximum string length in characters; 100 unless listed here.
STRING_LIMIT_DEFAULT = 100
STRING_LIMITS = {("club_member", "nationality"): 50, ("player", "position"): 50}

POSITIONS = ["Goalkeeper", "Defender", "Midfielder", "Forward"]


def string_limit(table: str, column: str) -> int:
    return STRING_LIMITS.get((table, column), STRING_LIMIT_DEFAULT)


def string_columns(table: str) -> list[str]:
    return [n for n, t in COLUMNS[table] if t == "string"]


# Player stat tables on a match report, by the family word in the table id.
# Each maps the page's data-stat cell name to the player_stat column it fills.
STAT_FAMILIES: dict[str, dict[str, str]] = {
    "summary": {
        "minutes": "minutes", "goals": "goals", "assists": "assists",
        "pens_made": "pens_made", "pens_att": "pens_attempted",
        "shots": "shots_attempted", "shots_on_target": "shots_on_target",
        "cards_yellow": "yellow_cards", "cards_red": "red_cards", "touches": "touches",
        "tackles": "tackles", "interceptions": "interceptions", "blocks": "blocks",
        "xg": "xg", "xg_assist": "xa", "sca": "shot_creating_actions",
        "gca": "goal_creating_actions", "passes": "passes_attempted",
        "passes_completed": "passes_completed", "take_ons": "dribbles_attempted",
        "take_ons_won": "dribbles_completed",
    },
    "passing_types": {"crosses": "crosses", "throw_ins": "throw_ins", "corner_kicks": "corner_kicks"},
    "defense": {"blocked_shots": "shots_blocked", "blocked_passes": "passes_blocked", "clearances": "clearances"},
    "misc": {
        "fouls": "fouls_committed", "fouled": "fouls_drawn", "offsides": "offsides",
        "pens_won": "pens_won", "pens_conceded": "pens_conceded", "own_goals": "own_goals",
        "ball_recoveries": "recoveries", "aerials_won": "aeriel_duels_won",
        "aerials_lost": "aeriel_duels_lost",
    },
    "keeper": {
        "gk_shots_on_target_against": "sot_against", "gk_goals_against": "goals_against",
        "gk_saves": "saves", "gk_psxg": "psxg_against",
    },
}

STAT_FAMILY_ORDER = ["summary", "passing_types", "defense", "misc", "keeper"]
