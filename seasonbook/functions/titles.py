"""Classification of calendar events by title. Matching is literal and case-sensitive."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Keywords that identify a basketball session, and markers that identify a home or away game.
SESSION_KEYWORDS = ("🏀", "Basketball", "Training", "(Heim)", "(Auswärts)")
GAME_MARKERS = ("(Heim)", "(Auswärts)")

# Output labels for the two session kinds.
GAME = "SPIEL"
PRACTICE = "TRAINING"


def contains_any(title: Column, keywords: Sequence[str]) -> Column:
    """Check whether a title contains any keyword as a substring; false for a null title."""
    matched = reduce(
        operator.or_, (title.contains(keyword) for keyword in keywords), lit(False)
    )
    return title.isNotNull() & matched


def session_kind(title: Column, game_markers: Sequence[str] = GAME_MARKERS) -> Column:
    return when(contains_any(title, game_markers), GAME).otherwise(PRACTICE)
