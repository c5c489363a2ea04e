"""Key columns that identify rows throughout the library."""

ATHLETE_KEY = ["athlete_id"]
ATHLETE_YEAR_KEY = ["athlete_id", "log_year"]
ACTIVITY_KEY = ["athlete_id", "activity_id"]
EVENT_KEY = ["athlete_id", "event_id"]
