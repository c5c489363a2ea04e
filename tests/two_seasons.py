"""Two years of synthetic activities for one athlete, small enough to verify results by hand."""

from tests.building import activity

_COLUMNS = ("seq", "distance", "calories", "elevation_gain", "average_speed")

TWO_SEASONS = [
    activity(start, duration, activity_type, **dict(zip(_COLUMNS, values)))
    for start, duration, activity_type, *values in [
        ("2024-01-01 10:30:00", 7200, "road_biking", 1, 50000, 1000, 400, 7.0),
        ("2024-01-02 09:00:00", 14400, "gravel_cycling", 2, 80000, 2000, 900, 5.5),
        ("2024-01-03 19:00:00", 5400, "basketball", 3, None, 1200, None, None),
        ("2024-01-03 08:00:00", 900, "cycling", 4, 5000, 100, 10, 5.6),
        ("2024-02-29 07:00:00", 2700, "yoga", 5, None, None, None, None),
        ("2024-12-31 23:30:00", 5400, "running", 6, 15000, 2000, 90, 2.8),
        ("2025-03-01 10:00:00", 3600, "road_biking", 7, 40000, 800, 200, 11.0),
        ("2025-03-02 10:00:00", 3600, "running", 8, 10000, 700, None, 2.8),
        ("2025-03-04 18:00:00", 1800, "strength_training", 9, None, 0, None, None),
    ]
]
