"""Annual reviews, year comparisons and calendar sync for many athletes, on Apache Spark."""

__version__ = "0.1.0"
