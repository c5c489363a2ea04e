"""Tables and Markdown rendering for an athlete's annual review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    dayofyear,
    format_string,
    lit,
    when,
)

from seasonbook.functions.formatting import (
    MONTH_DAY,
    MONTH_NAMES,
    WEEKDAY_NAMES,
    fill,
    format_metric,
    format_time,
)
from seasonbook.functions.measures import METRES_PER_KM
from seasonbook.keys import ATHLETE_YEAR_KEY
from seasonbook.operators.energy import calorie_trend, weekly_calories
from seasonbook.operators.heatmap import time_of_week_heatmap
from seasonbook.operators.records import highlight_values
from seasonbook.operators.sports import sport_distribution
from seasonbook.operators.summary import year_summary
from seasonbook.operators.totals import monthly_sport_hours
from seasonbook.reports.markdown import (
    Section,
    aggregate_sections,
    format_table_header,
    format_table_row,
)

# Builders for the summary and the four chart tables. Each takes cleaned, labelled activities.
REVIEW_TABLES = {
    "summary": year_summary,
    "calorie_trend": calorie_trend,
    "time_of_week": time_of_week_heatmap,
    "monthly_hours": monthly_sport_hours,
    "sport_distribution": sport_distribution,
}
# Tables that can be built from pre-aggregated `day_totals` instead of individual activities.
ADDITIVE_REVIEW_TABLES = {"calorie_trend", "monthly_hours", "sport_distribution"}

# Templates for the annual review.
FILE_NAME_TEMPLATE = "year_review_{log_year}_athlete_{athlete_id}.md"
OVERVIEW_TEMPLATE = """\
## Annual Statistics

| Total Time | Activities | Total Distance | Elevation Gain | Active Calories |
| :--- | :--- | :--- | :--- | :--- |
| **{time_text}** | **{activities}** | **{distance_text}** | **{elevation_text}** \
| **{calories_text}** |

### Consistency & Recovery

- **Longest Active Streak:** {longest_active_streak} days
- **Full Rest Days:** {rest_days} days

## Season Highlights

{highlights}"""
HIGHLIGHT_TEMPLATES = (
    "- ⏱️ **Longest Workout:** {longest_text}",
    "- 📏 **Max Distance:** {farthest_text}",
    "- 🔥 **Highest Burn:** {burn_text}",
    "- 🚀 **Fastest Ride (≥ 50 km):** {fastest_text}",
)
DOCUMENT_TEMPLATE = f"""\
# {{log_year}} Year in Review: Basketball & Endurance

{{overview}}

## Calorie Balance: Total Expenditure & Training

{format_table_header("Week Ending", "Active kcal", "Total kcal", "14-Day Trend (kcal per Day)")}
{{calorie_trend}}

## Training Time Distribution (Exact Duration per Hour)

{format_table_header("Hour", *WEEKDAY_NAMES)}
{{time_of_week}}

## Monthly Training Hours by Discipline

{format_table_header("Discipline", *MONTH_NAMES)}
{{monthly_hours}}

## Training Time by Discipline (Cut-off < 5%)

{format_table_header("Discipline", "Hours", "Share")}
{{sport_distribution}}

---
*Athlete {{athlete_id}}*
"""


def summary_text_columns() -> dict[str, Column]:
    """Build text columns for summary totals and highlights. Missing highlights are null."""
    values = highlight_values()

    def format_with_unit(
        name: str, unit: str, digits: int = 0, grouped: bool = False
    ) -> Column:
        return concat(format_metric(col(name), digits, grouped), lit(f" {unit}"))

    def format_highlight(
        name: str, template: str, digits: int = 1, **template_args: Column
    ) -> Column:
        day = format_time(col(f"{name}.activity_date"), MONTH_DAY)
        return fill(
            template,
            value=format_metric(values[name], digits),
            day=day,
            **template_args,
        )

    ride_km = format_metric(col("fastest.distance") / METRES_PER_KM, 1)
    return {
        "time_text": format_with_unit("hours", "h", digits=1),
        "distance_text": format_with_unit("distance_km", "km"),
        "elevation_text": format_with_unit("elevation_m", "m"),
        "calories_text": format_with_unit("calories", "kcal", grouped=True),
        "longest_text": format_highlight(
            "longest", "{value} h on {day} ({longest.sport})"
        ),
        "farthest_text": format_highlight(
            "farthest", "{value} km on {day} ({farthest.sport})"
        ),
        "burn_text": format_highlight(
            "most_calories", "{value} kcal in a single session on {day}", 0
        ),
        "fastest_text": format_highlight(
            "fastest", "{value} km/h avg over {km} km on {day}", km=ride_km
        ),
    }


def format_summary_metrics(summary: DataFrame) -> DataFrame:
    """Format each athlete-year's totals and highlights as they appear in the review."""
    text_columns = (
        column.alias(name) for name, column in summary_text_columns().items()
    )
    return summary.select(*ATHLETE_YEAR_KEY, *text_columns)


def render_review_documents(
    activities: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Render one `markdown` document and its `file_name` per athlete-year from `REVIEW_TABLES`.

    Weekly calories are computed directly from the activities or their `day_totals`, which have far
    fewer rows than the daily trend table.
    """
    hour = col("hour_of_day")
    sections = {
        "overview": _overview_section(tables["summary"]),
        "calorie_trend": _weekly_section(weekly_calories(activities)),
        "time_of_week": Section(
            _pivot_hours(tables["time_of_week"], "hour_of_day", "weekday_no", range(7)),
            hour,
            format_table_row(format_string("%02d:00", hour), "cells"),
        ),
        "monthly_hours": Section(
            _pivot_hours(tables["monthly_hours"], "sport", "month_no", range(1, 13)),
            lit(0),
            format_table_row("sport", "cells"),
        ),
        "sport_distribution": _sport_distribution_section(tables["sport_distribution"]),
    }
    return aggregate_sections(sections, ATHLETE_YEAR_KEY).select(
        *ATHLETE_YEAR_KEY,
        fill(FILE_NAME_TEMPLATE).alias("file_name"),
        fill(DOCUMENT_TEMPLATE).alias("markdown"),
    )


def _overview_section(summary: DataFrame) -> Section:
    highlights = concat_ws("\n", *map(fill, HIGHLIGHT_TEMPLATES))
    formatted_summary = summary.withColumns(summary_text_columns())
    return Section(
        formatted_summary, lit(0), fill(OVERVIEW_TEMPLATE, highlights=highlights)
    )


def _weekly_section(weeks: DataFrame) -> Section:
    calories = (
        format_metric(col(name), grouped=True) for name in ("active", "total", "trend")
    )
    line = format_table_row(format_time(col("last_date"), MONTH_DAY), *calories)
    return Section(weeks, dayofyear("last_date"), line)


def _pivot_hours(
    df: DataFrame, group_col: str, pivot_col: str, pivot_values: Sequence[int]
) -> DataFrame:
    """Pivot hours on `pivot_col` per athlete-year and `group_col`, concatenated into `cells`."""
    hours = (
        F.sum(when(col(pivot_col) == pivot_value, col("hours")))
        for pivot_value in pivot_values
    )
    cells = concat_ws(" | ", *(format_metric(value, 1) for value in hours))
    return df.groupBy(*ATHLETE_YEAR_KEY, group_col).agg(cells.alias("cells"))


def _sport_distribution_section(distribution: DataFrame) -> Section:
    share = concat(format_metric(col("share_pct"), 1), lit("%"))
    line = format_table_row("sport", format_metric(col("hours"), 1), share)
    return Section(distribution, col("sport_rank"), line)
