"""Tables and Markdown rendering for an athlete's year-over-year comparison report."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from seasonbook.functions.formatting import delta_label, fill, format_metric
from seasonbook.functions.measures import clamp
from seasonbook.keys import ATHLETE_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators import comparison
from seasonbook.operators.comparison import SPORT_METRICS, YearPair
from seasonbook.operators.consistency import CONSISTENCY_METRICS
from seasonbook.operators.totals import CORE_METRICS
from seasonbook.reports.markdown import (
    Section,
    aggregate_sections,
    format_table_header,
    format_table_row,
)


class MetricStyle(NamedTuple):
    label: str
    unit: str = ""
    digits: int = 0
    grouped: bool = False


# Builders for the delta and chart tables. Each takes labelled activities and the year pair.
COMPARISON_TABLES = {
    "deltas": comparison.year_deltas,
    "top_sports": comparison.yoy_top_sports,
    "cumulative_hours": comparison.cumulative_hours,
    "monthly_volume": comparison.monthly_volume,
    "mix_shift": comparison.sport_mix_shift,
    "calorie_distribution": comparison.calorie_distributions,
    "ride_progression": comparison.ride_progression,
}
# Tables that can be built from pre-aggregated `day_totals` instead of individual activities.
ADDITIVE_COMPARISON_TABLES = COMPARISON_TABLES.keys() - {"ride_progression"}

# Labels, number formats and templates for the comparison report.
METRIC_STYLES = {
    "hours": MetricStyle("Total Time", " h", digits=1),
    "activities": MetricStyle("Activities"),
    "mean_hours": MetricStyle("Avg. Duration", " h", digits=1),
    "distance_km": MetricStyle("Distance", " km"),
    "elevation_m": MetricStyle("Elevation", " m"),
    "calories": MetricStyle("Active Calories", " kcal", grouped=True),
    "rest_days": MetricStyle("Full Rest Days"),
    "longest_active_streak": MetricStyle("Longest Active Streak", " days"),
    "longest_off_streak": MetricStyle("Longest Off Streak", " days"),
}
FILE_NAME_TEMPLATE = "comparison_{year_1}_vs_{year_2}_athlete_{athlete_id}.md"
DELTA_TABLE_HEADER = format_table_header("Metric", "{year_1}", "{year_2}", "Delta")
SPORT_BLOCK_TEMPLATE = f"### {{sport}}\n\n{DELTA_TABLE_HEADER}\n{{lines}}\n"
DOCUMENT_TEMPLATE = f"""\
# Year over Year Comparison: {{year_1}} vs {{year_2}}

## YoY Core Metrics

{DELTA_TABLE_HEADER}
{{core}}

## Consistency & Recovery

{DELTA_TABLE_HEADER}
{{consistency}}

## YoY Metrics by Top 5 Disciplines

{{top_sports}}
## Cumulative Training Hours Over the Year

{format_table_header("Through Day", "{year_1}", "{year_2}")}
{{cumulative_hours}}

## Monthly Training Volume Comparison

{format_table_header("Month", "{year_1}", "{year_2}")}
{{monthly_volume}}

## Discipline Shift (Percentage of Total Time)

{format_table_header("Discipline", "{year_1}", "{year_2}")}
{{mix_shift}}

## Distribution of Active Calories per Workout Day

{format_table_header("Year", "Days", "Lower Whisker", "Q1", "Median", "Q3", "Upper Whisker", "Outliers")}
{{calorie_distribution}}

## Cycling Progression: Pushing the Limits

{format_table_header("Distance", "Year", "Rides", "Mean Climb (m)", "Highest Climb (m)", "Longest (km)")}
{{ride_progression}}

---
*Athlete {{athlete_id}}*
"""

_SHOWN_DAYS = [*range(14, 365, 14), 365]
_DISTANCE_BIN_KM = 25
_MAX_DISTANCE_BIN = 8


def format_delta_rows(deltas: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Filter to `metrics` and add each one's position (`line_no`) and table row (`line_text`)."""
    line_no = col("line_no")
    values = [col("value_1"), col("value_2")]
    style_fields = zip(*(METRIC_STYLES[metric] for metric in metrics))
    label, unit, digits, grouped = (
        get(lit(list(f)), line_no - 1) for f in style_fields
    )
    value_cells = (
        concat(format_metric(value, digits, grouped), unit) for value in values
    )
    line_text = format_table_row(
        fill("**{label}**", label=label), *value_cells, delta_label(*values)
    )
    position = array_position(lit(list(metrics)), col("metric")).cast("int")
    selected_deltas = deltas.withColumn("line_no", position).filter(line_no > 0)
    return selected_deltas.withColumn("line_text", line_text)


def render_comparison_documents(
    tables: Mapping[str, DataFrame], years: YearPair
) -> DataFrame:
    """Render one `markdown` document and its `file_name` per athlete from `COMPARISON_TABLES`."""
    year_labels = {f"year_{side}": lit(year) for side, year in years.sides.items()}
    line_no = col("line_no")
    line_text = col("line_text")
    sections = {
        "core": Section(
            format_delta_rows(tables["deltas"], CORE_METRICS), line_no, line_text
        ),
        "consistency": Section(
            format_delta_rows(tables["deltas"], CONSISTENCY_METRICS), line_no, line_text
        ),
        "top_sports": _top_sports_section(tables["top_sports"], year_labels),
        "cumulative_hours": _cumulative_hours_section(tables["cumulative_hours"]),
        "monthly_volume": Section(
            tables["monthly_volume"],
            col("month_no"),
            format_table_row("month_name", *_format_hours("hours")),
        ),
        "mix_shift": _sport_mix_section(tables["mix_shift"], years),
        "calorie_distribution": _distribution_section(
            tables["calorie_distribution"], years
        ),
        "ride_progression": _ride_distance_section(tables["ride_progression"], years),
    }
    return aggregate_sections(sections, ATHLETE_KEY).select(
        *ATHLETE_KEY,
        fill(FILE_NAME_TEMPLATE, **year_labels).alias("file_name"),
        fill(DOCUMENT_TEMPLATE, **year_labels).alias("markdown"),
    )


def _format_hours(prefix: str) -> list[Column]:
    return [
        concat(format_metric(col(f"{prefix}_{side}"), 1), lit(" h")) for side in (1, 2)
    ]


def _year_sort_key(years: YearPair) -> Column:
    return (col("log_year") == years.other).cast("int")


def _top_sports_section(
    top_sports: DataFrame, year_labels: Mapping[str, Column]
) -> Section:
    lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    blocks = (
        format_delta_rows(top_sports, SPORT_METRICS)
        .groupBy(*ATHLETE_KEY, "sport", "sport_rank")
        .agg(array_join(lines, "\n").alias("lines"))
    )
    return Section(blocks, col("sport_rank"), fill(SPORT_BLOCK_TEMPLATE, **year_labels))


def _cumulative_hours_section(cumulative: DataFrame) -> Section:
    """Build a section with the running totals at every 14th day and at year end."""
    day = col("day_of_year")
    period_end_totals = cumulative.filter(day.isin(_SHOWN_DAYS))
    return Section(
        period_end_totals, day, format_table_row(day, *_format_hours("cumulative"))
    )


def _sport_mix_section(mix_shift: DataFrame, years: YearPair) -> Section:
    shares = (
        F.max(when(col("log_year") == year, col("share_pct"))) for year in years.both
    )
    line = format_table_row(
        "sport", *(concat(format_metric(share, 1), lit("%")) for share in shares)
    )
    sports = mix_shift.groupBy(*ATHLETE_KEY, "sport").agg(line.alias("line"))
    return Section(sports, lit(0), col("line"))


def _distribution_section(distribution: DataFrame, years: YearPair) -> Section:
    box_plot_columns = ("whisker_low", "q1", "q2", "q3", "whisker_high")
    outliers = array_join(
        transform("outliers", lambda value: format_metric(value)), ", "
    )
    line = format_table_row(
        "log_year",
        "workout_days",
        *(format_metric(col(name)) for name in box_plot_columns),
        nullif(outliers, lit("")),
    )
    return Section(distribution, _year_sort_key(years), line)


def _ride_distance_section(rides: DataFrame, years: YearPair) -> Section:
    """Aggregate rides into distance bins, since one line per ride would grow without bound."""
    bin_col = col("band")
    bin_index = clamp(
        floor(col("distance_km") / _DISTANCE_BIN_KM), 0, _MAX_DISTANCE_BIN
    )
    bin_stats = rides.groupBy(*ATHLETE_YEAR_KEY, bin_index.alias("band")).agg(
        count("*").alias("rides"),
        format_metric(avg("elevation_m")).alias("mean_climb"),
        format_metric(F.max("elevation_m")).alias("highest_climb"),
        format_metric(F.max("distance_km"), 1).alias("longest"),
    )
    bounds = {
        "low": bin_col * _DISTANCE_BIN_KM,
        "high": (bin_col + 1) * _DISTANCE_BIN_KM,
    }
    label = when(
        bin_col == _MAX_DISTANCE_BIN, fill("{low} km and more", **bounds)
    ).otherwise(fill("{low} to {high} km", **bounds))
    line = format_table_row(
        label, "log_year", "rides", "mean_climb", "highest_climb", "longest"
    )
    return Section(bin_stats, bin_col * 2 + _year_sort_key(years), line)
