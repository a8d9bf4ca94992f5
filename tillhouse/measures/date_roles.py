"""Calendars for role-playing dimension dates, which fall outside the range of the sales calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_by_name, sum_by
from tillhouse.star.model import DATE_ROLES, Star

# Drill-down levels in order, each mapped to the calendar column used as its label.
DRILL_LEVELS = {
    "year": "year",
    "quarter": "quarter_name",
    "month": "month_name",
    "day": "day",
}


def build_role_calendars(dates: DataFrame) -> DataFrame:
    """Build a daily calendar per `role`, covering the full years that its `full_date` values span."""
    day = F.col("full_date")
    return (
        dates.groupBy("role")
        .agg(F.sequence(F.year(F.min(day)), F.year(F.max(day))).alias("years"))
        .selectExpr("role", "explode(years) AS year")
        .selectExpr(
            "*",
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) full_date",
        )
        .withColumns(
            {
                "quarter": F.quarter(day),
                "quarter_name": F.concat(F.lit("Qtr "), F.quarter(day)),
                "month": F.month(day),
                "month_name": F.date_format(day, "MMMM"),
                "day": F.dayofmonth(day),
            }
        )
    )


def role_drilldown(star: Star) -> DataFrame:
    """Count dimension members by year, quarter, month and day for each date role."""
    dates = union_by_name(
        star.members(dimension, [column]).selectExpr(
            f"'{role}' AS role", f"{column} AS full_date"
        )
        for role, (dimension, column) in DATE_ROLES.items()
    )
    counts = (
        dates.dropna().groupBy("role", "full_date").agg(F.count("*").alias("members"))
    )
    days = (
        build_role_calendars(counts)
        .join(counts, ["role", "full_date"], "left")
        .fillna(0, "members")
    )

    day = F.col("full_date")
    periods = (
        F.struct(
            F.lit(level).alias("level"),
            (day if level == "day" else F.trunc(day, level)).alias("period_start"),
            F.col(label).cast("string").alias("label"),
        )
        for level, label in DRILL_LEVELS.items()
    )
    exploded = days.select("role", F.inline(F.array(*periods)), "members")
    return sum_by(exploded, ["role", "level", "period_start", "label"], ["members"])
