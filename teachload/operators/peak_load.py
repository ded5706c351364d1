"""The highest weekly load a person carries at any one time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teachload.functions import parse_hours, rnorm

HOURS_SUM = "decimal(20,2)"


def peak_weekly_load(sections: DataFrame, faculty: DataFrame) -> DataFrame:
    """Per person the highest hours of sections running on the same day, and the days over their limit.

    A section runs from its start date up to its end date, which is not included. Exact repeats count
    once and unreadable hours add nothing. ``peak_from`` is the first day with the highest load;
    ``days_over`` is null without a limit, which is the smallest one if a person is listed repeatedly.

    Each section adds its hours at its start and takes them off at its end. These changes are summed
    per person and date before any person's dates meet, so the running sum goes over a calendar's
    dates, however many sections a person has.
    """
    limits = faculty.select(rnorm("FacultyID").alias("faculty_key"), "MaxLoadHoursPerWeek").where("faculty_key is not null").groupBy(
        "faculty_key").agg(F.min("MaxLoadHoursPerWeek").alias("max_load"))
    hours = F.coalesce(parse_hours("ScheduledHoursPerWeek"), F.lit(0)).cast("decimal(10,2)")
    running = sections.where("StartDate < EndDate and FacultyID is not null").distinct().select(
        rnorm("FacultyID").alias("faculty_key"),
        F.explode(F.array(
            F.struct(F.col("StartDate").alias("day"), hours.alias("hours"), F.lit(1).alias("rows")),
            F.struct(F.col("EndDate").alias("day"), (-hours).cast("decimal(10,2)").alias("hours"), F.lit(-1).alias("rows")),
        )).alias("change"),
    )
    changes = running.groupBy("faculty_key", "change.day").agg(F.sum("change.hours").alias("hours"), F.sum("change.rows").alias("rows"))
    dates = Window.partitionBy("faculty_key").orderBy("day")
    loads = changes.select(
        "faculty_key", "day", F.sum("hours").over(dates).cast(HOURS_SUM).alias("load"), F.sum("rows").over(dates).alias("running"),
        F.date_diff(F.lead("day").over(dates), "day").alias("days"),
    ).where("running > 0")
    # Of equal loads the earliest day is the largest after its sign is turned.
    highest = F.max(F.struct(F.col("load"), (-F.unix_date("day")).alias("d")))
    over = F.sum(F.when(F.col("load") > F.col("max_load"), F.col("days")).otherwise(0))
    found = loads.join(limits, "faculty_key").groupBy("faculty_key", "max_load").agg(highest.alias("peak"), over.alias("over"))
    return found.select(
        "faculty_key", "max_load", F.col("peak.load").alias("peak_hours"), F.date_from_unix_date(-F.col("peak.d")).alias("peak_from"),
        F.when(F.col("max_load").isNotNull(), F.col("over")).cast("bigint").alias("days_over"),
    )
