"""Travel times between areas, from every recorded passage of one to another.

A journey is a row of visits: unbroken runs of points in one grid cell. It passes from visit
``i`` to visit ``j`` if neither cell occurs between them, that is, if ``j`` comes before the
journey's next visit to i's cell, and ``i`` after its last visit to j's cell. So each visit is
compared only with those before the next visit to its own cell: at most visits times distinct
cells of a journey, however often it goes back and forth. Visits are compared in blocks,
which spreads the journey of a tracker that never stops over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.functions.timefmt import MICROS_PER_MINUTE, hour_of_day, micros_between
from trailspark.operators.journeys import DEFAULT_PAUSE_MINUTES, split_journeys
from trailspark.operators.ordered_groups import POSITION, PREVIOUS, SIZE, exact_medians, number_in_groups
from trailspark.operators.speeds import CELL, DEFAULT_CELLS_PER_DEGREE, grid_cell
from trailspark.session import output_root
from trailspark.sources.sinks import new_version, save_and_reload

# Visits of one journey that are compared in one group.
VISITS_PER_BLOCK = 64

_JOURNEY = ["trip", "journey"]
FROM_TO = [f"{side}_{c}" for side in ("from", "to") for c in CELL]


def cell_visits(points: DataFrame, cells_per_degree: float, pause_minutes: float) -> DataFrame:
    """One row per visit: trip, journey, ``visit`` (from 1), cell, ``entered``, ``left``, and the visits before and after
    to the same cell (``last_visit``, 0 if none; ``next_visit``, one more than the journey's visits if none).

    ``left`` is null for a journey's last visit, from which nothing is reached.
    """
    timed = split_journeys(points, pause_minutes).where(F.col("time").isNotNull())
    placed = timed.select(*_JOURNEY, "seq", "time", *grid_cell(cells_per_degree))
    along = number_in_groups(placed, _JOURNEY, ["seq"], ["time", *CELL])
    stays = F.lit(True)
    for c in CELL:
        stays &= F.col(f"{PREVIOUS}.{c}").eqNullSafe(F.col(c))
    starts = along.where(F.col(PREVIOUS).isNull() | ~stays)
    starts = starts.select(*_JOURNEY, "seq", F.col("time").alias("entered"), F.col(f"{PREVIOUS}.time").alias("_before"), *CELL)
    visits = number_in_groups(starts, _JOURNEY, ["seq"]).withColumnsRenamed({POSITION: "visit", SIZE: "_visits"})
    visits = number_in_groups(visits, [*_JOURNEY, *CELL], ["visit"], ["visit"])
    visits = visits.withColumn("last_visit", F.coalesce(F.col(f"{PREVIOUS}.visit"), F.lit(0)))
    # What a later visit knows about an earlier one: when it ended, and that its cell was visited again.
    ended = visits.where("visit > 1").select(*_JOURNEY, (F.col("visit") - 1).alias("visit"), F.col("_before").alias("left"))
    again = visits.where("last_visit > 0").select(
        *_JOURNEY, F.col("last_visit").alias("visit"), F.col("visit").alias("_again")
    )
    known = visits.join(ended, [*_JOURNEY, "visit"], "left").join(again, [*_JOURNEY, "visit"], "left")
    following = F.coalesce("_again", F.col("_visits") + 1).alias("next_visit")
    return known.select(*_JOURNEY, "visit", *CELL, "entered", "left", "last_visit", following)


def cell_passages(visits: DataFrame, block: int = VISITS_PER_BLOCK) -> DataFrame:
    """trip, from and to cell, ``hour`` of leaving and ``minutes`` of each passage; clocks that ran backwards give none."""
    sources = visits.where(F.col("visit") + 1 < F.col("next_visit")).select(
        *_JOURNEY, F.col("visit").alias("_from"), "next_visit", "left", *[F.col(c).alias(f"from_{c}") for c in CELL],
        F.explode(
            F.sequence(F.floor((F.col("visit") + 1) / block), F.floor((F.col("next_visit") - 1) / block))
        ).alias("_block"),
    )
    targets = visits.select(
        *_JOURNEY, F.col("visit").alias("_to"), "last_visit", "entered", *[F.col(c).alias(f"to_{c}") for c in CELL],
        F.floor(F.col("visit") / block).alias("_block"),
    )
    passes = (F.col("_from") < F.col("_to")) & (F.col("_to") < F.col("next_visit")) & (F.col("last_visit") < F.col("_from"))
    minutes = micros_between("left", "entered") / float(MICROS_PER_MINUTE)
    return (
        sources.join(targets, [*_JOURNEY, "_block"])
        .where(passes)
        .select("trip", *FROM_TO, hour_of_day("left").alias("hour"), minutes.alias("minutes"))
        .where("minutes >= 0")
    )


def travel_times_by_hour(
    points: DataFrame,
    cells_per_degree: float = DEFAULT_CELLS_PER_DEGREE,
    pause_minutes: float = DEFAULT_PAUSE_MINUTES,
) -> DataFrame:
    """Passages, trips and median minutes from cell to cell by hour, next to the usual minutes at all hours.

    Repeated rows count once; points without time are left out. Medians are exact.
    """
    spark = points.sparkSession
    root = output_root(spark)
    # Visits are read by both sides of a join, passages by three aggregates.
    visits = cell_visits(points, cells_per_degree, pause_minutes)
    visits = save_and_reload(spark, visits, new_version(f"{root}/cell_visits"), compression="zstd")
    passages = save_and_reload(spark, cell_passages(visits), new_version(f"{root}/cell_passages"), compression="zstd")
    counts = passages.groupBy(*FROM_TO, "hour").agg(
        F.count("*").alias("passages"), F.count_distinct("trip").alias("trips")
    )
    by_hour = exact_medians(passages, [*FROM_TO, "hour"], "minutes", "median_minutes")
    usual = exact_medians(passages, FROM_TO, "minutes", "usual_minutes")
    return counts.join(by_hour, [*FROM_TO, "hour"]).join(usual, FROM_TO).select(
        *FROM_TO, "hour", "passages", "trips", "median_minutes", "usual_minutes"
    )
