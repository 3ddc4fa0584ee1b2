"""Album reports: distinct albums over the release calendar, grids and peak periods.

An album is the pair (artist_name, album_name), compared exactly; a pair with a NULL part is not
counted, but its rows still form their group, which then counts 0. Distinct counts do not add up
across groups, so each grain is counted from album rows, never summed from a finer grain.

``count_distinct`` first shuffles on (keys, artist, album) after a map-side partial aggregate, so a
busy year or a huge compilation credit spreads over many tasks instead of landing on one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstats.operators import sort_bounded, top_ties_per_group
from trackstats.plans.prepare import ALBUM_ROWS_SQL

MONTHS = list(range(1, 13))
ALBUM_TYPES = ("album", "single", "compilation")


def distinct_albums() -> F.Column:
    """Number of distinct (artist_name, album_name) pairs with both parts set."""
    return F.count_distinct("artist_name", "album_name")


def album_counts(album_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct albums per group of ``by``, NULL keys as their own group, sorted NULL first."""
    counts = album_rows.groupBy(*by).agg(distinct_albums().alias("number_of_albums"))
    return sort_bounded(counts, [F.col(c).asc_nulls_first() for c in by])


def albums_per_year(album_rows: DataFrame) -> DataFrame:
    """Distinct albums per release year."""
    return album_counts(album_rows, ["year_of_release"])


def albums_per_month(album_rows: DataFrame) -> DataFrame:
    """Distinct albums per release year and month; the monthly counts feed the peak reports."""
    return album_counts(album_rows, ["year_of_release", "month_of_release"])


def albums_per_day(album_rows: DataFrame) -> DataFrame:
    """Distinct albums per year and day of month, pooled across the year's months."""
    return album_counts(album_rows, ["year_of_release", "day_of_release"])


def albums_per_weekday(album_rows: DataFrame) -> DataFrame:
    """Distinct albums per year and weekday (Monday 0)."""
    return album_counts(album_rows, ["year_of_release", "weekday_of_release"])


def albums_per_type(album_rows: DataFrame) -> DataFrame:
    """Distinct albums per year and album type."""
    return album_counts(album_rows, ["year_of_release", "album_type"])


def _grid(album_rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Year rows with one distinct-album column per listed value, 0 in empty cells.

    The values are listed so Spark skips a pass to discover them; rows whose value is not listed
    (or NULL) still create their year's row but count in no column.
    """
    names = [str(v) for v in values]
    grid = (
        album_rows.groupBy("year_of_release")
        .pivot(column, list(values))
        .agg(distinct_albums())
    )
    return grid.select("year_of_release", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def album_month_matrix(album_rows: DataFrame, null_year_as: int | None = 0) -> DataFrame:
    """Distinct albums per year (rows) and month (columns ``1`` to ``12``), 0 in empty cells.

    With ``null_year_as`` set, the unknown year is relabelled but stays its own row, so the label
    can appear twice; with ``None`` it stays NULL. Sorted by year.
    """
    grid = _grid(album_rows, "month_of_release", MONTHS)
    if null_year_as is not None:
        grid = grid.withColumn(
            "year_of_release", F.coalesce(F.col("year_of_release"), F.lit(null_year_as)).cast("int")
        )
    return sort_bounded(grid, [F.col("year_of_release").asc_nulls_first()])


def albums_per_year_by_type_matrix(album_rows: DataFrame, types: Sequence[str] = ALBUM_TYPES) -> DataFrame:
    """Distinct albums per year with one column per album type, 0 in empty cells."""
    return sort_bounded(_grid(album_rows, "album_type", types), [F.col("year_of_release").asc_nulls_first()])


def peak_per_year(counts: DataFrame, period: str, exclude: Sequence[int] = ()) -> DataFrame:
    """Every period of each known year whose count reaches the year's greatest count.

    ``counts`` holds (year_of_release, ``period``, number_of_albums). Excluded periods and rows with
    a NULL year or period are removed before the maximum is taken, so a year can lose all winners.
    """
    kept = counts
    if exclude:
        kept = kept.where(~F.col(period).isin(list(exclude)))
    winners = top_ties_per_group(kept.where(F.col(period).isNotNull()), ["year_of_release"], "number_of_albums")
    return winners.select("year_of_release", period, F.col("number_of_albums").alias("max_albums"))


def peak_month_per_year(monthly_counts: DataFrame, exclude_months: Sequence[int] = ()) -> DataFrame:
    """Winning month or months of every known year, with the year's greatest count."""
    return peak_per_year(monthly_counts, "month_of_release", exclude_months)


def peak_month_years(monthly_counts: DataFrame, exclude_months: Sequence[int] = ()) -> DataFrame:
    """For each month that wins a year: how many years it wins and which, ascending."""
    winners = peak_month_per_year(monthly_counts, exclude_months)
    per_month = winners.groupBy("month_of_release").agg(
        F.count("year_of_release").alias("num_years"),
        F.sort_array(F.collect_set("year_of_release")).alias("years_list"),
    )
    return sort_bounded(per_month, ["month_of_release"])


def peak_month_years_no_december(monthly_counts: DataFrame) -> DataFrame:
    """Peak-month years per month with December removed before each year's peak is taken."""
    return peak_month_years(monthly_counts, exclude_months=(12,))


def peak_weekday_per_year(album_rows: DataFrame) -> DataFrame:
    """Winning weekday or weekdays (Monday 0) of every known year."""
    return peak_per_year(albums_per_weekday(album_rows), "weekday_of_release")


def peak_day_per_year(album_rows: DataFrame) -> DataFrame:
    """Winning day or days of the month of every known year (days pooled over months)."""
    return peak_per_year(albums_per_day(album_rows), "day_of_release")


def album_count_change_per_year(album_rows: DataFrame) -> DataFrame:
    """Distinct albums per known year next to the previous year present and the change.

    The yearly table is bounded by the calendar (at most one row per year), so the single ordered
    window over it is cheap whatever the catalogue size.
    """
    yearly = albums_per_year(album_rows).where(F.col("year_of_release").isNotNull())
    order = Window.orderBy("year_of_release")
    return (
        yearly.select(
            "year_of_release",
            "number_of_albums",
            F.lag("year_of_release").over(order).alias("previous_year"),
            F.lag("number_of_albums").over(order).alias("previous_albums"),
        )
        .withColumn("change", F.col("number_of_albums") - F.col("previous_albums"))
    )


def _count_sql(keys: str) -> str:
    return f"""
SELECT {keys}, count(DISTINCT (artist_name, album_name))
           FILTER (WHERE artist_name IS NOT NULL AND album_name IS NOT NULL) AS number_of_albums
FROM ({ALBUM_ROWS_SQL})
GROUP BY {keys}
ORDER BY {keys} NULLS FIRST
"""


# DuckDB statements of the album reports, over the ``raw_tracks`` view.
ALBUMS_PER_YEAR_SQL = _count_sql("year_of_release")
ALBUMS_PER_MONTH_SQL = _count_sql("year_of_release, month_of_release")
ALBUMS_PER_DAY_SQL = _count_sql("year_of_release, day_of_release")
ALBUMS_PER_WEEKDAY_SQL = _count_sql("year_of_release, weekday_of_release")
ALBUMS_PER_TYPE_SQL = _count_sql("year_of_release, album_type")


def _grid_sql(column: str, values: Sequence, year_label: str) -> str:
    cells = ",\n       ".join(
        f"count(DISTINCT (artist_name, album_name)) FILTER (WHERE {column} = {v!r} AND artist_name IS NOT NULL"
        f" AND album_name IS NOT NULL) AS \"{v}\""
        for v in values
    )
    return f"""
SELECT {year_label} AS year_of_release,
       {cells}
FROM ({ALBUM_ROWS_SQL})
GROUP BY year_of_release
"""


ALBUM_MONTH_MATRIX_SQL = _grid_sql("month_of_release", MONTHS, "CAST(coalesce(year_of_release, 0) AS INTEGER)")
ALBUM_MONTH_MATRIX_NULL_YEAR_SQL = _grid_sql("month_of_release", MONTHS, "year_of_release")
ALBUMS_PER_YEAR_BY_TYPE_MATRIX_SQL = _grid_sql("album_type", ALBUM_TYPES, "year_of_release")

_MONTHLY_SQL = f"""
SELECT year_of_release, month_of_release, CAST(number_of_albums AS INTEGER) AS n
FROM ({ALBUMS_PER_MONTH_SQL})
WHERE year_of_release IS NOT NULL AND month_of_release IS NOT NULL
"""


def _winners_sql(source: str, period: str, count_type: str) -> str:
    return f"""
SELECT c.year_of_release, c.{period}, CAST(c.n AS {count_type}) AS max_albums
FROM ({source}) c
JOIN (SELECT year_of_release, max(n) AS m FROM ({source}) GROUP BY year_of_release) y
  ON c.year_of_release = y.year_of_release AND c.n = y.m
"""


PEAK_MONTH_PER_YEAR_SQL = _winners_sql(_MONTHLY_SQL, "month_of_release", "INTEGER")

_MONTHLY_NO_DECEMBER_SQL = f"SELECT * FROM ({_MONTHLY_SQL}) WHERE month_of_release <> 12"


def _years_sql(source: str) -> str:
    return f"""
SELECT month_of_release, count(*) AS num_years, list(year_of_release ORDER BY year_of_release) AS years_list
FROM ({_winners_sql(source, 'month_of_release', 'INTEGER')})
GROUP BY month_of_release
ORDER BY month_of_release
"""


PEAK_MONTH_YEARS_SQL = _years_sql(_MONTHLY_SQL)
PEAK_MONTH_YEARS_NO_DECEMBER_SQL = _years_sql(_MONTHLY_NO_DECEMBER_SQL)


def _period_counts_sql(period: str) -> str:
    return f"""
SELECT year_of_release, {period}, number_of_albums AS n
FROM ({_count_sql('year_of_release, ' + period)})
WHERE year_of_release IS NOT NULL AND {period} IS NOT NULL
"""


PEAK_WEEKDAY_PER_YEAR_SQL = _winners_sql(_period_counts_sql("weekday_of_release"), "weekday_of_release", "BIGINT")
PEAK_DAY_PER_YEAR_SQL = _winners_sql(_period_counts_sql("day_of_release"), "day_of_release", "BIGINT")

ALBUM_COUNT_CHANGE_PER_YEAR_SQL = f"""
SELECT year_of_release, number_of_albums,
       lag(year_of_release) OVER (ORDER BY year_of_release) AS previous_year,
       lag(number_of_albums) OVER (ORDER BY year_of_release) AS previous_albums,
       number_of_albums - lag(number_of_albums) OVER (ORDER BY year_of_release) AS change
FROM ({ALBUMS_PER_YEAR_SQL})
WHERE year_of_release IS NOT NULL
ORDER BY year_of_release
"""

ALBUMS_PER_MONTH_IN_ZONE_SQL = """
SELECT CAST(year(d) AS INTEGER) AS year_of_release, CAST(month(d) AS INTEGER) AS month_of_release,
       count(DISTINCT (artist_name, album_name))
           FILTER (WHERE artist_name IS NOT NULL AND album_name IS NOT NULL) AS number_of_albums
FROM (
    SELECT *, DATE '1970-01-01'
              + CAST((release_date - 14400000 - (((release_date - 14400000) % 86400000) + 86400000) % 86400000)
                     // 86400000 AS INTEGER) AS d
    FROM raw_tracks
    WHERE valence IS NOT NULL
)
GROUP BY 1, 2
"""
