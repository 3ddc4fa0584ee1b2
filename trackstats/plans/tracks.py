"""Track reports: title lengths and words, popular rows, audio feature means and per-year stats.

Every report is one scan with map-side partial aggregation; word counts explode titles inside the
scan stage, so only (word, partial count) pairs are shuffled. Per-year tables are bounded by the
calendar (one row per year), which is what makes broadcasting them safe.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.functions import as_number, as_truncated_int, decade, normalize_alnum, title_words
from trackstats.operators import sort_bounded, top_n_with_ties
from trackstats.plans.albums import distinct_albums
from trackstats.plans.prepare import with_tracks
from trackstats.vocab import STOP_WORDS

MEAN_FEATURES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
)


def _title_length(normalize: bool):
    title = F.col("track_name")
    return F.length(normalize_alnum(title) if normalize else title)


def longest_title_per_year(tracks: DataFrame, normalize: bool = True) -> DataFrame:
    """Greatest title length per known year: normalised by default, else the cleaned title as is."""
    result = (
        tracks.where(F.col("year_of_release").isNotNull())
        .groupBy("year_of_release")
        .agg(F.max(_title_length(normalize)).alias("max_length"))
    )
    return result if normalize else sort_bounded(result, ["year_of_release"])


def longest_titles_per_year(tracks: DataFrame) -> DataFrame:
    """The distinct cleaned titles that reach their year's greatest normalised length.

    The per-year maxima hold at most one row per calendar year, so they are broadcast and the
    titles are matched in the scan; only matching titles are deduplicated.
    """
    lengths = tracks.where(F.col("year_of_release").isNotNull() & F.col("track_name").isNotNull()).select(
        "year_of_release", "track_name", _title_length(True).alias("max_length")
    )
    maxima = lengths.groupBy("year_of_release").agg(F.max("max_length").alias("max_length"))
    return lengths.join(F.broadcast(maxima), ["year_of_release", "max_length"]).select(
        "year_of_release", "track_name", "max_length"
    ).distinct()


def popular_tracks_per_year(tracks: DataFrame, min_popularity: int = 50, after_year: int = 1) -> DataFrame:
    """Rows with popularity at least ``min_popularity`` per year after ``after_year``."""
    return (
        tracks.where((F.col("popularity") >= min_popularity) & (F.col("year_of_release") > after_year))
        .groupBy("year_of_release")
        .agg(F.count(F.lit(1)).alias("song_count"))
    )


def feature_means_per_year(
    tracks: DataFrame, popularity_above: int = 70, single_precision: bool = True
) -> DataFrame:
    """Mean explicitness and nine audio features of rows above ``popularity_above``, per known year.

    With ``single_precision`` the features are rounded to FLOAT before averaging and explicitness
    is truncated to an integer; otherwise the stored doubles are averaged. Sorted by year.
    """
    explicit = as_truncated_int(F.col("explicit")) if single_precision else as_number(F.col("explicit"))
    means = [F.avg(explicit).alias("avg_explicit")]
    for name in MEAN_FEATURES:
        value = F.col(name).cast("float") if single_precision else F.col(name)
        means.append(F.avg(value).alias(f"avg_{name}"))
    per_year = (
        tracks.where((F.col("popularity") > popularity_above) & F.col("year_of_release").isNotNull())
        .groupBy("year_of_release")
        .agg(*means)
    )
    return sort_bounded(per_year, ["year_of_release"])


def title_word_occurrences(tracks: DataFrame, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """One row per title word occurrence (``word`` column), stop words removed, empty words kept."""
    words = tracks.select(F.explode(title_words(F.col("track_name"))).alias("word"), "year_of_release")
    return words.where(~F.col("word").isin(list(stop_words)))


def title_word_counts(tracks: DataFrame, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Occurrences of every non-stop title word; the empty word counts too."""
    return title_word_occurrences(tracks, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def title_word_counts_per_decade(
    tracks: DataFrame, stop_words: Iterable[str] = STOP_WORDS, min_year: int = 1900
) -> DataFrame:
    """Occurrences of non-empty, non-stop title words per decade from ``min_year``."""
    since = tracks.where(F.col("year_of_release") >= min_year)
    words = title_word_occurrences(since, stop_words).where(F.col("word") != "")
    return (
        words.withColumn("decade", decade(F.col("year_of_release")))
        .groupBy("decade", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_title_words_per_decade(
    tracks: DataFrame, n: int = 10, stop_words: Iterable[str] = STOP_WORDS, min_year: int = 1900
) -> DataFrame:
    """The ``n`` most frequent non-empty, non-stop title words of each decade, ties kept."""
    return top_words_of_counts(title_word_counts_per_decade(tracks, stop_words, min_year), n)


def top_words_of_counts(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each decade in (decade, word, count), ties kept."""
    return top_n_with_ties(counts, ["decade"], "count", n).select(
        "decade", "word", "count", F.col("rank").cast("int")
    )


def explicit_share_per_year(tracks: DataFrame) -> DataFrame:
    """Rows with ``explicit`` exactly '0' or '1' per year, how many are '1', and their share."""
    flagged = tracks.where(F.col("explicit").isin("0", "1"))
    return (
        flagged.groupBy("year_of_release")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("explicit") == "1").alias("explicit_rows"),
        )
        .withColumn("share", F.col("explicit_rows") / F.col("rows"))
    )


def popularity_histogram_per_year(tracks: DataFrame, width: int = 10) -> DataFrame:
    """Rows per year and popularity bucket (``popularity div width * width``, truncating)."""
    popularity = F.col("popularity")
    bucket = (popularity - popularity % width).cast("int")
    return (
        tracks.where(F.col("popularity").isNotNull())
        .groupBy("year_of_release", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duration_stats_per_year(tracks: DataFrame) -> DataFrame:
    """Rows, shortest, longest and mean playing time (ms) per year, over rows with a duration."""
    return (
        tracks.where(F.col("duration").isNotNull())
        .groupBy("year_of_release")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
            F.avg("duration").alias("avg_duration"),
        )
    )


def feature_means_per_decade(tracks: DataFrame, min_year: int = 1900) -> DataFrame:
    """Rows and mean danceability, energy, valence, tempo and loudness per decade."""
    names = ["danceability", "energy", "valence", "tempo", "loudness"]
    per_decade = (
        tracks.where(F.col("year_of_release") >= min_year)
        .groupBy(decade(F.col("year_of_release")).alias("decade"))
        .agg(F.count(F.lit(1)).alias("rows"), *[F.avg(n).alias(f"avg_{n}") for n in names])
    )
    return sort_bounded(per_decade, ["decade"])


def year_overview(tracks: DataFrame, popular_at: int = 50) -> DataFrame:
    """Per year: rows, distinct albums, distinct artists, popular rows and rows of unknown genre."""
    return tracks.groupBy("year_of_release").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_albums().alias("albums"),
        F.count_distinct("artist_name").alias("artists"),
        F.count_if(F.col("popularity") >= popular_at).alias("popular_rows"),
        F.count_if(F.col("genre_id") == "unknown").alias("unknown_genre_rows"),
    )


def _stop_list() -> str:
    return ", ".join(f"'{w}'" for w in STOP_WORDS)


_WORDS_SQL = f"""
SELECT year_of_release, unnest(string_split(lower(regexp_replace(track_name, '[^A-Za-z ]', '', 'g')), ' ')) AS word
FROM tracks WHERE track_name IS NOT NULL
"""

# DuckDB statements of the track reports, over the ``raw_tracks`` view.
LONGEST_TITLE_PER_YEAR_SQL = with_tracks("""
SELECT year_of_release, CAST(max(length(lower(regexp_replace(track_name, '[^A-Za-z0-9 ]', '', 'g')))) AS INTEGER)
       AS max_length
FROM tracks WHERE year_of_release IS NOT NULL GROUP BY 1
""")

LONGEST_RAW_TITLE_PER_YEAR_SQL = with_tracks("""
SELECT year_of_release, CAST(max(length(track_name)) AS INTEGER) AS max_length
FROM tracks WHERE year_of_release IS NOT NULL GROUP BY 1 ORDER BY 1
""")

LONGEST_TITLES_PER_YEAR_SQL = with_tracks("""
SELECT DISTINCT t.year_of_release, t.track_name, t.len AS max_length
FROM (SELECT year_of_release, track_name,
             CAST(length(lower(regexp_replace(track_name, '[^A-Za-z0-9 ]', '', 'g'))) AS INTEGER) AS len
      FROM tracks WHERE year_of_release IS NOT NULL AND track_name IS NOT NULL) t
JOIN (SELECT year_of_release,
             max(CAST(length(lower(regexp_replace(track_name, '[^A-Za-z0-9 ]', '', 'g'))) AS INTEGER)) AS m
      FROM tracks WHERE year_of_release IS NOT NULL AND track_name IS NOT NULL GROUP BY 1) y
  ON t.year_of_release = y.year_of_release AND t.len = y.m
""")

POPULAR_TRACKS_PER_YEAR_SQL = with_tracks("""
SELECT year_of_release, count(*) AS song_count
FROM tracks WHERE popularity >= 50 AND year_of_release > 1 GROUP BY 1
""")


def _feature_means_sql(single: bool) -> str:
    explicit = "TRY_CAST(TRY_CAST(explicit AS DOUBLE) AS INTEGER)" if single else "TRY_CAST(explicit AS DOUBLE)"
    cast = "CAST({} AS FLOAT)" if single else "{}"
    features = ",\n       ".join(f"avg({cast.format(n)}) AS avg_{n}" for n in MEAN_FEATURES)
    return with_tracks(f"""
SELECT year_of_release, avg({explicit}) AS avg_explicit,
       {features}
FROM tracks WHERE popularity > 70 AND year_of_release IS NOT NULL GROUP BY 1 ORDER BY 1
""")


FEATURE_MEANS_PER_YEAR_SQL = _feature_means_sql(True)
FEATURE_MEANS_PER_YEAR_DOUBLE_SQL = _feature_means_sql(False)

TITLE_WORD_COUNTS_SQL = with_tracks(f"""
SELECT word, count(*) AS count FROM ({_WORDS_SQL}) WHERE word NOT IN ({_stop_list()}) GROUP BY 1
""")

TITLE_WORD_COUNTS_PER_DECADE_SQL = with_tracks(f"""
SELECT CAST(year_of_release - year_of_release % 10 AS INTEGER) AS decade, word, count(*) AS count
FROM ({_WORDS_SQL}) WHERE year_of_release >= 1900 AND word <> '' AND word NOT IN ({_stop_list()})
GROUP BY 1, 2
""")

TOP_TITLE_WORDS_PER_DECADE_SQL = f"""
SELECT decade, word, count, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY decade ORDER BY count DESC) AS rank
    FROM ({TITLE_WORD_COUNTS_PER_DECADE_SQL})
) WHERE rank <= 10
"""

EXPLICIT_SHARE_PER_YEAR_SQL = with_tracks("""
SELECT year_of_release, count(*) AS rows, count(*) FILTER (WHERE explicit = '1') AS explicit_rows,
       (count(*) FILTER (WHERE explicit = '1')) / count(*) AS share
FROM tracks WHERE explicit IN ('0', '1') GROUP BY 1
""")

POPULARITY_HISTOGRAM_PER_YEAR_SQL = with_tracks("""
SELECT year_of_release, CAST(popularity // 10 * 10 AS INTEGER) AS bucket, count(*) AS rows
FROM tracks WHERE popularity IS NOT NULL GROUP BY 1, 2
""")

DURATION_STATS_PER_YEAR_SQL = with_tracks("""
SELECT year_of_release, count(*) AS rows, min(duration) AS min_duration, max(duration) AS max_duration,
       avg(duration) AS avg_duration
FROM tracks WHERE duration IS NOT NULL GROUP BY 1
""")

FEATURE_MEANS_PER_DECADE_SQL = with_tracks("""
SELECT CAST(year_of_release - year_of_release % 10 AS INTEGER) AS decade, count(*) AS rows,
       avg(danceability) AS avg_danceability, avg(energy) AS avg_energy, avg(valence) AS avg_valence,
       avg(tempo) AS avg_tempo, avg(loudness) AS avg_loudness
FROM tracks WHERE year_of_release >= 1900 GROUP BY 1 ORDER BY 1
""")

YEAR_OVERVIEW_SQL = with_tracks("""
SELECT year_of_release, count(*) AS rows,
       count(DISTINCT (artist_name, album_name))
           FILTER (WHERE artist_name IS NOT NULL AND album_name IS NOT NULL) AS albums,
       count(DISTINCT artist_name) AS artists,
       count(*) FILTER (WHERE popularity >= 50) AS popular_rows,
       count(*) FILTER (WHERE genre_id = 'unknown') AS unknown_genre_rows
FROM tracks GROUP BY 1
""")
