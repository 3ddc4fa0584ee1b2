"""Genre reports: row counts, winners and audio profiles per genre family.

Classifying a label takes a regular expression, and labels repeat on millions of rows, so the
reports aggregate by label first (map-side partial aggregation absorbs hot labels), classify the
few distinct labels, then aggregate again by family. A filter on the family is written inside the
second aggregate so Catalyst cannot push it back below the first one.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.functions import as_number, decade, genre_family, last_word
from trackstats.operators import sort_bounded, top_one_per_group
from trackstats.plans.prepare import with_tracks
from trackstats.vocab import GENRE_FAMILIES


def genre_label_families(raw: DataFrame, families: Iterable[str] = GENRE_FAMILIES) -> DataFrame:
    """Every distinct non-NULL label with its last word and family."""
    labels = raw.where(F.col("genre_id").isNotNull()).select("genre_id").distinct()
    return labels.select(
        "genre_id",
        last_word(F.col("genre_id")).alias("last_word"),
        genre_family(F.col("genre_id"), families).alias("final_genre"),
    )


def family_row_counts(
    tracks: DataFrame, keys: Sequence[str] = (), families: Iterable[str] = GENRE_FAMILIES
) -> DataFrame:
    """Rows per (``keys``, family): counted per label first, then summed per family."""
    per_label = tracks.groupBy(*keys, "genre_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_label.withColumn("final_genre", genre_family(F.col("genre_id"), families))
        .groupBy(*keys, "final_genre")
        .agg(F.sum("rows").alias("count"))
    )


def popular_artist_genres(
    tracks: DataFrame, threshold: int = 70, inclusive: bool = False, families: Iterable[str] = GENRE_FAMILIES
) -> DataFrame:
    """Track rows of artists above ``threshold`` popularity (or at it, if inclusive) per family.

    The label ``unknown`` is its own family. Sorted by count, largest first.
    """
    popularity = F.col("artist_popularity")
    popular = tracks.where(popularity >= threshold if inclusive else popularity > threshold)
    return family_row_counts(popular, (), families).orderBy(F.col("count").desc(), "final_genre")


def genre_family_counts_per_year(tracks: DataFrame, families: Iterable[str] = GENRE_FAMILIES) -> DataFrame:
    """Track rows per release year and family, NULL year and ``unknown`` included."""
    return family_row_counts(tracks, ["year_of_release"], families)


def _known_since(tracks: DataFrame, min_year: int) -> DataFrame:
    return tracks.where((F.col("year_of_release") >= min_year) & (F.col("genre_id") != "unknown"))


def top_genre_per_year(
    tracks: DataFrame, min_year: int = 1900, families: Iterable[str] = GENRE_FAMILIES
) -> DataFrame:
    """The family with the most rows in each year from ``min_year``; ties go to the first name."""
    counts = family_row_counts(_known_since(tracks, min_year), ["year_of_release"], families)
    top = top_one_per_group(counts, ["year_of_release"], [F.col("count").desc(), F.col("final_genre")])
    return top.select("year_of_release", "final_genre", "count")


def top_genre_per_decade(
    tracks: DataFrame, min_year: int = 1900, families: Iterable[str] = GENRE_FAMILIES
) -> DataFrame:
    """The family with the most rows in each decade from ``min_year``; ties go to the first name."""
    known = _known_since(tracks, min_year).withColumn("decade", decade(F.col("year_of_release")))
    counts = family_row_counts(known, ["decade"], families)
    top = top_one_per_group(counts, ["decade"], [F.col("count").desc(), F.col("final_genre")])
    return top.select("decade", "final_genre", "count")


def genre_family_share_by_decade(
    tracks: DataFrame, min_year: int = 1900, families: Iterable[str] = GENRE_FAMILIES
) -> DataFrame:
    """Each family's rows per decade from ``min_year`` and its share of the decade's rows.

    The decade totals come from the same small (decade, family) table, so no second scan.
    """
    known = _known_since(tracks, min_year).withColumn("decade", decade(F.col("year_of_release")))
    counts = family_row_counts(known, ["decade"], families).withColumnRenamed("count", "rows")
    total = F.sum("rows").over(Window.partitionBy("decade"))
    return counts.select("decade", "final_genre", "rows", (F.col("rows") / total).alias("share"))


def _two_stage_means(
    tracks: DataFrame, keys: Sequence[str], values: dict[str, Column], keep: Column | None
) -> DataFrame:
    """Means of ``values`` per ``keys``, from sums and counts per (keys, label).

    ``keep`` is a condition on the label, applied inside the second aggregate; groups with no
    kept row are dropped. The result also has ``rows``, the number of kept rows.
    """
    firsts = [F.count(F.lit(1)).alias("_rows")]
    for name, expr in values.items():
        firsts += [F.sum(expr).alias(f"_sum_{name}"), F.count(expr).alias(f"_n_{name}")]
    per_label = tracks.groupBy(*keys, "genre_id").agg(*firsts)
    gate = keep if keep is not None else F.lit(True)
    seconds = [F.sum(F.when(gate, F.col("_rows"))).alias("rows")]
    for name in values:
        seconds += [
            F.sum(F.when(gate, F.col(f"_sum_{name}"))).alias(f"_sum_{name}"),
            F.sum(F.when(gate, F.col(f"_n_{name}"))).alias(f"_n_{name}"),
        ]
    grouped = per_label.groupBy(*keys).agg(*seconds).where(F.col("rows") > 0)
    means = [F.try_divide(F.col(f"_sum_{n}"), F.col(f"_n_{n}")).alias(f"avg_{n}") for n in values]
    return grouped.select(*keys, "rows", *means)


def genre_profile_by_decade(tracks: DataFrame, genre: str = "pop", min_year: int = 1900) -> DataFrame:
    """Mean explicitness and four audio features of rows whose label ends in ``genre``, per decade.

    ``explicit`` is read as a number; other text counts as NULL. Sorted by decade.
    """
    since = tracks.where(F.col("year_of_release") >= min_year).withColumn(
        "decade", decade(F.col("year_of_release"))
    )
    values = {
        "explicit": as_number(F.col("explicit")),
        "acousticness": F.col("acousticness"),
        "energy": F.col("energy"),
        "loudness": F.col("loudness"),
        "valence": F.col("valence"),
    }
    means = _two_stage_means(since, ["decade"], values, last_word(F.col("genre_id")) == genre)
    return sort_bounded(means.drop("rows"), ["decade"])


def feature_means_per_genre_family(tracks: DataFrame, families: Iterable[str] = GENRE_FAMILIES) -> DataFrame:
    """Rows and mean popularity, danceability, energy, valence, tempo and loudness per family."""
    names = ["popularity", "danceability", "energy", "valence", "tempo", "loudness"]
    firsts = [F.count(F.lit(1)).alias("_rows")]
    for n in names:
        firsts += [F.sum(n).alias(f"_sum_{n}"), F.count(n).alias(f"_n_{n}")]
    per_label = tracks.groupBy("genre_id").agg(*firsts)
    seconds = [F.sum("_rows").alias("rows")]
    for n in names:
        seconds += [F.sum(f"_sum_{n}").alias(f"_sum_{n}"), F.sum(f"_n_{n}").alias(f"_n_{n}")]
    grouped = (
        per_label.withColumn("final_genre", genre_family(F.col("genre_id"), families))
        .groupBy("final_genre")
        .agg(*seconds)
    )
    means = [F.try_divide(F.col(f"_sum_{n}").cast("double"), F.col(f"_n_{n}")).alias(f"avg_{n}") for n in names]
    return grouped.select("final_genre", "rows", *means)


def artists_per_genre_family(raw: DataFrame, families: Iterable[str] = GENRE_FAMILIES) -> DataFrame:
    """Distinct artists and distinct labels per family, over rows with an artist and a label."""
    pairs = (
        raw.where(F.col("artist_name").isNotNull() & F.col("genre_id").isNotNull())
        .select("genre_id", "artist_name")
        .distinct()
    )
    return (
        pairs.withColumn("final_genre", genre_family(F.col("genre_id"), families))
        .groupBy("final_genre")
        .agg(
            F.count_distinct("artist_name").alias("artists"),
            F.count_distinct("genre_id").alias("labels"),
        )
    )


# A stand-in for the word rule in DuckDB, whose regular expressions have no lookaround: a word
# joins hyphenated parts only where a letter stands on both sides of the hyphen.
DUCKDB_WORD_PATTERN = r"(?:[\pL\pN]*\pL-)(?:\pL(?:[\pL\pN]*\pL)?-)*\pL[\pL\pN]*|[\pL\pN]+"


def _family_sql(label: str) -> str:
    families = ", ".join(f"'{f}'" for f in GENRE_FAMILIES)
    last = f"regexp_extract_all({label}, '{DUCKDB_WORD_PATTERN}')[-1]"
    return f"CASE WHEN {last} IN ({families}) THEN {last} ELSE {label} END"


# DuckDB statements of the genre reports, over the ``raw_tracks`` view.
GENRE_LABEL_FAMILIES_SQL = f"""
SELECT genre_id, regexp_extract_all(genre_id, '{DUCKDB_WORD_PATTERN}')[-1] AS last_word,
       {_family_sql('genre_id')} AS final_genre
FROM (SELECT DISTINCT genre_id FROM raw_tracks WHERE genre_id IS NOT NULL)
"""

POPULAR_ARTIST_GENRES_SQL = with_tracks(f"""
SELECT {_family_sql('genre_id')} AS final_genre, count(*) AS count
FROM tracks WHERE artist_popularity > 70 GROUP BY 1 ORDER BY 2 DESC, 1
""")

POPULAR_ARTIST_GENRES_INCLUSIVE_SQL = with_tracks(f"""
SELECT {_family_sql('genre_id')} AS final_genre, count(*) AS count
FROM tracks WHERE artist_popularity >= 70 GROUP BY 1
""")

GENRE_FAMILY_COUNTS_PER_YEAR_SQL = with_tracks(f"""
SELECT year_of_release, {_family_sql('genre_id')} AS final_genre, count(*) AS count
FROM tracks GROUP BY 1, 2
""")

TOP_GENRE_PER_YEAR_SQL = with_tracks(f"""
SELECT year_of_release, final_genre, count FROM (
    SELECT year_of_release, final_genre, count,
           row_number() OVER (PARTITION BY year_of_release ORDER BY count DESC, final_genre) AS rn
    FROM (SELECT year_of_release, {_family_sql('genre_id')} AS final_genre, count(*) AS count
          FROM tracks WHERE year_of_release >= 1900 AND genre_id <> 'unknown' GROUP BY 1, 2)
) WHERE rn = 1
""")

TOP_GENRE_PER_DECADE_SQL = with_tracks(f"""
SELECT decade, final_genre, count FROM (
    SELECT decade, final_genre, count,
           row_number() OVER (PARTITION BY decade ORDER BY count DESC, final_genre) AS rn
    FROM (SELECT CAST(year_of_release - year_of_release % 10 AS INTEGER) AS decade,
                 {_family_sql('genre_id')} AS final_genre, count(*) AS count
          FROM tracks WHERE year_of_release >= 1900 AND genre_id <> 'unknown' GROUP BY 1, 2)
) WHERE rn = 1
""")

GENRE_FAMILY_SHARE_BY_DECADE_SQL = with_tracks(f"""
SELECT decade, final_genre, rows, rows / sum(rows) OVER (PARTITION BY decade) AS share
FROM (SELECT CAST(year_of_release - year_of_release % 10 AS INTEGER) AS decade,
             {_family_sql('genre_id')} AS final_genre, count(*) AS rows
      FROM tracks WHERE year_of_release >= 1900 AND genre_id <> 'unknown' GROUP BY 1, 2)
""")

GENRE_PROFILE_BY_DECADE_SQL = with_tracks(f"""
SELECT CAST(year_of_release - year_of_release % 10 AS INTEGER) AS decade,
       avg(TRY_CAST(explicit AS DOUBLE)) AS avg_explicit, avg(acousticness) AS avg_acousticness,
       avg(energy) AS avg_energy, avg(loudness) AS avg_loudness, avg(valence) AS avg_valence
FROM tracks
WHERE year_of_release >= 1900
  AND regexp_extract_all(genre_id, '{DUCKDB_WORD_PATTERN}')[-1] = 'pop'
GROUP BY 1 ORDER BY 1
""")

FEATURE_MEANS_PER_GENRE_FAMILY_SQL = with_tracks(f"""
SELECT {_family_sql('genre_id')} AS final_genre, count(*) AS rows,
       avg(popularity) AS avg_popularity, avg(danceability) AS avg_danceability,
       avg(energy) AS avg_energy, avg(valence) AS avg_valence, avg(tempo) AS avg_tempo,
       avg(loudness) AS avg_loudness
FROM tracks GROUP BY 1
""")

ARTISTS_PER_GENRE_FAMILY_SQL = f"""
SELECT {_family_sql('genre_id')} AS final_genre, count(DISTINCT artist_name) AS artists,
       count(DISTINCT genre_id) AS labels
FROM raw_tracks WHERE artist_name IS NOT NULL AND genre_id IS NOT NULL GROUP BY 1
"""
