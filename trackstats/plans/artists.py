"""Artist and album summaries over the raw export (valence not considered).

Distinct counts per album or artist shuffle first on (group, distinct value) after a map-side
partial aggregate, so the huge compilation credit is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.functions import plain_text, release_day
from trackstats.operators.graph import connected_components, core_numbers, random_walk_scores
from trackstats.operators.spelling import close_texts


def _release_year() -> F.Column:
    return F.year(release_day(F.col("release_date")))


def album_track_counts(raw: DataFrame) -> DataFrame:
    """Per album (artist, title; both set): distinct track ids, rows and first release year."""
    return (
        raw.where(F.col("artist_name").isNotNull() & F.col("album_name").isNotNull())
        .groupBy("artist_name", "album_name")
        .agg(
            F.count_distinct("id").alias("tracks"),
            F.count(F.lit(1)).alias("rows"),
            F.min(_release_year()).alias("first_year"),
        )
    )


def artist_catalogue_summary(raw: DataFrame) -> DataFrame:
    """Per artist: distinct album titles, distinct track ids and the span of release years."""
    year = _release_year()
    return (
        raw.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(
            F.count_distinct("album_name").alias("albums"),
            F.count_distinct("id").alias("tracks"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
        )
    )


def track_credits(raw: DataFrame) -> DataFrame:
    """Distinct (id, artist_name) credits, artist set."""
    return raw.where(F.col("artist_name").isNotNull()).select("id", "artist_name").distinct()


def artist_collaborations(raw: DataFrame) -> DataFrame:
    """Unordered pairs of different artists credited on a common track, with shared track count.

    Each pair is emitted once per shared track, which is the count being computed; credits are
    deduplicated first so genre repeats of a credit never multiply pairs.
    """
    credits = track_credits(raw)
    left = credits.select("id", F.col("artist_name").alias("artist_a"))
    right = credits.select("id", F.col("artist_name").alias("artist_b"))
    pairs = left.join(right, "id").where(F.col("artist_a") < F.col("artist_b"))
    return pairs.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("shared_tracks"))


def collaboration_graph(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every credited artist) and edges linking artists credited on a common track.

    Edges form a star per track, each artist linked to the track's smallest artist name, which
    connects the same artists as all pairs without emitting every pair of a crowded track.
    """
    credits = track_credits(raw)
    nodes = credits.select(F.col("artist_name").alias("node")).distinct()
    hub = credits.groupBy("id").agg(F.min("artist_name").alias("hub"))
    star = credits.join(hub, "id").where(F.col("artist_name") != F.col("hub"))
    return nodes, star.select(F.col("artist_name").alias("src"), F.col("hub").alias("dst")).distinct()


def artist_collaboration_components(raw: DataFrame) -> DataFrame:
    """Per artist: its component (smallest artist name reachable through shared tracks) and size."""
    nodes, edges = collaboration_graph(raw)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("artist_name"), "component", "size")


def reissued_songs(raw: DataFrame) -> DataFrame:
    """Songs, titles of one artist, that are out on several albums, and where each first appeared.

    Titles match regardless of case and stray spaces. Repeated rows are dropped first, then rows are
    reduced to one per album and one per track of a song, so a song on very many albums, like the titles
    of the compilation credit, is counted from narrow rows that many tasks share.
    """
    song = ["artist_name", "title"]
    album_and_track = "stack(2, album_name, NULL, first, last, NULL, id, NULL, NULL) AS (album_name, id, first, last)"
    albums_and_tracks = (
        raw.where(F.col("artist_name").isNotNull() & F.col("album_name").isNotNull())
        .select("id", "artist_name", plain_text(F.col("track_name")).alias("title"), "album_name", "release_date")
        .where("title <> ''")
        .groupBy(*song, "album_name", "id")
        .agg(F.min("release_date").alias("first"), F.max("release_date").alias("last"))
        .selectExpr(*song, album_and_track)
        .groupBy(*song, "album_name", "id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    # album_name and the dates are NULL in the rows of tracks, id in those of albums
    place = F.when(F.col("album_name").isNotNull(), F.struct(F.col("first").isNull(), "first", "album_name"))
    return (
        albums_and_tracks.groupBy(*song)
        .agg(
            F.count("album_name").alias("albums"),
            F.count("id").alias("tracks"),
            F.year(release_day(F.min(place)["first"])).alias("first_year"),
            F.year(release_day(F.max("last"))).alias("last_year"),
            F.min(place)["album_name"].alias("first_album"),
        )
        .where("albums >= 2")
    )


def related_genres(raw: DataFrame) -> DataFrame:
    """Pairs of genre labels carried by the same artists, with the share of artists they have in common.

    An artist's labels are paired, which is as many rows as the count being made.
    """
    carried = raw.where("artist_name IS NOT NULL AND genre_id IS NOT NULL").select("artist_name", "genre_id").distinct()
    left, right = carried.withColumnRenamed("genre_id", "genre_a"), carried.withColumnRenamed("genre_id", "genre_b")
    pairs = left.join(right, "artist_name").where("genre_a < genre_b").groupBy("genre_a", "genre_b")
    artists = carried.groupBy("genre_id").agg(F.count(F.lit(1)).alias("artists"))
    either = F.col("artists_a") + F.col("artists_b") - F.col("shared_artists")
    return (
        pairs.agg(F.count(F.lit(1)).alias("shared_artists"))
        .join(artists.toDF("genre_a", "artists_a"), "genre_a")
        .join(artists.toDF("genre_b", "artists_b"), "genre_b")
        .withColumn("overlap", F.col("shared_artists") / either)
        .select("genre_a", "genre_b", "shared_artists", "artists_a", "artists_b", "overlap")
    )


def misspelt_artist_names(raw: DataFrame) -> DataFrame:
    """Pairs of artist names that are probably one artist spelt in two ways, with each one's tracks.

    Names are compared in lower case and without stray spaces. Names that then agree differ by 0 edits;
    others may differ by two, or by one if either has fewer than eight characters.
    """
    names = (
        raw.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(F.count_distinct("id").alias("tracks"))
        .select(plain_text(F.col("artist_name")).alias("form"), F.struct("artist_name", "tracks").alias("name"))
    )
    forms = names.select(F.col("form").alias("text")).distinct()
    first, second = names.toDF("a", "first"), names.toDF("b", "second")
    alike = first.join(second, F.col("a") == F.col("b")).where("first.artist_name < second.artist_name")
    near = close_texts(forms).join(first, "a").join(second, "b")
    pairs = alike.select("first", "second", F.lit(0).alias("edits")).unionByName(near.select("first", "second", "edits"))
    return pairs.select(F.least("first", "second").alias("x"), F.greatest("first", "second").alias("y"), "edits").select(
        F.col("x.artist_name").alias("name_a"),
        F.col("y.artist_name").alias("name_b"),
        "edits",
        F.col("x.tracks").alias("tracks_a"),
        F.col("y.tracks").alias("tracks_b"),
    )


def artist_collaboration_cores(raw: DataFrame) -> DataFrame:
    """Per artist: the number of artists it shares a track with, and how deep in the graph's core it sits."""
    nodes, _ = collaboration_graph(raw)
    pairs = artist_collaborations(raw).select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"))
    return core_numbers(nodes, pairs).select(
        F.col("node").alias("artist_name"), F.col("degree").alias("collaborators"), F.col("core").cast("int")
    )


def artist_collaboration_rank(raw: DataFrame) -> DataFrame:
    """Damped random-walk score of every artist in the collaboration graph (one edge per pair)."""
    nodes, _ = collaboration_graph(raw)
    pairs = artist_collaborations(raw).select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"))
    scores = random_walk_scores(nodes, pairs)
    return scores.select(F.col("node").alias("artist_name"), "score")


_YEAR_SQL = (
    "CAST(year(DATE '1970-01-01' + CAST((release_date - ((release_date % 86400000) + 86400000) % 86400000)"
    " // 86400000 AS INTEGER)) AS INTEGER)"
)

# DuckDB statements over the ``raw_tracks`` view.
ALBUM_TRACK_COUNTS_SQL = f"""
SELECT artist_name, album_name, count(DISTINCT id) AS tracks, count(*) AS rows, min({_YEAR_SQL}) AS first_year
FROM raw_tracks WHERE artist_name IS NOT NULL AND album_name IS NOT NULL GROUP BY 1, 2
"""

ARTIST_CATALOGUE_SUMMARY_SQL = f"""
SELECT artist_name, count(DISTINCT album_name) AS albums, count(DISTINCT id) AS tracks,
       min({_YEAR_SQL}) AS first_year, max({_YEAR_SQL}) AS last_year
FROM raw_tracks WHERE artist_name IS NOT NULL GROUP BY 1
"""

ARTIST_COLLABORATIONS_SQL = """
WITH credits AS (SELECT DISTINCT id, artist_name FROM raw_tracks WHERE artist_name IS NOT NULL)
SELECT a.artist_name AS artist_a, b.artist_name AS artist_b, count(*) AS shared_tracks
FROM credits a JOIN credits b ON a.id = b.id AND a.artist_name < b.artist_name
GROUP BY 1, 2
"""

ARTIST_COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE credits AS (SELECT DISTINCT id, artist_name FROM raw_tracks WHERE artist_name IS NOT NULL),
edges AS (
    SELECT DISTINCT a.artist_name AS src, b.artist_name AS dst
    FROM credits a JOIN credits b ON a.id = b.id AND a.artist_name <> b.artist_name
),
reach(node, other) AS (
    SELECT DISTINCT artist_name, artist_name FROM credits
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
labels AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS artist_name, component, count(*) OVER (PARTITION BY component) AS size FROM labels
"""

REISSUED_SONGS_SQL = f"""
WITH songs AS (
    SELECT *, trim(regexp_replace(lower(track_name), ' +', ' ', 'g'), ' ') AS title, {_YEAR_SQL} AS year
    FROM raw_tracks WHERE artist_name IS NOT NULL AND album_name IS NOT NULL
)
SELECT artist_name, title, count(DISTINCT album_name) AS albums, count(DISTINCT id) AS tracks,
       min(year) AS first_year, max(year) AS last_year,
       first(album_name ORDER BY release_date NULLS LAST, album_name) AS first_album
FROM songs WHERE title <> '' GROUP BY artist_name, title HAVING count(DISTINCT album_name) >= 2
"""

RELATED_GENRES_SQL = """
WITH carried AS (
    SELECT DISTINCT artist_name, genre_id FROM raw_tracks WHERE artist_name IS NOT NULL AND genre_id IS NOT NULL
),
totals AS (SELECT genre_id, count(*) AS artists FROM carried GROUP BY genre_id),
pairs AS (
    SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS shared_artists
    FROM carried a JOIN carried b ON a.artist_name = b.artist_name AND a.genre_id < b.genre_id
    GROUP BY ALL
)
SELECT p.*, a.artists AS artists_a, b.artists AS artists_b,
       shared_artists / (a.artists + b.artists - shared_artists) AS overlap
FROM pairs p JOIN totals a ON a.genre_id = genre_a JOIN totals b ON b.genre_id = genre_b
"""
