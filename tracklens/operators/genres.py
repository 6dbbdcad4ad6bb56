"""Genres for playlists that have none, spread along shared tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.planning import use_checkpoint_dir

# Rounds between two checkpoints.
ROUNDS = 5


def spread_genres(listed: DataFrame, genres: DataFrame, precision: float = 1e-6, tie: float = 1e-4) -> DataFrame:
    """The likeliest genre of every playlist without one.

    ``listed`` has playlist and uri, ``genres`` playlist and genre (null for
    none). A playlist with a genre scores 1 for it and 0 for others, a track the
    mean of the playlists that list it, and a playlist without a genre half the
    mean of its tracks. The scores are found by inserting them again and again;
    each round halves the error at least. It stops once the largest error left is
    below ``precision`` times the smallest best score. Best scores that differ by
    less than ``tie`` are equal; the first genre by name wins. Score and genre
    are null where no chain of shared tracks leads to a known genre.

    Only playlists without a genre take part in the rounds: what the others give
    to each track is fixed and summed up first.
    """
    use_checkpoint_dir(listed.sparkSession)
    links = listed.distinct().join(genres.dropDuplicates(["playlist"]), "playlist", "left")
    tracks = links.groupBy("uri").agg(F.count("playlist").alias("playlists"), F.count_if(F.col("genre").isNull()).alias("open"))
    sizes = links.where("genre is null").groupBy("playlist").agg(F.count("uri").alias("tracks"))
    # What a track's score adds to a playlist's, and a playlist's to a track's.
    open_links = (
        links.where("genre is null").drop("genre").join(tracks, "uri").join(sizes, "playlist")
        .select("playlist", "uri", "tracks", (0.5 / F.col("tracks")).alias("to_playlist"), (1 / F.col("playlists")).alias("to_track"))
        .checkpoint()
    )
    known = links.where("genre is not null").groupBy("uri", "genre").agg(F.count("playlist").alias("n"))
    given = known.join(tracks.where("open > 0"), "uri").select("uri", "genre", (F.col("n") / F.col("playlists")).alias("score"))

    def to_playlists(track_scores: DataFrame) -> DataFrame:
        reached = open_links.join(track_scores, "uri")
        return reached.groupBy("playlist", "genre").agg(F.sum(F.col("to_playlist") * F.col("score")).alias("score"))

    fixed = to_playlists(given).checkpoint()
    scores = fixed
    while True:
        start = scores
        for _ in range(ROUNDS):
            passed = open_links.join(scores, "playlist").groupBy("uri", "genre").agg(
                F.sum(F.col("to_track") * F.col("score")).alias("score")
            )
            scores = to_playlists(passed).unionAll(fixed).groupBy("playlist", "genre").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        change = scores.join(start.withColumnRenamed("score", "before"), ["playlist", "genre"], "left")
        best = change.groupBy("playlist").agg(
            F.max("score").alias("best"), F.max(F.col("score") - F.coalesce("before", F.lit(0.0))).alias("moved")
        )
        moved, smallest = best.agg(F.max("moved"), F.min("best")).first()
        if moved is None or moved / (2**ROUNDS - 1) <= precision * smallest:
            break

    highest = F.max("score").over(Window.partitionBy("playlist"))
    winners = scores.withColumn("best", highest).where(F.col("score") >= F.col("best") * (1 - tie))
    found = winners.groupBy("playlist").agg(F.min("genre").alias("genre"), F.max("best").alias("score"))
    return sizes.join(found, "playlist", "left").select("playlist", "tracks", "genre", "score")
