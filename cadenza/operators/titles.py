"""Matching titles that differ in spelling, and recordings stored under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.functions.text import plain_name

MAX_EDITS = 2
PIECES = MAX_EDITS + 1


def _piece(length: str, number: str) -> tuple[str, str]:
    """Start (from 0) and length of a piece of a text that is cut into ``PIECES`` almost equal ones."""
    start = f"(({number}) * ({length}) div {PIECES})"
    return start, f"((({number}) + 1) * ({length}) div {PIECES} - {start})"


def _pieces_of_names() -> str:
    start, size = _piece("length(plain)", "i")
    return f"transform(sequence(0, {PIECES - 1}), i -> struct(length(plain) as length, i as piece, substring(plain, {start} + 1, {size}) as text))"


def _pieces_to_look_for() -> str:
    """All places of a typed title where a piece of a name within reach can lie."""
    start, size = _piece("l", "i")
    fits = f"{start} + d >= 0 and {start} + d + {size} <= length(plain)"
    at = f"transform(filter(sequence(-{MAX_EDITS}, {MAX_EDITS}), d -> {fits}), d -> struct(l as length, i as piece, substring(plain, {start} + d + 1, {size}) as text))"
    return f"""array_distinct(flatten(transform(sequence(greatest(length(plain) - {MAX_EDITS}, 1), length(plain) + {MAX_EDITS}),
        l -> flatten(transform(sequence(0, {PIECES - 1}), i -> {at})))))"""


def closest_titles(typed: DataFrame, names: DataFrame) -> DataFrame:
    """``typed`` with the ``name`` that each ``title`` most likely means, and their edit ``distance`` (2 at most).

    Case, outer and repeated white space and the Unicode form don't count. Of equally near names that
    equal to the title wins, then the smallest. Titles without such a name, also null and blank ones, get nulls.

    A name is cut into three pieces. Two edits leave one of them whole, at most two places from where it was. So
    only titles and names that share a piece there are compared, and none within reach is missed. Distinct
    texts are compared once, however often they occur, and those that some name equals aren't searched.
    """
    plain = lambda column: F.regexp_replace(plain_name(column), r"(?U)\s+", " ")
    names = names.select("name").distinct().withColumn("plain", plain("name")).filter("plain <> ''")
    forms = names.groupBy("plain").agg(F.min("name").alias("name"))
    typed = typed.withColumn("plain", plain("title"))
    wanted = typed.select("plain").filter("plain <> ''").distinct()
    equal = wanted.join(forms, "plain").select("plain", F.struct(F.lit(0).alias("distance"), "name").alias("match"))
    # Each title has dozens of pieces, which Spark's size estimates leave out: without the hint it would broadcast them.
    pairs = (wanted.join(forms, "plain", "left_anti").select("plain", F.explode(F.expr(_pieces_to_look_for())).alias("at")).hint("merge")
             .join(forms.select(F.col("plain").alias("other"), "name", F.explode(F.expr(_pieces_of_names())).alias("at")), "at"))
    distance = F.levenshtein("plain", "other", MAX_EDITS)
    near = pairs.select("plain", F.struct(distance.alias("distance"), "name").alias("match")).filter("match.distance >= 0").groupBy("plain").agg(
        F.min("match").alias("match"))
    best = equal.unionByName(near)
    same = names.select(F.col("name").alias("title"), F.lit(True).alias("same"))
    found = typed.join(best, "plain", "left").join(same, "title", "left")
    return found.select("playlist_id", "position", "title", F.when(F.col("same"), F.col("title")).otherwise(F.col("match.name")).alias("name"),
                        F.when(F.col("same"), 0).otherwise(F.col("match.distance")).alias("distance"))


def duplicate_recordings(tracks: DataFrame, tolerance_ms: int = 2000) -> DataFrame:
    """Tracks of one artist with the same name and almost the same length: ``id``, ``recording_id`` and ``n_tracks``.

    Lengths are compared in order, so a chain of small steps is one recording. It goes by the id of
    its most popular track. Tracks of equal length are summed up first: the ordered step has a row
    per length, however many copies a song has. Tracks without a double, a name or a length aren't returned.
    """
    tracks = tracks.select("id", "artist_id", plain_name("name").alias("plain"), "duration_ms", "popularity").dropna(
        subset=["artist_id", "plain", "duration_ms"])
    song = ["artist_id", "plain"]
    rank = F.struct(F.col("popularity").isNull().alias("none"), (-F.col("popularity")).alias("least"), "id")
    lengths = tracks.groupBy(*song, "duration_ms").agg(F.count("*").alias("n"), F.min(rank).alias("best"))
    in_order = Window.partitionBy(*song).orderBy("duration_ms")
    far = F.col("duration_ms") - F.lag("duration_ms").over(in_order) > tolerance_ms
    lengths = lengths.withColumn("far", F.coalesce(far, F.lit(True)).cast("int")).withColumn("part", F.sum("far").over(in_order))
    recordings = lengths.groupBy(*song, "part").agg(F.min("best").alias("best"), F.sum("n").alias("n_tracks"), F.collect_list("duration_ms").alias("all"))
    recordings = recordings.filter("n_tracks > 1").select(*song, F.explode("all").alias("duration_ms"), F.col("best.id").alias("recording_id"), "n_tracks")
    return tracks.join(recordings, [*song, "duration_ms"]).select("id", "recording_id", "n_tracks")
