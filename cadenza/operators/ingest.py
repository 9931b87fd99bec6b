"""Turn decoded API documents into flat catalogue rows and trace the crawl.

Bodies are parsed with ``from_json`` against declared payload schemas (only the fields
the catalogue keeps), arrays are exploded with their positions, and the crawl's
dependent lookups (name -> artist -> albums -> tracks) are equi-joins between responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza import schemas
from cadenza.functions.text import strip_whitespace


def _endpoint(decoded: DataFrame, name: str) -> DataFrame:
    return decoded.filter(F.col("endpoint") == name)


def normalize_artists(decoded: DataFrame) -> DataFrame:
    """First hit of every search with a non-empty result, as an artist row."""
    doc = F.from_json("body", schemas.SEARCH_BODY)
    hits = _endpoint(decoded, "search").select("request_id", "fetched_at", "response_id",
                                              F.col("request_key").alias("seed_name"),
                                              F.get(doc["artists"]["items"], 0).alias("a"))
    return hits.filter(F.col("a").isNotNull()).select(
        "request_id", "fetched_at", "seed_name", F.col("a.id").alias("id"),
        F.col("a.external_urls.site").alias("external_urls"),
        F.col("a.followers.total").try_cast("int").alias("followers"),
        F.col("a.name").alias("name"), F.col("a.popularity").alias("popularity"), "response_id")


def album_listings(decoded: DataFrame) -> DataFrame:
    """(album id, listing artist id, listing time) from every 'artist_albums' response."""
    items = F.from_json("body", schemas.ITEMS_BODY)["items"]
    return _endpoint(decoded, "artist_albums").select(
        F.col("request_key").alias("list_artist_id"), F.col("fetched_at").alias("list_fetched_at"),
        F.col("response_id").alias("list_response_id"), F.explode(items).alias("it")).select(
        F.col("it.id").alias("album_id"), "list_artist_id", "list_fetched_at", "list_response_id").filter(
        F.col("album_id").isNotNull())


def normalize_albums(decoded: DataFrame) -> DataFrame:
    """One row per album element of 'albums' responses, credited to the crawled artist.

    The artist is the one whose album list named the album most recently, not after the
    album response itself (an as-of join on the album id: an equi-join followed by a
    per-row ``max_by`` over the few listings of that album).
    """
    doc = F.from_json("body", schemas.ALBUMS_BODY)
    rows = _endpoint(decoded, "albums").select(
        "request_id", "fetched_at", "response_id", F.posexplode(doc["albums"]).alias("pos", "a")).filter(
        F.col("a").isNotNull())
    rows = rows.select("request_id", "fetched_at", "response_id", "pos", "a.id", "a.name", "a.album_type",
                       F.col("a.external_urls.site").alias("external_urls"), "a.label", "a.popularity",
                       "a.release_date", "a.release_date_precision", "a.total_tracks")
    listings = album_listings(decoded)
    as_of = (rows.select("request_id", "pos", "id", "fetched_at", "response_id")
             .join(listings, F.col("id") == F.col("album_id"))
             .filter(F.struct("list_fetched_at", "list_response_id") <= F.struct("fetched_at", "response_id"))
             .groupBy("request_id", "pos")
             .agg(F.max_by("list_artist_id", F.struct("list_fetched_at", "list_response_id")).alias("artist_id")))
    out = rows.join(as_of, ["request_id", "pos"], "left")
    return out.select("request_id", "fetched_at", "pos", "id", "artist_id", "name", "album_type", "external_urls",
                      "label", "popularity", "release_date", "release_date_precision", "total_tracks",
                      "response_id")


def normalize_tracks(decoded: DataFrame) -> DataFrame:
    """One row per track element of 'tracks' responses, credited to its first listed artist."""
    doc = F.from_json("body", schemas.TRACKS_BODY)
    rows = _endpoint(decoded, "tracks").select(
        "request_id", "fetched_at", "response_id", F.posexplode(doc["tracks"]).alias("pos", "t")).filter(
        F.col("t").isNotNull())
    return rows.select("request_id", "fetched_at", "pos", F.col("t.id").alias("id"),
                       F.get(F.col("t.artists"), 0)["id"].alias("artist_id"), F.col("t.album.id").alias("album_id"),
                       "t.disc_number", "t.explicit", "t.name", F.col("t.external_urls.site").alias("external_urls"),
                       "t.track_number", "t.popularity", "t.duration_ms", "response_id")


def normalize_audio_features(decoded: DataFrame) -> DataFrame:
    """One row per non-null audio-feature record; positions count the null entries too."""
    doc = F.from_json("body", schemas.AUDIO_FEATURES_BODY)
    rows = _endpoint(decoded, "audio_features").select(
        "request_id", "fetched_at", "response_id", F.posexplode(doc["audio_features"]).alias("pos", "f")).filter(
        F.col("f").isNotNull())
    return rows.select("request_id", "fetched_at", "pos",
                       *[F.col(f"f.{c}").alias(c) for c in schemas.AUDIO_FEATURES.fieldNames()], "response_id")


def seed_names(seed_lines: DataFrame) -> DataFrame:
    """seed_pos (0-based rank of line_no), line_no and the line stripped of outer white space."""
    from cadenza.operators.ranking import row_number_within

    ranked = row_number_within(seed_lines.withColumn("__all", F.lit(0)), ["__all"], ["line_no"])
    return ranked.select((F.col("rn") - 1).cast("long").alias("seed_pos"), "line_no",
                         strip_whitespace("line").alias("name"))


def slice_range(df: DataFrame, pos_col: str, start: int, end: int) -> DataFrame:
    """Rows with start <= pos < end after checking the bounds against the row count.

    The bounds check is part of the plan: evaluating the result raises when start < 0,
    start >= n, start > end or end > n.
    """
    n = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    bad = (F.lit(start) < 0) | (F.lit(start) >= n) | (F.lit(start) > F.lit(end)) | (F.lit(end) > n)
    message = F.concat(F.lit(f"slice [{start}, {end}) out of range for "), n.cast("string"), F.lit(" rows"))
    # A one-row guard that raises when the bounds are wrong and otherwise yields no row.
    guard = df.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields],
        F.when(bad, F.raise_error(message)).otherwise(F.lit(0)).alias("__guard"))
    guard = guard.filter(F.col("__guard") != 0).drop("__guard")
    return df.filter((F.col(pos_col) >= start) & (F.col(pos_col) < end)).unionByName(guard)


def unmatched_seeds(seeds: DataFrame, decoded: DataFrame) -> DataFrame:
    """Distinct non-empty seed names with no search response ('no_response') or no hit ('no_hit')."""
    names = seeds.filter(F.col("name") != "").groupBy("name").agg(F.min("seed_pos").alias("first_seed_pos"))
    items = F.from_json("body", schemas.SEARCH_BODY)["artists"]["items"]
    searches = _endpoint(decoded, "search").groupBy(F.col("request_key").alias("name")).agg(
        F.max(F.coalesce(F.size(items), F.lit(0)) > 0).alias("__hit"))
    joined = names.join(searches, "name", "left")
    return joined.filter(F.coalesce(F.col("__hit"), F.lit(False)) == F.lit(False)).select(
        "name", F.when(F.col("__hit").isNull(), "no_response").otherwise("no_hit").alias("reason"), "first_seed_pos")


def expand_catalog(seeds: DataFrame, latest: DataFrame) -> DataFrame:
    """Trace distinct non-empty seed names through search, album list and album track lists.

    ``latest`` holds one decoded response per (endpoint, request_key).
    """
    names = seeds.filter(F.col("name") != "").select(F.col("name").alias("seed_name")).distinct()
    search = _endpoint(latest, "search").select(
        F.col("request_key").alias("seed_name"),
        F.get(F.from_json("body", schemas.SEARCH_BODY)["artists"]["items"], 0)["id"].alias("artist_id"))
    artists = names.join(search, "seed_name").filter(F.col("artist_id").isNotNull())
    album_lists = _endpoint(latest, "artist_albums").select(
        F.col("request_key").alias("artist_id"),
        F.posexplode(F.from_json("body", schemas.ITEMS_BODY)["items"]).alias("album_pos", "it")).select(
        "artist_id", F.col("album_pos").cast("int").alias("album_pos"), F.col("it.id").alias("album_id")).filter(
        F.col("album_id").isNotNull())
    track_lists = _endpoint(latest, "album_tracks").select(
        F.col("request_key").alias("album_id"),
        F.posexplode(F.from_json("body", schemas.ITEMS_BODY)["items"]).alias("track_pos", "it")).select(
        "album_id", F.col("track_pos").cast("int").alias("track_pos"), F.col("it.id").alias("track_id")).filter(
        F.col("track_id").isNotNull())
    return (artists.join(album_lists, "artist_id").join(track_lists, "album_id")
            .select("seed_name", "artist_id", "album_pos", "album_id", "track_pos", "track_id"))


def cap_albums_tracks(albums: DataFrame, tracks: DataFrame, max_albums: int = 20, max_tracks: int = 30) -> DataFrame:
    """At most ``max_albums`` albums per artist (newest release text first) and ``max_tracks`` per album.

    The rank filters become per-partition top-k limits before the shuffle
    (``WindowGroupLimit``), so even the artist with the most albums sends only
    ``max_albums`` rows per task to the final ranking.
    """
    wa = Window.partitionBy("artist_id").orderBy(F.col("release_date").desc_nulls_last(), F.col("id"))
    kept = (albums.filter(F.col("artist_id").isNotNull())
            .select("id", "artist_id", "release_date")
            .withColumn("album_rank", F.row_number().over(wa)).filter(F.col("album_rank") <= max_albums)
            .select(F.col("id").alias("album_id"), "artist_id", "album_rank"))
    wt = Window.partitionBy("album_id").orderBy(F.col("disc_number").asc_nulls_last(),
                                                F.col("track_number").asc_nulls_last(), F.col("track_id"))
    t = tracks.select(F.col("id").alias("track_id"), "album_id", "disc_number", "track_number")
    joined = t.join(kept, "album_id")
    ranked = joined.withColumn("track_rank", F.row_number().over(wt)).filter(F.col("track_rank") <= max_tracks)
    return ranked.select("artist_id", "album_id", "album_rank", "track_id", "track_rank")


def missing_lookups(albums: DataFrame, tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Batches of ids to request: albums and tracks that are referred to but not stored, and tracks without features.

    Ids are numbered over range partitions, so each batch is a consecutive piece of the sorted ids.
    """
    from cadenza.operators.ranking import row_number_within

    def missing(endpoint: str, size: int, wanted, stored: DataFrame) -> DataFrame:
        ids = wanted.filter(F.col("item_id").isNotNull()).distinct()
        return ids.join(stored.select(F.col("id").alias("item_id")), "item_id", "left_anti").select(
            F.lit(endpoint).alias("endpoint"), F.lit(size).alias("size"), "item_id")

    rows = (missing("albums", 20, tracks.select(F.col("album_id").alias("item_id")), albums)
            .unionByName(missing("tracks", 50, features.select(F.col("id").alias("item_id")), tracks))
            .unionByName(missing("audio_features", 100, tracks.select(F.col("id").alias("item_id")), features)))
    numbered = row_number_within(rows, ["endpoint"], ["item_id"])
    batches = numbered.groupBy("endpoint", F.floor((F.col("rn") - 1) / F.col("size")).alias("batch_no")).agg(
        F.array_sort(F.collect_list("item_id")).alias("items"))
    return batches.select("endpoint", "batch_no", F.array_join("items", ",").alias("ids"), F.size("items").alias("n"))


PAGE_SIZES = {"artist_albums": 20, "album_tracks": 30}


def next_pages(latest: DataFrame) -> DataFrame:
    """The pages that a crawl of first pages left out, from the latest response of each list.

    One row per page: ``endpoint``, ``request_key``, the ``offset`` of its first item and ``n_items`` on it.
    """
    size = F.element_at(F.create_map(*(F.lit(x) for pair in PAGE_SIZES.items() for x in pair)), F.col("endpoint"))
    lists = latest.filter(F.col("endpoint").isin(list(PAGE_SIZES))).select(
        "endpoint", "request_key", F.from_json("body", schemas.ITEMS_BODY)["total"].cast("int").alias("total"), size.alias("size"))
    pages = lists.filter("total > size").withColumn("offset", F.explode(F.sequence("size", F.col("total") - 1, "size")))
    return pages.select("endpoint", "request_key", "offset", F.least("size", F.col("total") - F.col("offset")).alias("n_items"))


def lookup_batches(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Ordered, comma-joined id batches per artist: albums by 20, tracks by 50, audio features by 100.

    Positions inside an artist come from distributed running totals, so an artist with a
    very large catalogue is numbered across many tasks; each batch is then assembled from
    at most ``size`` rows.
    """
    from cadenza.operators.ranking import row_number_within

    album_ids = albums.filter(F.col("artist_id").isNotNull()).select(
        "artist_id", F.lit("").alias("album_key"), F.col("id").alias("item_id")).filter(F.col("item_id").isNotNull())
    track_ids = tracks.select(F.col("id").alias("item_id"), "album_id").join(
        albums.filter(F.col("artist_id").isNotNull()).select(F.col("id").alias("album_id"), "artist_id"), "album_id"
    ).select("artist_id", F.col("album_id").alias("album_key"), "item_id").filter(F.col("item_id").isNotNull())
    ranked_albums = row_number_within(album_ids, ["artist_id"], ["item_id"]).withColumn("kind", F.lit("albums"))
    ranked_tracks = row_number_within(track_ids, ["artist_id"], ["album_key", "item_id"])
    parts = [ranked_albums.withColumn("size", F.lit(20))]
    for kind, size in (("tracks", 50), ("audio_features", 100)):
        parts.append(ranked_tracks.withColumn("kind", F.lit(kind)).withColumn("size", F.lit(size)))
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    allrows = allrows.withColumn("batch_no", F.floor((F.col("rn") - 1) / F.col("size")).cast("int"))
    batches = allrows.groupBy("kind", "artist_id", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("rn", "item_id"))).alias("items"))
    return batches.select("kind", "artist_id", "batch_no",
                          F.array_join(F.transform("items", lambda x: x["item_id"]), ",").alias("ids"),
                          F.size("items").alias("n"))
