"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named like the tables.

Each constant is the independent statement of one job's result; the tests run it with
DuckDB against the same Parquet files and compare with the Spark job.
"""

from __future__ import annotations

from cadenza import schemas

_AUDIO_NUMERIC = schemas.AUDIO_NUMERIC


def _type_name(dtype) -> str:
    return dtype.simpleString()


CLEAN_ARTISTS_SQL = """
SELECT id, TRY_CAST(followers AS INTEGER) AS followers, name, popularity, external_urls AS site_url
FROM artists
"""

CLEAN_TRACKS_SQL = """
SELECT id, artist_id, album_id, disc_number, explicit, name, track_number, popularity, duration_ms,
       external_urls AS site_url
FROM tracks
"""

SELECT_NUMERIC_SQL = "SELECT " + ", ".join(_AUDIO_NUMERIC) + " FROM audio_features"

FEATURES_WITH_TRACKS_SQL = """
SELECT f.id, f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness, f.acousticness,
       f.instrumentalness, f.liveness, f.valence, f.tempo, f.duration_ms AS duration_ms_x, f.time_signature,
       t.artist_id, t.album_id, t.disc_number, t.explicit, t.name, t.external_urls, t.track_number,
       t.popularity, t.duration_ms AS duration_ms_y
FROM audio_features f JOIN tracks t ON f.id = t.id
"""

TRACKS_WITH_ARTISTS_SQL = """
SELECT t.id AS id_x, t.artist_id, t.album_id, t.disc_number, t.explicit, t.name AS name_x,
       t.external_urls AS external_urls_x, t.track_number, t.popularity AS popularity_x, t.duration_ms,
       a.id AS id_y, a.external_urls AS external_urls_y, a.followers, a.name AS name_y, a.popularity AS popularity_y
FROM tracks t JOIN artists a ON t.artist_id = a.id
"""

ARTIST_TRACK_STATS_SQL = """
SELECT a.name, count(t.id) AS num_songs, avg(t.popularity) AS avg_popularity
FROM tracks t JOIN artists a ON t.artist_id = a.id
WHERE a.name IS NOT NULL
GROUP BY a.name
"""

ARTIST_TRACK_STATS_BY_ID_SQL = """
SELECT a.id AS artist_id, a.name, count(t.id) AS num_songs, avg(t.popularity) AS avg_popularity
FROM tracks t JOIN artists a ON t.artist_id = a.id
GROUP BY a.id, a.name
"""

DECODE_RESPONSES_SQL = """
SELECT request_id, response_id, endpoint, request_key, attempt, fetched_at, body
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS rn
      FROM api_responses WHERE status = 200)
WHERE rn = 1
"""

RESPONSE_REJECTS_SQL = """
WITH per AS (
  SELECT request_id, CAST(count(DISTINCT response_id) AS INTEGER) AS attempts,
         max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS ok
  FROM api_responses GROUP BY request_id),
last AS (
  SELECT request_id, endpoint, request_key, status AS last_status,
         row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) AS rn
  FROM api_responses)
SELECT per.request_id, last.endpoint, last.request_key, per.attempts, last.last_status
FROM per JOIN last ON per.request_id = last.request_id AND last.rn = 1
WHERE per.ok = 0
"""

KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, CAST(id AS VARCHAR) AS id, 'null_key' AS violation, "
     f"CAST(NULL AS VARCHAR) AS fk_value FROM {t} WHERE id IS NULL" for t in schemas.CATALOG_ORDER]
    + [f"SELECT '{t}', id, 'duplicate_key', CAST(NULL AS VARCHAR) FROM {t} WHERE id IS NOT NULL "
       f"GROUP BY id HAVING count(*) > 1" for t in schemas.CATALOG_ORDER]
    + ["SELECT 'albums', c.id, 'missing_artist', c.artist_id FROM albums c "
       "WHERE c.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists p WHERE p.id = c.artist_id)",
       "SELECT 'tracks', c.id, 'missing_artist', c.artist_id FROM tracks c "
       "WHERE c.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists p WHERE p.id = c.artist_id)",
       "SELECT 'tracks', c.id, 'missing_album', c.album_id FROM tracks c "
       "WHERE c.album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM albums p WHERE p.id = c.album_id)",
       "SELECT 'audio_features', c.id, 'missing_track', c.id FROM audio_features c "
       "WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tracks p WHERE p.id = c.id)"])

_ITEMS = """
items AS (
  SELECT f.id, t.name, """ + ", ".join(
    f"CAST({'f.duration_ms' if c == 'duration_ms_x' else ('t.' + c if c in ('explicit', 'track_number', 'popularity') else 'f.' + c)} AS DOUBLE) AS {c}"
    for c in schemas.KNN16) + """
  FROM audio_features f JOIN tracks t ON f.id = t.id)"""

TRACK_FEATURE_TABLE_SQL = "WITH " + _ITEMS + "\nSELECT * FROM items WHERE id IS NOT NULL AND name IS NOT NULL AND " + \
    " AND ".join(f"{c} IS NOT NULL" for c in schemas.KNN16)

TRACKS_BY_TITLE_SQL = """
SELECT DISTINCT p.playlist_id, p.title, t.id AS track_id
FROM playlists p JOIN tracks t ON p.title = t.name
"""

SEED_TRACK_MATCH_SQL = "WITH " + _ITEMS + """,
complete AS (SELECT * FROM items WHERE name IS NOT NULL AND """ + " AND ".join(
    f"{c} IS NOT NULL" for c in schemas.KNN16) + """)
SELECT p.playlist_id, p.title, min(i.id) AS track_id
FROM (SELECT DISTINCT playlist_id, title FROM playlists WHERE title IS NOT NULL) p
JOIN complete i ON i.name = p.title
GROUP BY p.playlist_id, p.title
"""

FEATURE_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg(v) AS mean, stddev_samp(v) AS stddev FROM "
    f"(SELECT coalesce(CAST({c} AS DOUBLE), avg(CAST({c} AS DOUBLE)) OVER ()) AS v FROM audio_features)"
    for c in schemas.PREP10)

NULL_PERCENTAGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0) AS pct_missing "
    f"FROM (SELECT f.duration_ms AS duration_ms_x, f.*, t.explicit, t.track_number, t.popularity "
    f"FROM audio_features f JOIN tracks t ON f.id = t.id)"
    for c in schemas.KNN16)

PROFILE_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS position, '{f.name}' AS column_name, "
    f"'{_type_name(f.dataType)}' AS data_type, count({f.name}) AS non_null, count(*) AS row_count FROM {t}"
    for t, schema in schemas.CATALOG.items() for i, f in enumerate(schema.fields))

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls FROM {t}"
    for t, schema in schemas.CATALOG.items() for f in schema.fields)

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(v) AS count, avg(v) AS mean, "
    f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
    f"quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST({f.name} AS DOUBLE) AS v FROM {t})"
    for t, schema in schemas.CATALOG.items() for f in schema.fields
    if _type_name(f.dataType) in ("int", "double", "bigint"))

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END AS r "
     f"FROM audio_features") if a == b else
    (f"SELECT '{a}', '{b}', CASE WHEN isnan(r) THEN NULL ELSE greatest(-1.0, least(1.0, r)) END FROM "
     f"(SELECT corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS r FROM audio_features)")
    for a in _AUDIO_NUMERIC for b in _AUDIO_NUMERIC)

CAP_ALBUMS_TRACKS_SQL = """
WITH kept AS (
  SELECT id AS album_id, artist_id,
         row_number() OVER (PARTITION BY artist_id ORDER BY release_date DESC NULLS LAST, id) AS album_rank
  FROM albums WHERE artist_id IS NOT NULL),
ranked AS (
  SELECT k.artist_id, k.album_id, k.album_rank, t.id AS track_id,
         row_number() OVER (PARTITION BY k.album_id ORDER BY t.disc_number NULLS LAST, t.track_number NULLS LAST,
                            t.id) AS track_rank
  FROM tracks t JOIN kept k ON t.album_id = k.album_id AND k.album_rank <= 20)
SELECT artist_id, album_id, CAST(album_rank AS INTEGER) AS album_rank, track_id,
       CAST(track_rank AS INTEGER) AS track_rank
FROM ranked WHERE track_rank <= 30
"""


_DECODED = "decoded AS (" + DECODE_RESPONSES_SQL + ")"

NORMALIZE_ARTISTS_SQL = "WITH " + _DECODED + """,
hits AS (SELECT request_id, fetched_at, response_id, request_key, json_extract(body, '$.artists.items[0]') AS a
         FROM decoded WHERE endpoint = 'search')
SELECT request_id, fetched_at, request_key AS seed_name, a->>'$.id' AS id, a->>'$.external_urls.site' AS external_urls,
       TRY_CAST(a->>'$.followers.total' AS INTEGER) AS followers, a->>'$.name' AS name,
       TRY_CAST(a->>'$.popularity' AS INTEGER) AS popularity
FROM hits WHERE json_type(a) = 'OBJECT'
"""


def _elements(endpoint: str, key: str) -> str:
    """Positioned elements of one array of the decoded bodies of an endpoint."""
    return (_DECODED + f""",
arrays AS (SELECT request_id, fetched_at, response_id, json_extract(body, '$.{key}') AS arr
           FROM decoded WHERE endpoint = '{endpoint}'),
positions AS (SELECT request_id, fetched_at, response_id, arr,
                     unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS i FROM arrays),
elements AS (SELECT request_id, fetched_at, response_id, CAST(i AS INTEGER) AS pos,
                    json_extract(arr, '$[' || i || ']') AS e FROM positions)""")


_TRACK_ROWS = "WITH " + _elements("tracks", "tracks") + """,
track_rows AS (
  SELECT request_id, fetched_at, response_id, pos, e->>'$.id' AS id, e->>'$.artists[0].id' AS artist_id,
         e->>'$.album.id' AS album_id, TRY_CAST(e->>'$.disc_number' AS INTEGER) AS disc_number,
         TRY_CAST(e->>'$.explicit' AS BOOLEAN) AS explicit, e->>'$.name' AS name,
         e->>'$.external_urls.site' AS external_urls, TRY_CAST(e->>'$.track_number' AS INTEGER) AS track_number,
         TRY_CAST(e->>'$.popularity' AS INTEGER) AS popularity, TRY_CAST(e->>'$.duration_ms' AS INTEGER) AS duration_ms
  FROM elements WHERE json_type(e) = 'OBJECT')"""

_TRACK_COLUMNS = "id, artist_id, album_id, disc_number, explicit, name, external_urls, track_number, popularity, duration_ms"

NORMALIZE_TRACKS_SQL = _TRACK_ROWS + """
SELECT request_id, fetched_at, pos, """ + _TRACK_COLUMNS + " FROM track_rows"

_LATEST_TRACKS = _TRACK_ROWS + """,
latest AS (SELECT """ + _TRACK_COLUMNS + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM track_rows WHERE id IS NOT NULL) WHERE rn = 1)"""

LATEST_RECORD_PER_ID_SQL = _LATEST_TRACKS + "\nSELECT * FROM latest"

APPEND_BATCH_SQL = _LATEST_TRACKS + "\nSELECT " + _TRACK_COLUMNS + " FROM tracks UNION ALL SELECT * FROM latest"

NORMALIZE_AUDIO_FEATURES_SQL = "WITH " + _elements("audio_features", "audio_features") + """
SELECT request_id, fetched_at, pos, e->>'$.id' AS id, """ + ", ".join(
    f"TRY_CAST(e->>'$.{f.name}' AS {'DOUBLE' if _type_name(f.dataType) == 'double' else 'INTEGER'}) AS {f.name}"
    for f in schemas.AUDIO_FEATURES.fields if f.name != "id") + """
FROM elements WHERE json_type(e) = 'OBJECT'
"""

_ARTIST_BATCH = NORMALIZE_ARTISTS_SQL.replace("SELECT request_id, fetched_at, request_key AS seed_name,",
                                              "SELECT request_id, fetched_at, response_id, request_key AS seed_name,")
UPSERT_ARTISTS_SQL = "WITH normalized AS (" + _ARTIST_BATCH + """),
batch AS (SELECT id, external_urls, followers, name, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM normalized WHERE id IS NOT NULL) WHERE rn = 1)
SELECT a.id, a.external_urls, a.followers, a.name, a.popularity FROM artists a
WHERE a.id IS NULL OR a.id NOT IN (SELECT id FROM batch)
UNION ALL SELECT * FROM batch
"""

FK_FILTER_TRACKS_SQL = "WITH new_artists AS (" + UPSERT_ARTISTS_SQL + "), " + NORMALIZE_TRACKS_SQL.strip()[
    len("WITH "):].replace(
    "SELECT request_id, fetched_at, pos, " + _TRACK_COLUMNS + " FROM track_rows",
    "SELECT request_id, fetched_at, pos, " + _TRACK_COLUMNS +
    " FROM track_rows WHERE artist_id IN (SELECT id FROM new_artists WHERE id IS NOT NULL)")

# Unicode white space: ASCII white space, VT, NEL and the separator categories (no-break spaces included).
_WS = r"[\s\x{0B}\x{85}\p{Z}]"

SEED_NAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS seed_pos, line_no,
       regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS name
FROM seed_lines
"""

UNMATCHED_SEEDS_SQL = "WITH seeds AS (" + SEED_NAMES_SQL + "), " + _DECODED + """,
names AS (SELECT name, min(seed_pos) AS first_seed_pos FROM seeds WHERE name <> '' GROUP BY name),
searches AS (SELECT request_key AS name,
                    max(coalesce(json_array_length(json_extract(body, '$.artists.items')), 0) > 0) AS hit
             FROM decoded WHERE endpoint = 'search' GROUP BY request_key)
SELECT n.name, CASE WHEN s.hit IS NULL THEN 'no_response' ELSE 'no_hit' END AS reason, n.first_seed_pos
FROM names n LEFT JOIN searches s ON s.name = n.name
WHERE s.hit IS NULL OR NOT s.hit
"""

_ALBUM_ROWS = "WITH " + _elements("albums", "albums") + """,
album_rows AS (
  SELECT request_id, fetched_at, response_id, pos, e->>'$.id' AS id, e->>'$.name' AS name,
         e->>'$.album_type' AS album_type, e->>'$.external_urls.site' AS external_urls, e->>'$.label' AS label,
         TRY_CAST(e->>'$.popularity' AS INTEGER) AS popularity, e->>'$.release_date' AS release_date,
         e->>'$.release_date_precision' AS release_date_precision,
         TRY_CAST(e->>'$.total_tracks' AS INTEGER) AS total_tracks
  FROM elements WHERE json_type(e) = 'OBJECT'),
list_arrays AS (SELECT request_key AS list_artist_id, fetched_at AS lf, response_id AS lr,
                       json_extract(body, '$.items') AS arr FROM decoded WHERE endpoint = 'artist_albums'),
listings AS (SELECT list_artist_id, lf, lr, json_extract_string(arr, '$[' || i || '].id') AS album_id
             FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS i FROM list_arrays)),
as_of AS (SELECT r.request_id, r.pos, l.list_artist_id,
                 row_number() OVER (PARTITION BY r.request_id, r.pos ORDER BY l.lf DESC, l.lr DESC) AS rn
          FROM album_rows r JOIN listings l ON l.album_id = r.id
          WHERE l.lf < r.fetched_at OR (l.lf = r.fetched_at AND l.lr <= r.response_id)),
normalized AS (
  SELECT r.request_id, r.fetched_at, r.response_id, r.pos, r.id, a.list_artist_id AS artist_id, r.name, r.album_type,
         r.external_urls, r.label, r.popularity, r.release_date, r.release_date_precision, r.total_tracks
  FROM album_rows r LEFT JOIN as_of a ON a.request_id = r.request_id AND a.pos = r.pos AND a.rn = 1)"""

_ALBUM_COLUMNS = ("id, artist_id, name, album_type, external_urls, label, popularity, release_date, "
                  "release_date_precision, total_tracks")

NORMALIZE_ALBUMS_SQL = _ALBUM_ROWS + "\nSELECT request_id, fetched_at, pos, " + _ALBUM_COLUMNS + " FROM normalized"

UPSERT_ALBUMS_SQL = "WITH new_artists AS (" + UPSERT_ARTISTS_SQL + "), " + _ALBUM_ROWS[len("WITH "):] + """,
batch AS (SELECT """ + _ALBUM_COLUMNS + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM normalized WHERE id IS NOT NULL) WHERE rn = 1),
kept AS (SELECT * FROM batch WHERE artist_id IN (SELECT id FROM new_artists WHERE id IS NOT NULL))
SELECT """ + _ALBUM_COLUMNS + """ FROM albums WHERE id IS NULL OR id NOT IN (SELECT id FROM kept)
UNION ALL SELECT * FROM kept
"""

EXPAND_CATALOG_SQL = "WITH seeds AS (" + SEED_NAMES_SQL + "), " + _DECODED + """,
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, request_key
                                                       ORDER BY fetched_at DESC, response_id DESC) AS rn
                          FROM decoded) WHERE rn = 1),
names AS (SELECT DISTINCT name AS seed_name FROM seeds WHERE name <> ''),
artists AS (SELECT n.seed_name, json_extract_string(l.body, '$.artists.items[0].id') AS artist_id
            FROM names n JOIN latest l ON l.endpoint = 'search' AND l.request_key = n.seed_name),
album_lists AS (SELECT request_key AS artist_id, CAST(i AS INTEGER) AS album_pos,
                       json_extract_string(arr, '$[' || i || '].id') AS album_id
                FROM (SELECT request_key, json_extract(body, '$.items') AS arr,
                             unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.items')), 0) AS BIGINT))) AS i
                      FROM latest WHERE endpoint = 'artist_albums')),
track_lists AS (SELECT request_key AS album_id, CAST(i AS INTEGER) AS track_pos,
                       json_extract_string(arr, '$[' || i || '].id') AS track_id
                FROM (SELECT request_key, json_extract(body, '$.items') AS arr,
                             unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.items')), 0) AS BIGINT))) AS i
                      FROM latest WHERE endpoint = 'album_tracks'))
SELECT a.seed_name, a.artist_id, al.album_pos, al.album_id, t.track_pos, t.track_id
FROM artists a JOIN album_lists al ON al.artist_id = a.artist_id
JOIN track_lists t ON t.album_id = al.album_id
WHERE a.artist_id IS NOT NULL AND al.album_id IS NOT NULL AND t.track_id IS NOT NULL
"""

_FULL = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_PARTIAL = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?$"


def _date_part(col: str, pattern: str, group: int, default: str = "NULL") -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({col}, '{pattern}', {group}), '') AS INTEGER), {default})"


_STRICT = (f"CASE WHEN regexp_full_match(release_date, '{_FULL}') AND {_date_part('release_date', _FULL, 1)} "
           f"BETWEEN 1678 AND 2261 THEN TRY(make_date({_date_part('release_date', _FULL, 1)}, "
           f"{_date_part('release_date', _FULL, 2)}, {_date_part('release_date', _FULL, 3)})) END")
_LENIENT = (f"CASE WHEN regexp_full_match(release_date, '{_PARTIAL}') AND {_date_part('release_date', _PARTIAL, 1)} >= 1 "
            f"THEN TRY(make_date({_date_part('release_date', _PARTIAL, 1)}, {_date_part('release_date', _PARTIAL, 2, '1')}, "
            f"{_date_part('release_date', _PARTIAL, 3, '1')})) END")

PARSE_RELEASE_DATES_SQL = f"SELECT id, release_date, {_STRICT} AS strict_date, {_LENIENT} AS partial_date FROM albums"

CLEAN_ALBUMS_SQL = f"""
SELECT id, artist_id, name, album_type, label, popularity, release_date_precision, total_tracks,
       external_urls AS site_url, CAST(year(d) AS INTEGER) AS release_year, CAST(month(d) AS INTEGER) AS release_month,
       CAST(day(d) AS INTEGER) AS release_day
FROM (SELECT *, {_LENIENT} AS d FROM albums)
"""

ALBUMS_PER_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS release_year, count(*) AS albums
FROM (SELECT {_LENIENT} AS d FROM albums) WHERE d IS NOT NULL GROUP BY 1
"""

ALBUMS_PER_YEAR_STRICT_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS release_year, count(*) AS albums
FROM (SELECT {_STRICT} AS d FROM albums) WHERE d IS NOT NULL GROUP BY 1
"""

DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name,
       (SELECT count({f.name}) FROM {t}) AS count,
       (SELECT count(DISTINCT {f.name}) FROM {t}) AS unique,
       (SELECT v FROM (SELECT CAST({f.name} AS VARCHAR) AS v, count(*) AS n FROM {t} WHERE {f.name} IS NOT NULL
                       GROUP BY 1) ORDER BY n DESC, v COLLATE "binary" LIMIT 1) AS top,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM {t} WHERE {f.name} IS NOT NULL GROUP BY {f.name})) AS freq"""
    for t, schema in schemas.CATALOG.items() for f in schema.fields
    if _type_name(f.dataType) in ("string", "boolean"))

LOOKUP_BATCHES_SQL = """
WITH album_ids AS (SELECT artist_id, id AS item_id, row_number() OVER (PARTITION BY artist_id ORDER BY id) AS rn
                   FROM albums WHERE artist_id IS NOT NULL AND id IS NOT NULL),
track_ids AS (SELECT a.artist_id, t.id AS item_id,
                     row_number() OVER (PARTITION BY a.artist_id ORDER BY a.id, t.id) AS rn
              FROM tracks t JOIN albums a ON t.album_id = a.id WHERE a.artist_id IS NOT NULL AND t.id IS NOT NULL),
tagged AS (SELECT 'albums' AS kind, artist_id, item_id, rn, 20 AS size FROM album_ids
           UNION ALL SELECT 'tracks', artist_id, item_id, rn, 50 FROM track_ids
           UNION ALL SELECT 'audio_features', artist_id, item_id, rn, 100 FROM track_ids)
SELECT kind, artist_id, CAST((rn - 1) // size AS INTEGER) AS batch_no,
       string_agg(item_id, ',' ORDER BY rn) AS ids, CAST(count(*) AS INTEGER) AS n
FROM tagged GROUP BY kind, artist_id, (rn - 1) // size
"""

FEATURE_HISTOGRAMS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, b.bin, lo + (b.bin - 1) * (hi - lo) / 20.0 AS bin_lo, lo + b.bin * (hi - lo) / 20.0 AS bin_hi,
       (SELECT count(*) FROM audio_features
        WHERE {c} IS NOT NULL AND least(greatest(CAST(floor((CAST({c} AS DOUBLE) - lo) / ((hi - lo) / 20.0)) AS INTEGER) + 1, 1), 20) = b.bin) AS n
FROM (SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo,
             CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi
      FROM (SELECT CAST({c} AS DOUBLE) AS {c} FROM audio_features) WHERE {c} IS NOT NULL) s,
     (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) b
WHERE lo IS NOT NULL""" for c in _AUDIO_NUMERIC)


def _grid_sql(points: str, x: str, y: str) -> str:
    """Counts of (x, y) points on a 20 x 20 equal-width grid (constant axes widened by 0.5)."""
    return f"""
WITH pts AS (SELECT CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM ({points}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS yl,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yh FROM pts),
cells AS (SELECT least(greatest(CAST(floor((x - xl) / ((xh - xl) / 20.0)) AS INTEGER) + 1, 1), 20) AS x_bin,
                 least(greatest(CAST(floor((y - yl) / ((yh - yl) / 20.0)) AS INTEGER) + 1, 1), 20) AS y_bin
          FROM pts, b)
SELECT x_bin, y_bin, xl + (x_bin - 1) * (xh - xl) / 20.0 AS x_lo, xl + x_bin * (xh - xl) / 20.0 AS x_hi,
       yl + (y_bin - 1) * (yh - yl) / 20.0 AS y_lo, yl + y_bin * (yh - yl) / 20.0 AS y_hi, count(*) AS n
FROM cells, b GROUP BY x_bin, y_bin, xl, xh, yl, yh
"""


SCATTER_DENSITY_SQL = _grid_sql("SELECT followers, popularity FROM artists", "followers", "popularity")

SONGS_POPULARITY_DENSITY_SQL = _grid_sql(ARTIST_TRACK_STATS_SQL, "num_songs", "avg_popularity")

OUTPUT_POPULARITY_CORR_SQL = f"""
WITH s AS ({ARTIST_TRACK_STATS_SQL}),
u AS (SELECT CAST(num_songs AS DOUBLE) AS a, avg_popularity AS b FROM s WHERE num_songs IS NOT NULL AND avg_popularity IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 AND min(a) < max(a) AND min(b) < max(b) THEN greatest(-1.0, least(1.0, corr(a, b))) END AS r,
       count(*) AS n_artists
FROM u
"""

REPLAY_CRAWL_DAYS_SQL = "WITH normalized AS (" + NORMALIZE_ARTISTS_SQL + """),
per_day AS (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS crawl_date, id FROM normalized WHERE id IS NOT NULL),
first_day AS (SELECT id, min(crawl_date) AS first FROM per_day GROUP BY id),
daily AS (SELECT p.crawl_date,
                 count(*) FILTER (WHERE p.crawl_date = f.first AND p.id NOT IN (SELECT id FROM artists WHERE id IS NOT NULL)) AS inserted,
                 count(*) FILTER (WHERE NOT (p.crawl_date = f.first AND p.id NOT IN (SELECT id FROM artists WHERE id IS NOT NULL))) AS updated
          FROM per_day p JOIN first_day f ON f.id = p.id GROUP BY p.crawl_date)
SELECT crawl_date, (SELECT count(*) FROM artists) + sum(inserted) OVER (ORDER BY crawl_date) AS rows_after,
       inserted, updated
FROM daily
"""

_FEATURE_COLUMNS = ", ".join(f.name for f in schemas.AUDIO_FEATURES.fields)

UPSERT_TRACKS_SQL = ("WITH new_albums AS (" + UPSERT_ALBUMS_SQL + "), new_artists AS (" + UPSERT_ARTISTS_SQL + "), "
                     + _LATEST_TRACKS[len("WITH "):] + """,
kept AS (SELECT * FROM latest
         WHERE artist_id IN (SELECT id FROM new_artists WHERE id IS NOT NULL)
           AND (album_id IS NULL OR album_id IN (SELECT id FROM new_albums WHERE id IS NOT NULL)))
SELECT """ + _TRACK_COLUMNS + """ FROM tracks WHERE id IS NULL OR id NOT IN (SELECT id FROM kept)
UNION ALL SELECT * FROM kept
""")

_FEATURE_ROWS = _elements("audio_features", "audio_features") + """,
feature_rows AS (SELECT request_id, fetched_at, response_id, pos, e->>'$.id' AS id, """ + ", ".join(
    f"TRY_CAST(e->>'$.{f.name}' AS {'DOUBLE' if _type_name(f.dataType) == 'double' else 'INTEGER'}) AS {f.name}"
    for f in schemas.AUDIO_FEATURES.fields if f.name != "id") + """
  FROM elements WHERE json_type(e) = 'OBJECT')"""

UPSERT_AUDIO_FEATURES_SQL = ("WITH new_tracks AS (" + UPSERT_TRACKS_SQL + "), " + _FEATURE_ROWS + """,
batch AS (SELECT """ + _FEATURE_COLUMNS + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM feature_rows WHERE id IS NOT NULL) WHERE rn = 1),
kept AS (SELECT * FROM batch WHERE id IN (SELECT id FROM new_tracks WHERE id IS NOT NULL))
SELECT """ + _FEATURE_COLUMNS + """ FROM audio_features WHERE id IS NULL OR id NOT IN (SELECT id FROM kept)
UNION ALL SELECT * FROM kept
""")

FK_FILTER_AUDIO_FEATURES_SQL = ("WITH new_tracks AS (" + UPSERT_TRACKS_SQL + "), " + _FEATURE_ROWS + """
SELECT request_id, fetched_at, pos, """ + _FEATURE_COLUMNS + """ FROM feature_rows
WHERE id IN (SELECT id FROM new_tracks WHERE id IS NOT NULL)
""")

# Brute-force neighbour statements (every seed against every item), for checking at test scale.
_COMPLETE = _ITEMS + """,
complete AS (SELECT * FROM items WHERE name IS NOT NULL AND """ + " AND ".join(
    f"{c} IS NOT NULL" for c in schemas.KNN16) + ")"

_SEEDS = """seeds AS (SELECT p.playlist_id, p.title, min(i.id) AS track_id
          FROM (SELECT DISTINCT playlist_id, title FROM playlists WHERE title IS NOT NULL) p
          JOIN complete i ON i.name = p.title GROUP BY p.playlist_id, p.title)"""

_DIST = "sqrt(" + " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in schemas.KNN16) + ")"

_NEIGHBOURS = "WITH " + _COMPLETE + ", " + _SEEDS + """,
seed_items AS (SELECT DISTINCT track_id FROM seeds),
ranked AS (SELECT s.track_id AS seed, b.id AS neighbor_id, """ + _DIST + """ AS distance,
                  row_number() OVER (PARTITION BY s.track_id ORDER BY """ + _DIST + """, b.id) AS rank
           FROM seed_items s JOIN complete a ON a.id = s.track_id CROSS JOIN complete b),
top5 AS (SELECT * FROM ranked WHERE rank <= 5)"""

KNN_NEIGHBORS_SQL = _NEIGHBOURS + """
SELECT s.playlist_id, s.title, CAST(t.rank AS INTEGER) AS rank, t.neighbor_id, t.distance
FROM seeds s JOIN top5 t ON t.seed = s.track_id
"""

RECOMMEND_KNN_KEEP_SEEDS_SQL = _NEIGHBOURS + """
SELECT DISTINCT s.playlist_id, c.name FROM seeds s JOIN top5 t ON t.seed = s.track_id JOIN complete c ON c.id = t.neighbor_id
"""

RECOMMEND_KNN_SQL = _NEIGHBOURS + """
SELECT DISTINCT s.playlist_id, c.name FROM seeds s JOIN top5 t ON t.seed = s.track_id JOIN complete c ON c.id = t.neighbor_id
WHERE NOT EXISTS (SELECT 1 FROM playlists p WHERE p.playlist_id = s.playlist_id AND p.title = c.name)
"""

PLAYLIST_CENTROID_SQL = "WITH " + _COMPLETE + """,
matched AS (SELECT DISTINCT p.playlist_id, i.* FROM playlists p JOIN complete i ON i.name = p.title)
SELECT playlist_id, count(*) AS n_items, [""" + ", ".join(f"avg({c})" for c in schemas.COS15) + """] AS centroid
FROM matched GROUP BY playlist_id
"""

_PREP = schemas.PREP10
_IMPUTED = "imputed AS (SELECT id, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), avg(CAST({c} AS DOUBLE)) OVER ()) AS imputed_{c}" for c in _PREP) + \
    " FROM audio_features)"

IMPUTE_MEAN_SQL = "WITH " + _IMPUTED + " SELECT * FROM imputed"

ASSEMBLE_FEATURES_SQL = "WITH " + _IMPUTED + " SELECT id, [" + ", ".join(f"imputed_{c}" for c in _PREP) + \
    "] AS features FROM imputed"

_SCALED_ARRAY = "[" + ", ".join(
    f"CASE WHEN max(imputed_{c}) OVER () = min(imputed_{c}) OVER () THEN 0.5 ELSE (imputed_{c} - min(imputed_{c}) OVER ()) "
    f"/ (max(imputed_{c}) OVER () - min(imputed_{c}) OVER ()) END" for c in _PREP) + "]"

MINMAX_SCALE_SQL = "WITH " + _IMPUTED + " SELECT id, " + _SCALED_ARRAY + " AS scaled_features FROM imputed"

_ZSCORES = ", ".join(
    f"(imputed_{c} - avg(imputed_{c}) OVER ()) / nullif(stddev_samp(imputed_{c}) OVER (), 0) AS zscore_{c}"
    for c in _PREP)

ZSCORE_FEATURES_SQL = "WITH " + _IMPUTED + " SELECT id, " + _ZSCORES + " FROM imputed"

PREPARE_FEATURES_SQL = "WITH " + _IMPUTED + " SELECT id, " + ", ".join(f"imputed_{c}" for c in _PREP) + ", [" + \
    ", ".join(f"imputed_{c}" for c in _PREP) + "] AS features, " + _SCALED_ARRAY + " AS scaled_features, " + \
    _ZSCORES + " FROM imputed"

_SCALED_ITEMS = "scaled AS (SELECT id, name, " + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 ELSE ({c} - min({c}) OVER ()) / "
    f"(max({c}) OVER () - min({c}) OVER ()) END AS {c}" for c in schemas.KNN16) + " FROM complete)"

CATALOGUE_NEIGHBOURS_SQL = "WITH " + _COMPLETE + ", " + _SCALED_ITEMS + """,
ranked AS (SELECT a.id AS track_id, b.id AS neighbor_id, """ + _DIST + """ AS distance,
                  row_number() OVER (PARTITION BY a.id ORDER BY """ + _DIST + """, b.id) AS rank
           FROM scaled a JOIN scaled b ON a.id <> b.id)
SELECT track_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM ranked WHERE rank <= 5
"""

RECOMMEND_KNN_SCALED_SQL = "WITH " + _COMPLETE + ", " + _SCALED_ITEMS + ", " + _SEEDS + """,
seed_items AS (SELECT DISTINCT track_id FROM seeds),
ranked AS (SELECT s.track_id AS seed, b.id AS neighbor_id, b.name,
                  row_number() OVER (PARTITION BY s.track_id ORDER BY """ + _DIST + """, b.id) AS rank
           FROM seed_items s JOIN scaled a ON a.id = s.track_id CROSS JOIN scaled b)
SELECT DISTINCT s.playlist_id, r.name FROM seeds s JOIN ranked r ON r.seed = s.track_id AND r.rank <= 5
WHERE NOT EXISTS (SELECT 1 FROM playlists p WHERE p.playlist_id = s.playlist_id AND p.title = r.name)
"""
