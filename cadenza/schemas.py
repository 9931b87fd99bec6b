"""Table schemas, feature presets and API payload schemas of the catalogue."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, B = StringType(), IntegerType(), DoubleType(), BooleanType()

ARTISTS = _struct(("id", S), ("external_urls", S), ("followers", I), ("name", S), ("popularity", I))

ALBUMS = _struct(
    ("id", S), ("artist_id", S), ("name", S), ("album_type", S), ("external_urls", S), ("label", S),
    ("popularity", I), ("release_date", S), ("release_date_precision", S), ("total_tracks", I),
)

TRACKS = _struct(
    ("id", S), ("artist_id", S), ("album_id", S), ("disc_number", I), ("explicit", B), ("name", S),
    ("external_urls", S), ("track_number", I), ("popularity", I), ("duration_ms", I),
)

AUDIO_FEATURES = _struct(
    ("id", S), ("danceability", D), ("energy", D), ("key", I), ("loudness", D), ("mode", I),
    ("speechiness", D), ("acousticness", D), ("instrumentalness", D), ("liveness", D), ("valence", D),
    ("tempo", D), ("duration_ms", I), ("time_signature", I),
)

CATALOG = {"artists": ARTISTS, "albums": ALBUMS, "tracks": TRACKS, "audio_features": AUDIO_FEATURES}
CATALOG_ORDER = ["artists", "albums", "tracks", "audio_features"]

API_RESPONSES = StructType([
    StructField("response_id", LongType()), StructField("request_id", LongType()),
    StructField("endpoint", S), StructField("request_key", S), StructField("attempt", I),
    StructField("status", I), StructField("fetched_at", TimestampType()), StructField("body", S),
])

# Feature lists of the three consumers, in their column order.
# Preparation job: ten audio features.
PREP10 = [
    "danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence", "tempo", "duration_ms",
]
# Nearest-neighbour recommender: sixteen features of the joined track table.
KNN16 = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "duration_ms_x", "time_signature",
    "explicit", "track_number", "popularity",
]
# Cosine recommender: fifteen features (no track_number, different order at the end).
COS15 = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "explicit", "duration_ms_x",
    "time_signature", "popularity",
]
# Numeric columns of audio_features in table order (analysis reports).
AUDIO_NUMERIC = [f.name for f in AUDIO_FEATURES.fields if f.name != "id"]

# --- API payloads, limited to the fields the jobs read -------------------------------

_URLS = _struct(("site", S))
_ARTIST_ITEM = _struct(
    ("id", S), ("name", S), ("popularity", I), ("followers", _struct(("total", LongType()))),
    ("external_urls", _URLS),
)
SEARCH_BODY = _struct(("artists", _struct(("items", ArrayType(_ARTIST_ITEM)), ("total", LongType()))))

_ID_ITEM = _struct(("id", S), ("name", S), ("album_type", S), ("disc_number", I), ("track_number", I))
ITEMS_BODY = _struct(("items", ArrayType(_ID_ITEM)), ("limit", I), ("total", LongType()))

_ALBUM = _struct(
    ("id", S), ("name", S), ("album_type", S), ("external_urls", _URLS), ("label", S),
    ("popularity", I), ("release_date", S), ("release_date_precision", S), ("total_tracks", I),
)
ALBUMS_BODY = _struct(("albums", ArrayType(_ALBUM)))

_TRACK = _struct(
    ("id", S), ("artists", ArrayType(_struct(("id", S), ("name", S)))), ("album", _struct(("id", S))),
    ("disc_number", I), ("explicit", B), ("name", S), ("external_urls", _URLS), ("track_number", I),
    ("popularity", I), ("duration_ms", I),
)
TRACKS_BODY = _struct(("tracks", ArrayType(_TRACK)))

_FEATURE = _struct(*[(f.name, f.dataType) for f in AUDIO_FEATURES.fields])
AUDIO_FEATURES_BODY = _struct(("audio_features", ArrayType(_FEATURE)))
