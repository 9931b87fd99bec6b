"""cadenza: Spark-native jobs for a music catalogue.

The package turns stored ranking pages and API responses into keyed artist,
album, track and audio-feature tables, loads them with repeatable upserts and
key checks, profiles and cleans them, prepares numeric features and recommends
tracks for many playlists at once.

Layout:
    sources/    readers and writers (Parquet tables, CSV, text, HTML pages, JDBC,
                stored API responses)
    functions/  column expressions (text, dates, binning, vector math)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs taking (spark, data_dir)
    streaming/  Structured Streaming versions of the ingest jobs
"""

__all__ = ["schemas"]
