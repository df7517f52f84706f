"""Column contracts: input table schemas, payload schemas and the warehouse target.

Every schema the jobs rely on is declared here once; readers enforce the input
schemas, and the snapshot checks and DDL are derived from ``WAREHOUSE_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared schemas of the landed and reference tables, enforced on read.
TABLE_DDL = {
    "market_codes": "market_pos INT, country_code STRING",
    "seed_artists": "artist_pos BIGINT, name STRING, added_at TIMESTAMP",
    "catalog_artists": ("artist_id STRING, name STRING, genres ARRAY<STRING>, followers BIGINT, "
                        "popularity INT, updated_at TIMESTAMP"),
    "search_responses": ("search_id BIGINT, query_name STRING, requested_at TIMESTAMP, "
                         "status INT, body STRING"),
    "track_responses": ("response_id BIGINT, artist_id STRING, country_code STRING, "
                        "fetched_at TIMESTAMP, landed_at TIMESTAMP, status INT, body STRING"),
    "song_history": ("id_song STRING, song_name STRING, artist STRING, album STRING, "
                     "popularity INT, duration_ms INT, song_link STRING, country_code STRING, "
                     "timestamp_ TIMESTAMP_NTZ, alternate_key STRING"),
}

# The warehouse table the snapshot is loaded into, in its column order:
# (name, Spark SQL type, maximum length in characters or None, nullable in the target).
WAREHOUSE_COLUMNS = [
    ("id_song", "STRING", 250, False),
    ("song_name", "STRING", 250, False),
    ("artist", "STRING", 250, False),
    ("album", "STRING", 150, False),
    ("popularity", "INT", None, False),
    ("duration_ms", "INT", None, True),
    ("song_link", "STRING", 250, False),
    ("country_code", "STRING", 2, False),
    ("timestamp_", "TIMESTAMP_NTZ", None, False),
    ("alternate_key", "STRING", 255, False),
]
WAREHOUSE_NAMES = [c[0] for c in WAREHOUSE_COLUMNS]
WAREHOUSE_DDL = ", ".join(f"{n} {t}" for n, t, _, _ in WAREHOUSE_COLUMNS)

# The seven fields a track entry must carry to be loadable, with their length limits.
TRACK_FIELDS = ["id_song", "song_name", "artist", "album", "popularity", "duration_ms", "song_link"]
TRACK_LENGTH_LIMITS = {"id_song": 250, "song_name": 250, "artist": 250, "album": 150,
                       "song_link": 250}

# The partitioned snapshot target: process date first, then the key, then the fields.
SNAPSHOT_NAMES = ["process_date", "alternate_key", "id_song", "song_name", "artist", "album",
                  "popularity", "duration_ms", "song_link", "country_code", "timestamp_"]
SNAPSHOT_DDL = ("process_date DATE, alternate_key STRING, id_song STRING, song_name STRING, "
                "artist STRING, album STRING, popularity INT, duration_ms INT, song_link STRING, "
                "country_code STRING, timestamp_ TIMESTAMP_NTZ")

# Only the parts of a top-tracks track object the jobs read.  Unknown fields are ignored.
ARTIST_REF = T.StructType([T.StructField("id", T.StringType()),
                           T.StructField("name", T.StringType())])
TRACK_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(ARTIST_REF)),
    T.StructField("album", T.StructType([T.StructField("name", T.StringType()),
                                         T.StructField("release_date", T.StringType())])),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("external_urls", T.StructType([T.StructField("web", T.StringType())])),
])
CORRUPT_FIELD = "_corrupt"

# The parts of a name-search response the jobs read.
SEARCH_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
])
SEARCH_BODY = T.StructType([
    T.StructField("artists", T.StructType([T.StructField("items", T.ArrayType(SEARCH_ITEM))])),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# Endpoint address templates of the catalog API.
API_BASE = "https://api.tracks.example/v1"
SEARCH_URL_PREFIX = API_BASE + "/search?q="
SEARCH_URL_SUFFIX = "&type=artist&limit=1"
TOP_TRACKS_URL = API_BASE + "/artists/{artist_id}/top-tracks?market={market}"
