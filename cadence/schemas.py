"""Declared schemas of every table the pipelines read or write.

Schemas are declared once so readers never infer types (inference is an extra pass over the
data and guesses differently from file to file).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten audio features, in the order used for feature vectors and distances.
FEATURES = [
    "valence",
    "acousticness",
    "danceability",
    "duration_ms",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
]

# Raw catalogue: 19 columns, as landed from the catalogue dump.
TRACKS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("explicit", T.IntegerType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("liveness", T.DoubleType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
    ]
)

# Columns the silver catalogue removes, and the column it adds.
CATALOGUE_DROPPED = ["year", "release_date", "mode", "explicit"]

# Silver (clean) catalogue: 16 columns.
CLEAN_CATALOGUE = T.StructType(
    [f for f in TRACKS.fields if f.name not in CATALOGUE_DROPPED]
    + [T.StructField("release_year", T.StringType())]
)

# A saved-tracks snapshot file: the four CSV columns, bound by position.
SAVED_TRACK_CSV = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("album", T.StringType()),
        T.StructField("spotify_id", T.StringType()),
    ]
)

# Header written on exported snapshot files (position-bound on reading).
SAVED_TRACK_CSV_HEADER = ["Title", "Artist", "Album", "Spotify ID"]

# Saved tracks as landed: file columns plus listener, file name and arrival time.
SAVED_TRACKS = T.StructType(
    SAVED_TRACK_CSV.fields
    + [
        T.StructField("listener_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
    ]
)

_TRACK_ON_PAGE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artists", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("album", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("uri", T.StringType()),
    ]
)

SAVED_TRACK_PAGES = T.StructType(
    [
        T.StructField("listener_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("href", T.StringType()),
        T.StructField("limit", T.IntegerType()),
        T.StructField("offset", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("next", T.StringType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("added_at", T.StringType()),
                        T.StructField("track", _TRACK_ON_PAGE),
                    ]
                )
            ),
        ),
    ]
)

# One audio-feature record, fields in API order.
AUDIO_FEATURE = T.StructType(
    [
        T.StructField("danceability", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("liveness", T.DoubleType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("id", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("time_signature", T.IntegerType()),
    ]
)

AUDIO_FEATURE_PAGES = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("audio_features", T.ArrayType(AUDIO_FEATURE)),
    ]
)

SONGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("album", T.StringType()),
        T.StructField("spotify_id", T.StringType()),
    ]
)

# Records of a message topic, as a Kafka source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

_LOCATION = T.StructType([T.StructField("city", T.StringType()), T.StructField("country", T.StringType())])
_SHIPPING = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
_DEVICE = T.StructType(
    [
        T.StructField("os", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("ip_address", T.StringType()),
    ]
)

# The JSON payload of a transaction record, 18 fields in payload order.
TRANSACTION = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("location", _LOCATION),
        T.StructField("payment_method", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("shipping_address", _SHIPPING),
        T.StructField("device_info", _DEVICE),
        T.StructField("customer_rating", T.IntegerType()),
        T.StructField("discount_code", T.StringType()),
        T.StructField("tax_amount", T.DoubleType()),
    ]
)

