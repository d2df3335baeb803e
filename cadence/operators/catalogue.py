"""Operators on the track catalogue: cleaning, profiling, line-ups, periods and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions import (
    artist_count,
    artist_list,
    date_text_year,
    feature_vector,
    is_featuring,
    normalize_key,
    period_bucket,
    release_year,
)
from cadence.schemas import CATALOGUE_DROPPED, CLEAN_CATALOGUE, FEATURES


def clean_catalogue(raw: DataFrame, drop: Sequence[str] = CATALOGUE_DROPPED) -> DataFrame:
    """Silver catalogue: derive ``release_year``, drop unused columns, drop incomplete rows,
    then keep one copy of rows equal in every column.

    The order matters and is kept: rows that differ only in dropped columns merge, a NULL in a
    dropped column keeps its row, and an unparseable date (NULL ``release_year``) drops it.
    Text is not trimmed or case-folded. One shuffle (the distinct).
    """
    out = raw.withColumn("release_year", release_year("release_date")).drop(*drop)
    return out.dropna(how="any").dropDuplicates()


def with_period(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Add ``annee`` (year of a valid date text, else NULL) and ``periode_30_ans``."""
    return df.withColumns(
        {"annee": date_text_year(date_col), "periode_30_ans": period_bucket(date_text_year(date_col))}
    )


def tracks_per_period(clean: DataFrame) -> DataFrame:
    """Number of clean catalogue rows per 30-year release period (map-side partial counts)."""
    period = period_bucket(F.col("release_year").try_cast("int"))
    return clean.groupBy(period.alias("periode_30_ans")).agg(F.count(F.lit(1)).alias("n_tracks"))


def tracks_of_year(clean: DataFrame, year: str) -> DataFrame:
    """Clean catalogue rows released in ``year`` (four-digit text). The filter is pushed to the
    scan when ``clean`` is a stored silver table."""
    return clean.where(F.col("release_year") == F.lit(year))


def with_featuring(clean: DataFrame) -> DataFrame:
    """Add ``nb_artistes`` (credited artists of the list literal, 1 when unparseable) and
    ``featuring`` (more than one)."""
    return clean.withColumns({"nb_artistes": artist_count("artists"), "featuring": is_featuring("artists")})


def featuring_share_by_year(featured: DataFrame) -> DataFrame:
    """Per release year: tracks, tracks crediting several artists, and their share."""
    return (
        featured.groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("n_tracks"),
            F.count(F.when(F.col("featuring"), 1)).alias("n_featuring"),
        )
        .withColumn("featuring_share", F.col("n_featuring").cast("double") / F.col("n_tracks"))
    )


def artist_lineups(clean: DataFrame) -> DataFrame:
    """Parsed line-up of each row: ``artist_list`` (NULL unless a list literal) and its size."""
    names = artist_list("artists")
    return clean.select(
        "id",
        "artists",
        names.alias("artist_list"),
        F.when(names.isNull(), F.lit(1)).otherwise(F.size(names)).cast("int").alias("nb_artistes"),
    )


def duplicate_songs(clean: DataFrame) -> DataFrame:
    """Songs (normalised name and whole line-up text) held under at least two distinct ids.

    Distinct (song, id) pairs are formed first, so each song group carries one row per id and
    the second aggregation only collects ids of real duplicates' groups.
    """
    pairs = clean.select(
        normalize_key("name").alias("join_name"), normalize_key("artists").alias("join_artist"), "id"
    ).distinct()
    return (
        pairs.groupBy("join_name", "join_artist")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("min_number", T.DoubleType()),
        T.StructField("max_number", T.DoubleType()),
        T.StructField("min_text", T.StringType()),
        T.StructField("max_text", T.StringType()),
    ]
)


def profile(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every numeric and string column.

    One global aggregation (partial per task, one small final merge), then one output row per
    column. Numeric statistics are doubles; strings get ``min_text`` / ``max_text`` in
    code-point order. Other column types are skipped.
    """
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, numeric):
            aggs += [
                F.count(c).alias(f"c{i}"),
                F.avg(c).cast("double").alias(f"a{i}"),
                F.stddev_samp(c).cast("double").alias(f"s{i}"),
                F.min(c).cast("double").alias(f"lo{i}"),
                F.max(c).cast("double").alias(f"hi{i}"),
            ]
            rows.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"c{i}").alias("count"),
                    F.col(f"a{i}").alias("mean"),
                    F.col(f"s{i}").alias("stddev"),
                    F.col(f"lo{i}").alias("min_number"),
                    F.col(f"hi{i}").alias("max_number"),
                    F.lit(None).cast("string").alias("min_text"),
                    F.lit(None).cast("string").alias("max_text"),
                )
            )
        elif isinstance(f.dataType, T.StringType):
            aggs += [F.count(c).alias(f"c{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            rows.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"c{i}").alias("count"),
                    F.lit(None).cast("double").alias("mean"),
                    F.lit(None).cast("double").alias("stddev"),
                    F.lit(None).cast("double").alias("min_number"),
                    F.lit(None).cast("double").alias("max_number"),
                    F.col(f"lo{i}").alias("min_text"),
                    F.col(f"hi{i}").alias("max_text"),
                )
            )
    stats = df.agg(*aggs)
    return stats.select(F.inline(F.array(*rows))).select(*[F.col(f.name).cast(f.dataType) for f in _PROFILE_SCHEMA])


def feature_quartiles(clean: DataFrame, features: Sequence[str] = FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each feature.

    ``percentile_approx`` keeps a bounded sketch per task (rank error about 1/``accuracy`` of
    the row count) and merges sketches, so no sort of the data is needed.
    """
    aggs = [
        F.percentile_approx(F.col(f).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f) for f in features
    ]
    wide = clean.agg(*aggs)
    rows = [
        F.struct(F.lit(f).alias("feature"), F.col(f)[0].alias("p25"), F.col(f)[1].alias("p50"), F.col(f)[2].alias("p75"))
        for f in features
    ]
    return wide.select(F.inline(F.array(*rows)))


def feature_statistics(df: DataFrame, features: Sequence[str] = FEATURES) -> list[tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each feature, as one small driver-side result
    (two numbers per feature, whatever the row count)."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_samp(F.col(f).cast("double")).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    return [(row[f"m_{f}"], row[f"s_{f}"]) for f in features]


def standardize(df: DataFrame, stats: Sequence[tuple[float | None, float | None]], features: Sequence[str] = FEATURES) -> Column:
    """Vector of ``(x - mean) / stddev`` per feature; 0 where the deviation is 0 or undefined."""
    parts = []
    for f, (m, s) in zip(features, stats):
        x = F.col(f).cast("double")
        if s is None or s == 0 or m is None:
            parts.append(F.lit(0.0))
        else:
            parts.append((x - F.lit(float(m))) / F.lit(float(s)))
    return F.array(*parts)


def scaled_vectors(clean: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``id``, ``name`` and the standardised feature vector of every clean catalogue row."""
    stats = feature_statistics(clean, features)
    return clean.select("id", "name", standardize(clean, stats, features).alias("features"))


def popularity_drivers(clean: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: its Pearson correlation with popularity, and its weight in a least-squares
    prediction of popularity from all features standardised.

    The correlation is NULL where the feature or popularity never varies. With no more rows than
    unknowns the weights are NULL. Only one number per feature reaches the driver.
    """
    varies = lambda c: F.min(c) < F.max(c)
    together = [F.when(varies(f) & varies("popularity"), F.corr(f, "popularity")).alias(f) for f in features]
    found = clean.agg(F.count("*").alias("rows"), *together).first()
    weights = [None] * len(features)
    if found["rows"] > len(features):
        scaled = standardize(clean, feature_statistics(clean, features), features)
        points = clean.select(array_to_vector(scaled).alias("features"), F.col("popularity").cast("double").alias("label"))
        model = LinearRegression(solver="normal", standardization=False).fit(points)
        weights = [float(w) for w in model.coefficients]
    rows = [(f, found[f], w) for f, w in zip(features, weights, strict=True)]
    return clean.sparkSession.createDataFrame(rows, "feature string, correlation double, weight double")


def catalogue_vectors(clean: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with the unscaled ``features`` vector added."""
    return clean.withColumn("features", feature_vector(features))


__all__ = [
    "CLEAN_CATALOGUE",
    "artist_lineups",
    "catalogue_vectors",
    "clean_catalogue",
    "duplicate_songs",
    "feature_quartiles",
    "feature_statistics",
    "featuring_share_by_year",
    "popularity_drivers",
    "profile",
    "scaled_vectors",
    "standardize",
    "tracks_of_year",
    "tracks_per_period",
    "with_featuring",
    "with_period",
]
