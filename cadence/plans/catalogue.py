"""Catalogue jobs: bronze landing, the silver catalogue and what is derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import schemas
from cadence.operators import catalogue as cat
from cadence.operators.kmeans import materialize
from cadence.plans import tables
from cadence.session import run_dir
from cadence.sinks.files import save_table, write_csv, write_parquet, write_partitioned
from cadence.sources.files import read_catalog_table, read_csv_multiline, read_parquet

DEFAULT_YEAR = "2020"
DEFAULT_PERIOD = "1980-2010"


def silver_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalogue computed from the raw tracks table (not stored)."""
    return cat.clean_catalogue(tables.tracks(spark, tables_dir))


def clean_catalogue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build the silver catalogue and write it as Parquet (replacing any earlier table); returns
    the stored table."""
    out = out or f"{run_dir(spark, 'silver')}/music_info"
    write_parquet(silver_catalogue(spark, tables_dir), out)
    return read_parquet(spark, out, schemas.CLEAN_CATALOGUE)


def profile_clean_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of every clean catalogue column."""
    return cat.profile(silver_catalogue(spark, tables_dir))


def catalogue_feature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each audio feature over the clean catalogue."""
    return cat.feature_quartiles(silver_catalogue(spark, tables_dir))


def catalogue_duplicate_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs the clean catalogue holds under more than one id."""
    return cat.duplicate_songs(silver_catalogue(spark, tables_dir))


def tracks_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean catalogue tracks per 30-year release period."""
    return cat.tracks_per_period(silver_catalogue(spark, tables_dir))


def featuring_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year, tracks crediting more than one artist and their share."""
    return cat.featuring_share_by_year(cat.with_featuring(silver_catalogue(spark, tables_dir)))


def parse_artist_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed artist line-ups of the clean catalogue."""
    return cat.artist_lineups(silver_catalogue(spark, tables_dir))


def scaled_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised feature vectors of the clean catalogue."""
    return cat.scaled_vectors(silver_catalogue(spark, tables_dir))


def popularity_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each audio feature of the clean catalogue relates to popularity."""
    return cat.popularity_drivers(silver_catalogue(spark, tables_dir))


def catalogue_tracks_of_year(spark: SparkSession, tables_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Clean catalogue tracks released in ``year``."""
    return cat.tracks_of_year(silver_catalogue(spark, tables_dir), year)


def export_featuring_catalogue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean catalogue plus credited-artist count and collaboration flag, exported as CSV
    (replacing any earlier export); returns the exported rows."""
    out = out or f"{run_dir(spark, 'gold')}/featuring_csv"
    featured = materialize(cat.with_featuring(silver_catalogue(spark, tables_dir)), "featuring")
    write_csv(featured, out)
    return featured


def ingest_catalogue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land the raw catalogue unchanged as bronze Parquet (declared schema, replace on rerun)."""
    out = out or f"{run_dir(spark, 'bronze')}/music_info"
    write_parquet(tables.tracks(spark, tables_dir), out)
    return read_parquet(spark, out, schemas.TRACKS)


def ingest_catalogue_dump(spark: SparkSession, dump: str, out: str | None = None) -> DataFrame:
    """Land a CSV dump of the catalogue as the bronze Parquet table, replacing it. A number that cannot be
    read becomes NULL alone; text stays as it is, line breaks and surrounding spaces included."""
    out = out or f"{run_dir(spark, 'bronze')}/music_info"
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.TRACKS.fields])
    rows = read_csv_multiline(spark, dump, text)
    write_parquet(rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.TRACKS.fields]), out)
    return read_parquet(spark, out, schemas.TRACKS)


def ingest_catalogue_by_period(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land the raw catalogue as bronze Parquet with one folder per 30-year release period."""
    out = out or f"{run_dir(spark, 'bronze')}/music_info_by_period"
    write_partitioned(cat.with_period(tables.tracks(spark, tables_dir)), out, "periode_30_ans")
    return read_periods(spark, out)


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue table partitioned by ``periode_30_ans`` (partition values as text)."""
    schema = T.StructType(
        schemas.TRACKS.fields
        + [T.StructField("annee", T.IntegerType()), T.StructField("periode_30_ans", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path)


def catalogue_of_period(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, bronze: str | None = None
) -> DataFrame:
    """Raw catalogue rows of one release period, read from the partitioned bronze table.

    The equality on the partition column prunes every other period's folder at planning time.
    """
    if bronze is None:
        bronze = f"{run_dir(spark, 'bronze')}/music_info_by_period"
        ingest_catalogue_by_period(spark, tables_dir, bronze)
    return read_periods(spark, bronze).where(F.col("periode_30_ans") == F.lit(period))


def publish_catalogue_table(
    spark: SparkSession,
    tables_dir: str,
    database: str = "silver",
    table: str = "music_info",
    path: str | None = None,
) -> DataFrame:
    """Publish the clean catalogue as an external Parquet catalog table and read it back by name."""
    base = run_dir(spark, "catalog")
    path = path or f"{base}/{table}"
    name = save_table(silver_catalogue(spark, tables_dir), database, table, path, f"{base}/{database}.db")
    return read_catalog_table(spark, name)


def catalogue_csv_round_trip(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read back a clean catalogue exported as CSV (multi-line fields, declared schema)."""
    return read_csv_multiline(spark, csv_path, schemas.CLEAN_CATALOGUE)
