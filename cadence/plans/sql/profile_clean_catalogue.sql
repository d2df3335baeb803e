WITH clean AS (
    SELECT DISTINCT id, name, artists, popularity, "key", duration_ms, valence, acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness, tempo, release_year
    FROM (
        SELECT id, name, artists, popularity, "key", duration_ms, valence, acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness, tempo,
               lpad(CAST(CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END AS VARCHAR), 4, '0') AS release_year
        FROM tracks
    ) r
    WHERE id IS NOT NULL AND name IS NOT NULL AND artists IS NOT NULL AND popularity IS NOT NULL AND "key" IS NOT NULL AND duration_ms IS NOT NULL AND valence IS NOT NULL AND acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND release_year IS NOT NULL AND NOT isnan(valence) AND NOT isnan(acousticness) AND NOT isnan(danceability) AND NOT isnan(energy) AND NOT isnan(instrumentalness) AND NOT isnan(liveness) AND NOT isnan(loudness) AND NOT isnan(speechiness) AND NOT isnan(tempo)
)
SELECT 'id' AS column_name, count(id) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(id) AS min_text, max(id) AS max_text FROM clean
UNION ALL SELECT 'name' AS column_name, count(name) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(name) AS min_text, max(name) AS max_text FROM clean
UNION ALL SELECT 'artists' AS column_name, count(artists) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(artists) AS min_text, max(artists) AS max_text FROM clean
UNION ALL SELECT 'popularity', count(popularity), avg(popularity), stddev_samp(popularity), CAST(min(popularity) AS DOUBLE), CAST(max(popularity) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'key', count("key"), avg("key"), stddev_samp("key"), CAST(min("key") AS DOUBLE), CAST(max("key") AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'duration_ms', count(duration_ms), avg(duration_ms), stddev_samp(duration_ms), CAST(min(duration_ms) AS DOUBLE), CAST(max(duration_ms) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'valence', count(valence), avg(valence), stddev_samp(valence), CAST(min(valence) AS DOUBLE), CAST(max(valence) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'acousticness', count(acousticness), avg(acousticness), stddev_samp(acousticness), CAST(min(acousticness) AS DOUBLE), CAST(max(acousticness) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'danceability', count(danceability), avg(danceability), stddev_samp(danceability), CAST(min(danceability) AS DOUBLE), CAST(max(danceability) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'energy', count(energy), avg(energy), stddev_samp(energy), CAST(min(energy) AS DOUBLE), CAST(max(energy) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'instrumentalness', count(instrumentalness), avg(instrumentalness), stddev_samp(instrumentalness), CAST(min(instrumentalness) AS DOUBLE), CAST(max(instrumentalness) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'liveness', count(liveness), avg(liveness), stddev_samp(liveness), CAST(min(liveness) AS DOUBLE), CAST(max(liveness) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'loudness', count(loudness), avg(loudness), stddev_samp(loudness), CAST(min(loudness) AS DOUBLE), CAST(max(loudness) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'speechiness', count(speechiness), avg(speechiness), stddev_samp(speechiness), CAST(min(speechiness) AS DOUBLE), CAST(max(speechiness) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'tempo', count(tempo), avg(tempo), stddev_samp(tempo), CAST(min(tempo) AS DOUBLE), CAST(max(tempo) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM clean
UNION ALL SELECT 'release_year' AS column_name, count(release_year) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(release_year) AS min_text, max(release_year) AS max_text FROM clean
