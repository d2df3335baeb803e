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
SELECT * FROM clean
