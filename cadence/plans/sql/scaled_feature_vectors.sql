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
), s AS (SELECT avg(CAST(valence AS DOUBLE)) AS m_valence, stddev_samp(CAST(valence AS DOUBLE)) AS s_valence, avg(CAST(acousticness AS DOUBLE)) AS m_acousticness, stddev_samp(CAST(acousticness AS DOUBLE)) AS s_acousticness, avg(CAST(danceability AS DOUBLE)) AS m_danceability, stddev_samp(CAST(danceability AS DOUBLE)) AS s_danceability, avg(CAST(duration_ms AS DOUBLE)) AS m_duration_ms, stddev_samp(CAST(duration_ms AS DOUBLE)) AS s_duration_ms, avg(CAST(energy AS DOUBLE)) AS m_energy, stddev_samp(CAST(energy AS DOUBLE)) AS s_energy, avg(CAST(instrumentalness AS DOUBLE)) AS m_instrumentalness, stddev_samp(CAST(instrumentalness AS DOUBLE)) AS s_instrumentalness, avg(CAST(liveness AS DOUBLE)) AS m_liveness, stddev_samp(CAST(liveness AS DOUBLE)) AS s_liveness, avg(CAST(loudness AS DOUBLE)) AS m_loudness, stddev_samp(CAST(loudness AS DOUBLE)) AS s_loudness, avg(CAST(speechiness AS DOUBLE)) AS m_speechiness, stddev_samp(CAST(speechiness AS DOUBLE)) AS s_speechiness, avg(CAST(tempo AS DOUBLE)) AS m_tempo, stddev_samp(CAST(tempo AS DOUBLE)) AS s_tempo FROM clean)
SELECT c.id, c.name, [CASE WHEN s.s_valence IS NULL OR s.s_valence = 0 THEN 0.0 ELSE (CAST(c.valence AS DOUBLE) - s.m_valence) / s.s_valence END, CASE WHEN s.s_acousticness IS NULL OR s.s_acousticness = 0 THEN 0.0 ELSE (CAST(c.acousticness AS DOUBLE) - s.m_acousticness) / s.s_acousticness END, CASE WHEN s.s_danceability IS NULL OR s.s_danceability = 0 THEN 0.0 ELSE (CAST(c.danceability AS DOUBLE) - s.m_danceability) / s.s_danceability END, CASE WHEN s.s_duration_ms IS NULL OR s.s_duration_ms = 0 THEN 0.0 ELSE (CAST(c.duration_ms AS DOUBLE) - s.m_duration_ms) / s.s_duration_ms END, CASE WHEN s.s_energy IS NULL OR s.s_energy = 0 THEN 0.0 ELSE (CAST(c.energy AS DOUBLE) - s.m_energy) / s.s_energy END, CASE WHEN s.s_instrumentalness IS NULL OR s.s_instrumentalness = 0 THEN 0.0 ELSE (CAST(c.instrumentalness AS DOUBLE) - s.m_instrumentalness) / s.s_instrumentalness END, CASE WHEN s.s_liveness IS NULL OR s.s_liveness = 0 THEN 0.0 ELSE (CAST(c.liveness AS DOUBLE) - s.m_liveness) / s.s_liveness END, CASE WHEN s.s_loudness IS NULL OR s.s_loudness = 0 THEN 0.0 ELSE (CAST(c.loudness AS DOUBLE) - s.m_loudness) / s.s_loudness END, CASE WHEN s.s_speechiness IS NULL OR s.s_speechiness = 0 THEN 0.0 ELSE (CAST(c.speechiness AS DOUBLE) - s.m_speechiness) / s.s_speechiness END, CASE WHEN s.s_tempo IS NULL OR s.s_tempo = 0 THEN 0.0 ELSE (CAST(c.tempo AS DOUBLE) - s.m_tempo) / s.s_tempo END] AS features FROM clean c, s
