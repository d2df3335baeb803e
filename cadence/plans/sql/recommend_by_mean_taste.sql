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
), latest_file AS (
    SELECT listener_id, file_modified, source_file FROM (
        SELECT listener_id, file_modified, source_file,
               row_number() OVER (PARTITION BY listener_id ORDER BY file_modified DESC, source_file DESC) AS rn
        FROM (SELECT DISTINCT listener_id, file_modified, source_file FROM saved_tracks) f
    ) x WHERE rn = 1
),
latest AS (
    SELECT s.* FROM saved_tracks s
    JOIN latest_file l ON s.listener_id = l.listener_id AND s.file_modified = l.file_modified AND s.source_file = l.source_file
),
liked AS (
    SELECT l.listener_id, l.title, l.artist, l.album, t.id, t.name, t.artists, t.year, t.release_date, t.popularity, t.explicit, t."key", t.mode, t.duration_ms, t.valence, t.acousticness, t.danceability, t.energy, t.instrumentalness, t.liveness, t.loudness, t.speechiness, t.tempo
    FROM latest l JOIN tracks t ON l.spotify_id = t.id
),
vectors AS (
    SELECT listener_id, id, [CAST(valence AS DOUBLE), CAST(acousticness AS DOUBLE), CAST(danceability AS DOUBLE), CAST(duration_ms AS DOUBLE), CAST(energy AS DOUBLE), CAST(instrumentalness AS DOUBLE), CAST(liveness AS DOUBLE), CAST(loudness AS DOUBLE), CAST(speechiness AS DOUBLE), CAST(tempo AS DOUBLE)] AS features FROM liked WHERE valence IS NOT NULL AND NOT isnan(CAST(valence AS DOUBLE)) AND acousticness IS NOT NULL AND NOT isnan(CAST(acousticness AS DOUBLE)) AND danceability IS NOT NULL AND NOT isnan(CAST(danceability AS DOUBLE)) AND duration_ms IS NOT NULL AND NOT isnan(CAST(duration_ms AS DOUBLE)) AND energy IS NOT NULL AND NOT isnan(CAST(energy AS DOUBLE)) AND instrumentalness IS NOT NULL AND NOT isnan(CAST(instrumentalness AS DOUBLE)) AND liveness IS NOT NULL AND NOT isnan(CAST(liveness AS DOUBLE)) AND loudness IS NOT NULL AND NOT isnan(CAST(loudness AS DOUBLE)) AND speechiness IS NOT NULL AND NOT isnan(CAST(speechiness AS DOUBLE)) AND tempo IS NOT NULL AND NOT isnan(CAST(tempo AS DOUBLE))
),
profile AS (SELECT listener_id, avg(features[1]) AS avg_valence, avg(features[2]) AS avg_acousticness, avg(features[3]) AS avg_danceability, avg(features[4]) AS avg_duration_ms, avg(features[5]) AS avg_energy, avg(features[6]) AS avg_instrumentalness, avg(features[7]) AS avg_liveness, avg(features[8]) AS avg_loudness, avg(features[9]) AS avg_speechiness, avg(features[10]) AS avg_tempo FROM vectors GROUP BY listener_id),
excluded AS (SELECT DISTINCT listener_id, id FROM liked),
scored AS (
    SELECT p.listener_id, t.id, t.name, t.artists, (CAST(t.valence AS DOUBLE) - p.avg_valence) * (CAST(t.valence AS DOUBLE) - p.avg_valence) + (CAST(t.acousticness AS DOUBLE) - p.avg_acousticness) * (CAST(t.acousticness AS DOUBLE) - p.avg_acousticness) + (CAST(t.danceability AS DOUBLE) - p.avg_danceability) * (CAST(t.danceability AS DOUBLE) - p.avg_danceability) + (CAST(t.duration_ms AS DOUBLE) - p.avg_duration_ms) * (CAST(t.duration_ms AS DOUBLE) - p.avg_duration_ms) + (CAST(t.energy AS DOUBLE) - p.avg_energy) * (CAST(t.energy AS DOUBLE) - p.avg_energy) + (CAST(t.instrumentalness AS DOUBLE) - p.avg_instrumentalness) * (CAST(t.instrumentalness AS DOUBLE) - p.avg_instrumentalness) + (CAST(t.liveness AS DOUBLE) - p.avg_liveness) * (CAST(t.liveness AS DOUBLE) - p.avg_liveness) + (CAST(t.loudness AS DOUBLE) - p.avg_loudness) * (CAST(t.loudness AS DOUBLE) - p.avg_loudness) + (CAST(t.speechiness AS DOUBLE) - p.avg_speechiness) * (CAST(t.speechiness AS DOUBLE) - p.avg_speechiness) + (CAST(t.tempo AS DOUBLE) - p.avg_tempo) * (CAST(t.tempo AS DOUBLE) - p.avg_tempo) AS dist
    FROM profile p CROSS JOIN clean t
    WHERE NOT EXISTS (SELECT 1 FROM excluded e WHERE e.listener_id = p.listener_id AND e.id = t.id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY dist, id) AS rank FROM scored)
SELECT listener_id, CAST(rank AS INTEGER) AS rank, id, name, artists, dist FROM ranked WHERE rank <= 10
