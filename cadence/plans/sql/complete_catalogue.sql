WITH flat AS (
    SELECT fetched_at, f.danceability, f.energy, f."key", f.loudness, f.mode, f.speechiness, f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo, f.id, f.uri, f.duration_ms, f.time_signature
    FROM (SELECT fetched_at, unnest(audio_features) AS f FROM audio_feature_pages) u
    WHERE f IS NOT NULL
),
latest_af AS (
    SELECT danceability, energy, "key", loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, id, uri, duration_ms, time_signature FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, danceability DESC NULLS LAST, energy DESC NULLS LAST, "key" DESC NULLS LAST, loudness DESC NULLS LAST, mode DESC NULLS LAST, speechiness DESC NULLS LAST, acousticness DESC NULLS LAST, instrumentalness DESC NULLS LAST, liveness DESC NULLS LAST, valence DESC NULLS LAST, tempo DESC NULLS LAST, id DESC NULLS LAST, uri DESC NULLS LAST, duration_ms DESC NULLS LAST, time_signature DESC NULLS LAST) AS rn
        FROM flat WHERE id IS NOT NULL
    ) x WHERE rn = 1
),
titles AS (
    SELECT spotify_id, title, artist, row_number() OVER (
        PARTITION BY spotify_id ORDER BY file_modified DESC NULLS LAST, source_file DESC NULLS LAST, title NULLS LAST, artist NULLS LAST) AS n
    FROM saved_tracks WHERE spotify_id <> ''
)
SELECT t.id,
       t.name,
       t.artists,
       t.year,
       t.release_date,
       t.popularity,
       t.explicit,
       coalesce(t."key", f."key") AS "key",
       coalesce(t."mode", f."mode") AS "mode",
       coalesce(t."duration_ms", f."duration_ms") AS "duration_ms",
       CASE WHEN (t.valence IS NULL OR isnan(t.valence)) AND f.valence IS NOT NULL AND NOT isnan(f.valence) THEN f.valence ELSE t.valence END AS valence,
       CASE WHEN (t.acousticness IS NULL OR isnan(t.acousticness)) AND f.acousticness IS NOT NULL AND NOT isnan(f.acousticness) THEN f.acousticness ELSE t.acousticness END AS acousticness,
       CASE WHEN (t.danceability IS NULL OR isnan(t.danceability)) AND f.danceability IS NOT NULL AND NOT isnan(f.danceability) THEN f.danceability ELSE t.danceability END AS danceability,
       CASE WHEN (t.energy IS NULL OR isnan(t.energy)) AND f.energy IS NOT NULL AND NOT isnan(f.energy) THEN f.energy ELSE t.energy END AS energy,
       CASE WHEN (t.instrumentalness IS NULL OR isnan(t.instrumentalness)) AND f.instrumentalness IS NOT NULL AND NOT isnan(f.instrumentalness) THEN f.instrumentalness ELSE t.instrumentalness END AS instrumentalness,
       CASE WHEN (t.liveness IS NULL OR isnan(t.liveness)) AND f.liveness IS NOT NULL AND NOT isnan(f.liveness) THEN f.liveness ELSE t.liveness END AS liveness,
       CASE WHEN (t.loudness IS NULL OR isnan(t.loudness)) AND f.loudness IS NOT NULL AND NOT isnan(f.loudness) THEN f.loudness ELSE t.loudness END AS loudness,
       CASE WHEN (t.speechiness IS NULL OR isnan(t.speechiness)) AND f.speechiness IS NOT NULL AND NOT isnan(f.speechiness) THEN f.speechiness ELSE t.speechiness END AS speechiness,
       CASE WHEN (t.tempo IS NULL OR isnan(t.tempo)) AND f.tempo IS NOT NULL AND NOT isnan(f.tempo) THEN f.tempo ELSE t.tempo END AS tempo,
       'catalogue' AS source
FROM tracks t LEFT JOIN latest_af f ON f.id = t.id AND f.id <> ''
UNION ALL
SELECT f.id, s.title AS name, s.artist AS artists, NULL AS year, NULL AS release_date, NULL AS popularity, NULL AS explicit, f."key", f."mode", f."duration_ms", f."valence", f."acousticness", f."danceability", f."energy", f."instrumentalness", f."liveness", f."loudness", f."speechiness", f."tempo", 'api' AS source
FROM latest_af f JOIN titles s ON s.spotify_id = f.id AND s.n = 1
WHERE NOT EXISTS (SELECT 1 FROM tracks t WHERE t.id = f.id)
