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
)
SELECT * FROM latest_af WHERE id IN (SELECT spotify_id FROM saved_tracks WHERE spotify_id IS NOT NULL AND spotify_id <> '')
