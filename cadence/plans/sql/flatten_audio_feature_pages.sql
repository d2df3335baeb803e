WITH flat AS (
    SELECT fetched_at, f.danceability, f.energy, f."key", f.loudness, f.mode, f.speechiness, f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo, f.id, f.uri, f.duration_ms, f.time_signature
    FROM (SELECT fetched_at, unnest(audio_features) AS f FROM audio_feature_pages) u
    WHERE f IS NOT NULL
)
SELECT * FROM flat
