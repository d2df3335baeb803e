WITH latest_file AS (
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
)
SELECT * FROM vectors
