WITH flat AS (
    SELECT listener_id, fetched_at, it.added_at AS added_at, it.track.name AS title,
           it.track.artists[1].name AS artist, it.track.album.name AS album, it.track.id AS spotify_id,
           it.track.duration_ms AS duration_ms
    FROM (SELECT listener_id, fetched_at, unnest(items) AS it FROM saved_track_pages) u
    WHERE it.track IS NOT NULL
)
SELECT * FROM flat
