WITH flat AS (
    SELECT listener_id, fetched_at, it.added_at AS added_at, it.track.name AS title,
           it.track.artists[1].name AS artist, it.track.album.name AS album, it.track.id AS spotify_id,
           it.track.duration_ms AS duration_ms
    FROM (SELECT listener_id, fetched_at, unnest(items) AS it FROM saved_track_pages) u
    WHERE it.track IS NOT NULL
),
rows_ AS (SELECT listener_id, strftime(timezone('UTC', fetched_at), '%Y-%m-%d') AS run_date, title, artist, album, spotify_id FROM flat),
sets AS (
    SELECT listener_id, run_date, list_sort(list(DISTINCT coalesce('i:' || spotify_id, 'null'))) AS ids
    FROM rows_ GROUP BY listener_id, run_date
),
changed AS (
    SELECT listener_id, run_date FROM (
        SELECT *, lag(ids) OVER (PARTITION BY listener_id ORDER BY run_date) AS prev FROM sets
    ) x WHERE prev IS NULL OR prev <> ids
)
SELECT r.* FROM rows_ r JOIN changed c ON r.listener_id = c.listener_id AND r.run_date = c.run_date
