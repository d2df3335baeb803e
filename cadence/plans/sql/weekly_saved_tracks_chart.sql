WITH files AS (
    SELECT DISTINCT listener_id, file_modified, source_file FROM saved_tracks WHERE file_modified IS NOT NULL
),
weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(file_modified)), date_trunc('week', max(file_modified)), INTERVAL 7 DAY)) AS w
    FROM files
),
current AS (
    SELECT w, listener_id, file_modified, source_file
    FROM weeks JOIN files ON file_modified < w + INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY w, listener_id ORDER BY file_modified DESC, source_file DESC) = 1
),
held AS (
    SELECT w, spotify_id, listener_id, title, artist
    FROM current JOIN saved_tracks USING (listener_id, file_modified, source_file)
    WHERE spotify_id <> ''
),
counts AS (
    SELECT w, spotify_id, count(DISTINCT listener_id) AS n_listeners FROM held GROUP BY ALL
),
chart AS (
    SELECT *, row_number() OVER (PARTITION BY w ORDER BY n_listeners DESC, spotify_id) AS rank
    FROM counts QUALIFY rank <= 10
),
named AS (
    SELECT w, spotify_id, title, artist FROM held SEMI JOIN chart USING (w, spotify_id)
    QUALIFY row_number() OVER (PARTITION BY w, spotify_id ORDER BY title NULLS FIRST, artist NULLS FIRST) = 1
)
SELECT CAST(c.w AS DATE) AS week_start, CAST(c.rank AS INTEGER) AS rank, c.spotify_id, n.title, n.artist, c.n_listeners,
       CAST(p.rank AS INTEGER) AS previous_rank
FROM chart c
JOIN named n USING (w, spotify_id)
LEFT JOIN chart p ON p.spotify_id = c.spotify_id AND p.w = c.w - INTERVAL 7 DAY
