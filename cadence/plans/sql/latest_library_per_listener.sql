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
)
SELECT listener_id, source_file, title, artist, album, spotify_id FROM latest
