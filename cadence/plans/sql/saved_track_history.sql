WITH files AS (
    SELECT *, row_number() OVER w AS n, lead(file_modified) OVER w AS next_modified
    FROM (SELECT DISTINCT listener_id, source_file, file_modified FROM saved_tracks) f
    WINDOW w AS (PARTITION BY listener_id ORDER BY file_modified NULLS FIRST, source_file NULLS FIRST)
),
held AS (
    SELECT DISTINCT f.*, s.spotify_id FROM saved_tracks s JOIN files f
    ON s.listener_id IS NOT DISTINCT FROM f.listener_id AND s.source_file IS NOT DISTINCT FROM f.source_file
    AND s.file_modified IS NOT DISTINCT FROM f.file_modified
    WHERE s.spotify_id <> ''
),
starts AS (
    SELECT * FROM held h WHERE NOT EXISTS (
        SELECT 1 FROM held p WHERE p.listener_id IS NOT DISTINCT FROM h.listener_id AND p.spotify_id = h.spotify_id AND p.n = h.n - 1)
),
ends AS (
    SELECT * FROM held h WHERE NOT EXISTS (
        SELECT 1 FROM held p WHERE p.listener_id IS NOT DISTINCT FROM h.listener_id AND p.spotify_id = h.spotify_id AND p.n = h.n + 1)
)
SELECT s.listener_id, s.spotify_id, s.file_modified AS saved_from, s.source_file AS first_file,
       arg_min(struct_pack(t := e.next_modified), e.n).t AS removed_at, min(e.n) - s.n + 1 AS n_files
FROM starts s JOIN ends e ON e.listener_id IS NOT DISTINCT FROM s.listener_id AND e.spotify_id = s.spotify_id AND e.n >= s.n
GROUP BY s.listener_id, s.spotify_id, s.file_modified, s.source_file, s.n
