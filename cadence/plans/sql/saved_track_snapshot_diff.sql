WITH files AS (SELECT DISTINCT listener_id, source_file, file_modified FROM saved_tracks),
seq AS (
    SELECT *, lag(source_file) OVER w AS p_source, lag(file_modified) OVER w AS p_modified
    FROM files WINDOW w AS (PARTITION BY listener_id ORDER BY file_modified, source_file)
),
ids AS (SELECT DISTINCT listener_id, source_file, file_modified, spotify_id FROM saved_tracks WHERE spotify_id IS NOT NULL),
prev_ids AS (
    SELECT s.listener_id, s.source_file, s.file_modified, i.spotify_id
    FROM seq s JOIN ids i ON i.listener_id = s.listener_id AND i.source_file = s.p_source AND i.file_modified = s.p_modified
)
SELECT *, 'added' AS change FROM (SELECT * FROM ids EXCEPT SELECT * FROM prev_ids) a
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM prev_ids EXCEPT SELECT * FROM ids) r
