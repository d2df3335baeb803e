WITH latest AS (
    SELECT listener_id, max(struct_pack(m := file_modified, f := source_file)) AS top FROM saved_tracks GROUP BY listener_id
),
library AS (
    SELECT DISTINCT s.listener_id, s.spotify_id FROM saved_tracks s JOIN latest l
    ON s.listener_id = l.listener_id AND s.file_modified = l.top.m AND s.source_file = l.top.f
    WHERE s.spotify_id <> ''
),
shared AS (
    SELECT x.listener_id AS a, y.listener_id AS b, count(*) AS shared
    FROM library x JOIN library y ON x.spotify_id = y.spotify_id AND x.listener_id <> y.listener_id GROUP BY ALL
),
scores AS (
    SELECT a, y.spotify_id, CAST(sum(shared) AS BIGINT) AS score, count(*) AS n_supporters
    FROM shared JOIN library y ON y.listener_id = b
    WHERE NOT EXISTS (SELECT 1 FROM library own WHERE own.listener_id = a AND own.spotify_id = y.spotify_id)
    GROUP BY ALL
)
SELECT a AS listener_id, CAST(rank AS INTEGER) AS rank, spotify_id, score, n_supporters FROM (
    SELECT *, row_number() OVER (PARTITION BY a ORDER BY score DESC, spotify_id) AS rank FROM scores
) x WHERE rank <= 10
