SELECT spotify_id, count(*) AS n_rows, count(DISTINCT listener_id) AS n_listeners
FROM saved_tracks
WHERE spotify_id IS NOT NULL AND spotify_id <> '' AND spotify_id NOT IN (SELECT id FROM tracks WHERE id IS NOT NULL)
GROUP BY spotify_id
