SELECT spotify_id, count(DISTINCT listener_id) AS approx_listeners
FROM saved_tracks WHERE spotify_id IS NOT NULL AND spotify_id <> '' GROUP BY spotify_id
