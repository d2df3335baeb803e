SELECT spotify_id FROM saved_tracks WHERE spotify_id IS NOT NULL AND spotify_id <> ''
