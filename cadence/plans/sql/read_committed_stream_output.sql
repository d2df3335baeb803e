SELECT title, artist, spotify_id, listener_id, source_file FROM saved_tracks
