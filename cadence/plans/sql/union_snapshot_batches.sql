SELECT title, artist, album, spotify_id, listener_id, source_file, file_modified FROM saved_tracks
