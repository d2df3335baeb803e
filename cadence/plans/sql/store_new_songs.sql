WITH incoming AS (
    SELECT title, artist, album, spotify_id FROM (
        SELECT *, row_number() OVER (PARTITION BY spotify_id ORDER BY file_modified, source_file, title, artist, album) AS rn
        FROM saved_tracks WHERE spotify_id IS NOT NULL AND spotify_id <> ''
    ) x WHERE rn = 1
)
SELECT * FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM songs s WHERE s.spotify_id = i.spotify_id)
