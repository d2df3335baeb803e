WITH saved AS (
    SELECT join_name, join_artist, title, artist, spotify_id FROM (
        SELECT lower(trim(title, ' ')) AS join_name, lower(trim(artist, ' ')) AS join_artist, title, artist, spotify_id,
               row_number() OVER (PARTITION BY lower(trim(title, ' ')), lower(trim(artist, ' '))
                                  ORDER BY spotify_id ASC NULLS LAST, title ASC NULLS LAST, artist ASC NULLS LAST) AS rn
        FROM saved_tracks
    ) x WHERE rn = 1
)
SELECT * FROM saved
