SELECT * FROM (SELECT *, CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END AS annee, CASE WHEN CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END >= 1920 AND CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END < 1950 THEN '1920-1950' WHEN CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END >= 1950 AND CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END < 1980 THEN '1950-1980' WHEN CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END >= 1980 AND CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END < 2010 THEN '1980-2010' WHEN CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END >= 2010 AND CASE WHEN regexp_matches(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$') AND TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) >= 1
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) AS INTEGER) BETWEEN 1 AND 12)
          AND (regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) = '' OR TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 2) || '-' || regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 3) AS DATE) IS NOT NULL)
         THEN TRY_CAST(regexp_extract(release_date, '^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$', 1) AS INTEGER) END < 2040 THEN '2010-2040' ELSE 'inconnue' END AS periode_30_ans FROM tracks) p WHERE periode_30_ans = '1980-2010'
