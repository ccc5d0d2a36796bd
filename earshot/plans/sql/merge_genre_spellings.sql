WITH spellings AS (
  SELECT genre_id, genre_name, replace(replace(lower(genre_name), ' ', ''), '-', '') AS folded,
         count(artist_id) AS links
  FROM dim_genres LEFT JOIN bridge_artist_genres USING (genre_id)
  GROUP BY ALL
),
main AS (SELECT * FROM spellings QUALIFY row_number() OVER (PARTITION BY folded ORDER BY links DESC, genre_id) = 1)
SELECT artist_id, main.genre_id, main.genre_name, count(*) AS merged_links
FROM bridge_artist_genres b
JOIN spellings s ON s.genre_id = b.genre_id
JOIN main USING (folded)
GROUP BY ALL
