-- needs: movie_lines_compat
-- One "##" record per accepted catalog line: id, 0, title, year, zero rating, 0, genres.
SELECT "offset", movieId,
  concat_ws('##', CAST(movieId AS VARCHAR), '0', title, year, printf('%8.2f', 0.0), '0', genres) AS value
FROM movie_lines_compat
