-- needs: summary_json_import, summary_changelog_latest, enriched_json_import, rating_summary
-- Stored summaries plus new increments: counts and totals add, new labels win.
SELECT coalesce(i.movieId, h.movieId) AS movieId,
  coalesce(i.year, h.year) AS year, coalesce(i.title, h.title) AS title,
  coalesce(h.ratingCount, 0) + coalesce(i.ratingCount, 0) AS ratingCount,
  coalesce(h.ratingTotal, 0) + coalesce(i.ratingTotal, 0) AS ratingTotal
FROM summary_changelog_latest h FULL OUTER JOIN rating_summary i ON h.movieId = i.movieId
