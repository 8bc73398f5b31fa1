-- Reviews once each, without rows that lack an id.
SELECT DISTINCT * FROM reviews WHERE id IS NOT NULL
