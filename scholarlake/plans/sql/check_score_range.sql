SELECT DISTINCT evaluation_id, score
FROM evaluation
WHERE score IS NOT NULL AND (score < 1 OR score > 5)
