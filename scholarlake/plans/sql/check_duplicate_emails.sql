SELECT email, count(*) AS researcher_count
FROM researcher
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) >= 2
