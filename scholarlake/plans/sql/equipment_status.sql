SELECT l.lab_name, e.availability, count(*) AS equipment_count
FROM lab l JOIN equipment e USING (lab_id)
WHERE l.active = 'S'
GROUP BY l.lab_name, e.availability
