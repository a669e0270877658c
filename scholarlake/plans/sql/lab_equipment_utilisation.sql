, per_area AS (
  SELECT l.area, count(*) AS equipment_count,
         count(*) FILTER (WHERE e.availability = 'Disponível') AS available_count,
         count(*) FILTER (WHERE e.availability = 'Em Uso') AS in_use_count,
         count(*) FILTER (WHERE e.availability = 'Manutenção') AS maintenance_count
  FROM lab l JOIN equipment e USING (lab_id)
  WHERE l.active = 'S'
  GROUP BY l.area)
SELECT area, equipment_count, available_count, in_use_count, maintenance_count,
       in_use_count::DOUBLE / equipment_count AS in_use_share,
       maintenance_count::DOUBLE / equipment_count AS maintenance_share
FROM per_area
