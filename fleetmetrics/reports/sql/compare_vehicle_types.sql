SELECT count(*) FILTER (vehicle_type = 'hybrid') AS rentals_a,
       count(*) FILTER (vehicle_type = 'sedan') AS rentals_b,
       rentals_a > rentals_b AS a_exceeds_b
FROM rentals JOIN vehicles USING (vehicle_id)
