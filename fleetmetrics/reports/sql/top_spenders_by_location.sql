SELECT pickup_location,
       row_number() OVER (
           PARTITION BY pickup_location
           ORDER BY round(sum(total_amount), 4) DESC NULLS LAST, user_id
       )::INT AS place,
       user_id, count(*) AS rentals, sum(total_amount) AS total_spent
FROM rentals
WHERE pickup_location IS NOT NULL AND user_id IS NOT NULL
GROUP BY pickup_location, user_id
QUALIFY place <= 5
