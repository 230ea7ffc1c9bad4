SELECT * FROM rental_transactions LEFT JOIN locations ON pickup_location = location_id
