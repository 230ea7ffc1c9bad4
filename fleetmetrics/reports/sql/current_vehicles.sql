SELECT v.*, count(*) OVER (PARTITION BY vehicle_id) AS listings
FROM vehicles v LEFT JOIN readable_times ON text = last_update_timestamp
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY instant DESC, active DESC, vehicle_license_number DESC, registration_name DESC,
             license_type DESC, expiration_date DESC, permit_license_number DESC,
             certification_date DESC, vehicle_year DESC, base_telephone_number DESC,
             base_address DESC, last_update_timestamp DESC, brand DESC, vehicle_type DESC
) = 1
