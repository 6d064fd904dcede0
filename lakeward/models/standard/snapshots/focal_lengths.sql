SELECT device, last_fx, lake_day FROM {{ ref('camera_days') }} WHERE last_fx IS NOT NULL
