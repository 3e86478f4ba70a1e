SELECT * EXCLUDE (place) FROM {{stored_points}} WHERE place = 1
