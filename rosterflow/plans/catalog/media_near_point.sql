WITH parts AS (
    SELECT entry_id, regexp_extract(
               geo_pos, '^[[:space:]]*(-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)[[:space:]]*$', ['north', 'east']
           ) AS point
    FROM feed_entries WHERE kind IN ('video', 'photo')
), points AS (
    SELECT entry_id, try_cast(point.north AS DOUBLE) AS latitude, try_cast(point.east AS DOUBLE) AS longitude
    FROM parts
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT place, entry_id, latitude, longitude,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(latitude - north) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(north)) * sin(radians(longitude - east) / 2) ** 2
       ))) AS distance_km
FROM points, (VALUES ('inland', 48e0, 11e0), ('dateline', -17e0, 179.9e0)) AS places(place, north, east)
WHERE distance_km <= 75
