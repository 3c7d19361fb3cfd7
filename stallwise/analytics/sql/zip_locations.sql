SELECT zip_code_prefix, count(*) AS point_count, median(lat) AS lat, median(lng) AS lng
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM raw_geolocation
) AS points(zip_code_prefix, lat, lng)
WHERE zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
GROUP BY ALL
