-- Each point with the one before it in the whole table.
WITH b AS (SELECT *, lag(struct_pack(id := point_id, lat := lat, lon := lon, at := observed_at)) OVER (PARTITION BY device ORDER BY observed_at, point_id) AS p
  FROM survey_points WHERE device IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
d AS (SELECT *, 2 * 6372800.0 * asin(sqrt(pow(sin(radians(lat - p.lat) / 2), 2) + cos(radians(lat)) * cos(radians(p.lat)) * pow(sin(radians(lon - p.lon) / 2), 2))) AS m FROM b)
SELECT point_id, device, p.id AS previous_point_id, m AS distance_m, coalesce(m * 3.6 > 300 * (epoch_us(observed_at) - epoch_us(p.at)) / 1e6, false) AS jumped FROM d
