-- Brute-force DuckDB statement of what cross_neighbor_counts returns.
WITH sf AS (SELECT list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM unit_lines WHERE line <> ''),
af AS (SELECT list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM anchor_lines WHERE line <> ''),
sites AS (SELECT DISTINCT coalesce(t[1], '') AS record_no, coalesce(t[2], '') AS changed_at, coalesce(t[3], '') AS facility_code, coalesce(t[4], '') AS facility_name, coalesce(t[5], '') AS sector, coalesce(t[6], '') AS attr5, coalesce(t[7], '') AS sequence_id, coalesce(t[8], '') AS equip_type, coalesce(t[9], '') AS unit_id, coalesce(t[10], '') AS vendor, coalesce(t[11], '') AS model, coalesce(t[12], '') AS serial_no, coalesce(t[13], '') AS status, coalesce(t[14], '') AS branch_id, coalesce(t[15], '') AS install_date, coalesce(t[16], '') AS address, coalesce(t[17], '') AS height_m, coalesce(t[18], '') AS azimuth, coalesce(t[19], '') AS tilt, coalesce(t[20], '') AS power_dbm, coalesce(t[21], '') AS band_mhz, coalesce(t[22], '') AS owner_code, coalesce(t[23], '') AS cell_id, coalesce(t[24], '') AS pci, coalesce(t[25], '') AS tac, coalesce(t[26], '') AS note, coalesce(t[27], '') AS created_by, coalesce(t[28], '') AS modified_at, coalesce(t[29], '') AS lat_dms, coalesce(t[30], '') AS lon_dms, coalesce(t[31], '') AS geo_source, coalesce(t[32], '') AS elevation_m, coalesce(t[33], '') AS site_class, coalesce(t[34], '') AS rack_no, coalesce(t[35], '') AS port_count, coalesce(t[36], '') AS remark, coalesce(t[37], '') AS module_id FROM sf),
anchors AS (SELECT DISTINCT coalesce(t[1], '') AS record_no, coalesce(t[2], '') AS changed_at, coalesce(t[3], '') AS facility_code, coalesce(t[4], '') AS facility_name, coalesce(t[5], '') AS sector, coalesce(t[6], '') AS attr5, coalesce(t[7], '') AS sequence_id, coalesce(t[8], '') AS equip_type, coalesce(t[9], '') AS unit_id, coalesce(t[10], '') AS vendor, coalesce(t[11], '') AS model, coalesce(t[12], '') AS serial_no, coalesce(t[13], '') AS status, coalesce(t[14], '') AS branch_id, coalesce(t[15], '') AS install_date, coalesce(t[16], '') AS address, coalesce(t[17], '') AS height_m, coalesce(t[18], '') AS azimuth, coalesce(t[19], '') AS tilt, coalesce(t[20], '') AS power_dbm, coalesce(t[21], '') AS band_mhz, coalesce(t[22], '') AS owner_code, coalesce(t[23], '') AS cell_id, coalesce(t[24], '') AS pci, coalesce(t[25], '') AS tac, coalesce(t[26], '') AS note, coalesce(t[27], '') AS created_by, coalesce(t[28], '') AS modified_at, coalesce(t[29], '') AS lat_dms, coalesce(t[30], '') AS lon_dms, coalesce(t[31], '') AS geo_source, coalesce(t[32], '') AS elevation_m, coalesce(t[33], '') AS site_class, coalesce(t[34], '') AS rack_no, coalesce(t[35], '') AS port_count, coalesce(t[36], '') AS remark, coalesce(t[37], '') AS module_id FROM af),
sp AS (SELECT *, CASE WHEN regexp_full_match(trim(lat_dms), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(trim(lat_dms), '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(trim(lat_dms), ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(trim(lat_dms), '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(trim(lat_dms), '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lat, CASE WHEN regexp_full_match(trim(lon_dms), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(trim(lon_dms), '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(trim(lon_dms), ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(trim(lon_dms), '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(trim(lon_dms), '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lon FROM sites),
ap AS (SELECT record_no, CASE WHEN regexp_full_match(trim(lat_dms), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(trim(lat_dms), '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(trim(lat_dms), ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(trim(lat_dms), '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(trim(lat_dms), '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lat, CASE WHEN regexp_full_match(trim(lon_dms), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)') THEN ((CAST(regexp_extract(trim(lon_dms), '^([+-]?[0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(trim(lon_dms), ':([0-9]+)\.', 1) AS DOUBLE) / 60) + CAST(regexp_extract(trim(lon_dms), '\.([0-9]+)/', 1) AS DOUBLE) / 3600) + CAST(regexp_extract(trim(lon_dms), '/(.*)$', 1) AS DOUBLE) / 3600 / 1000 END AS lon FROM anchors),
pairs AS (SELECT a.*, b.record_no AS anchor_record_no, (2 * 6372800.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m FROM sp a, ap b WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL AND (2 * 6372800.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) > 0 AND (2 * 6372800.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) < 200),
counts AS (SELECT s.facility_code, s.sector, s.attr5, s.sequence_id, s.unit_id, s.branch_id, s.module_id, CAST(count(p.anchor_record_no) AS BIGINT) AS n_hits FROM sites s LEFT JOIN pairs p USING (record_no, changed_at, facility_code, facility_name, sector, attr5, sequence_id, equip_type, unit_id, vendor, model, serial_no, status, branch_id, install_date, address, height_m, azimuth, tilt, power_dbm, band_mhz, owner_code, cell_id, pci, tac, note, created_by, modified_at, lat_dms, lon_dms, geo_source, elevation_m, site_class, rack_no, port_count, remark, module_id) GROUP BY s.facility_code, s.sector, s.attr5, s.sequence_id, s.unit_id, s.branch_id, s.module_id)
SELECT facility_code, sector, attr5, sequence_id, unit_id, branch_id, module_id, n_hits FROM counts
