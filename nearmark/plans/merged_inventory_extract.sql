-- The latest line of each current record, and of each older record whose unit no current record has.
WITH u AS (SELECT t[1] AS record_no, t[2] AS changed_at, t[3] AS facility_code, t[4] AS facility_name, t[5] AS sector, t[6] AS attr5, t[7] AS sequence_id, t[8] AS equip_type, t[9] AS unit_id, t[10] AS vendor, t[11] AS model, t[12] AS serial_no, t[13] AS status, t[14] AS branch_id, t[15] AS install_date, t[16] AS address, t[17] AS height_m, t[18] AS azimuth, t[19] AS tilt, t[20] AS power_dbm, t[21] AS band_mhz, t[22] AS owner_code, t[23] AS cell_id, t[24] AS pci, t[25] AS tac, t[26] AS note, t[27] AS created_by, t[28] AS modified_at, t[29] AS lat_dms, t[30] AS lon_dms, t[31] AS geo_source, t[32] AS elevation_m, t[33] AS site_class, t[34] AS rack_no, t[35] AS port_count, t[36] AS remark, t[37] AS module_id FROM (SELECT t FROM (SELECT DISTINCT line, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: nullif(CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END, '')) AS t FROM unit_lines WHERE line <> '') WHERE regexp_full_match(t[1], 'R[0-9]{13}')
  QUALIFY row_number() OVER (PARTITION BY t[1] ORDER BY coalesce(t[28], '') DESC, line DESC) = 1)),
l AS (SELECT t[1] AS record_no, t[3] AS changed_at, t[6] AS facility_code, t[11] AS facility_name, t[7] AS sector, t[12] AS attr5, t[8] AS sequence_id, t[5] AS equip_type, t[4] AS unit_id, t[13] AS vendor, t[14] AS model, t[15] AS serial_no, t[9] AS status, t[10] AS branch_id, t[16] AS install_date, t[17] AS address, t[18] AS height_m, t[19] AS azimuth, t[20] AS tilt, t[21] AS power_dbm, t[22] AS band_mhz, t[23] AS owner_code, t[24] AS cell_id, t[25] AS pci, t[37] AS tac, t[26] AS note, t[27] AS created_by, t[28] AS modified_at, t[29] AS lat_dms, t[30] AS lon_dms, t[31] AS geo_source, t[32] AS elevation_m, t[33] AS site_class, t[34] AS rack_no, t[35] AS port_count, t[36] AS remark, t[38] AS module_id FROM (SELECT t FROM (SELECT DISTINCT line, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: nullif(CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END, '')) AS t FROM legacy_unit_lines WHERE line <> '') WHERE regexp_full_match(t[1], 'L[0-9]{13}')
  QUALIFY row_number() OVER (PARTITION BY t[1] ORDER BY coalesce(t[28], '') DESC, line DESC) = 1))
SELECT * FROM u UNION ALL SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.unit_id = l.unit_id)
