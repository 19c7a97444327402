-- Brute-force DuckDB statement of what scan_delimited_units returns.
WITH cf AS (SELECT list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM unit_lines WHERE line <> '')
SELECT CASE WHEN t[1] = '' THEN NULL ELSE t[1] END AS record_no, CASE WHEN t[2] = '' THEN NULL ELSE t[2] END AS changed_at, CASE WHEN t[3] = '' THEN NULL ELSE t[3] END AS facility_code, CASE WHEN t[4] = '' THEN NULL ELSE t[4] END AS facility_name, CASE WHEN t[5] = '' THEN NULL ELSE t[5] END AS sector, CASE WHEN t[6] = '' THEN NULL ELSE t[6] END AS attr5, CASE WHEN t[7] = '' THEN NULL ELSE t[7] END AS sequence_id, CASE WHEN t[8] = '' THEN NULL ELSE t[8] END AS equip_type, CASE WHEN t[9] = '' THEN NULL ELSE t[9] END AS unit_id, CASE WHEN t[10] = '' THEN NULL ELSE t[10] END AS vendor, CASE WHEN t[11] = '' THEN NULL ELSE t[11] END AS model, CASE WHEN t[12] = '' THEN NULL ELSE t[12] END AS serial_no, CASE WHEN t[13] = '' THEN NULL ELSE t[13] END AS status, CASE WHEN t[14] = '' THEN NULL ELSE t[14] END AS branch_id, CASE WHEN t[15] = '' THEN NULL ELSE t[15] END AS install_date, CASE WHEN t[16] = '' THEN NULL ELSE t[16] END AS address, CASE WHEN t[17] = '' THEN NULL ELSE t[17] END AS height_m, CASE WHEN t[18] = '' THEN NULL ELSE t[18] END AS azimuth, CASE WHEN t[19] = '' THEN NULL ELSE t[19] END AS tilt, CASE WHEN t[20] = '' THEN NULL ELSE t[20] END AS power_dbm, CASE WHEN t[21] = '' THEN NULL ELSE t[21] END AS band_mhz, CASE WHEN t[22] = '' THEN NULL ELSE t[22] END AS owner_code, CASE WHEN t[23] = '' THEN NULL ELSE t[23] END AS cell_id, CASE WHEN t[24] = '' THEN NULL ELSE t[24] END AS pci, CASE WHEN t[25] = '' THEN NULL ELSE t[25] END AS tac, CASE WHEN t[26] = '' THEN NULL ELSE t[26] END AS note, CASE WHEN t[27] = '' THEN NULL ELSE t[27] END AS created_by, CASE WHEN t[28] = '' THEN NULL ELSE t[28] END AS modified_at, CASE WHEN t[29] = '' THEN NULL ELSE t[29] END AS lat_dms, CASE WHEN t[30] = '' THEN NULL ELSE t[30] END AS lon_dms, CASE WHEN t[31] = '' THEN NULL ELSE t[31] END AS geo_source, CASE WHEN t[32] = '' THEN NULL ELSE t[32] END AS elevation_m, CASE WHEN t[33] = '' THEN NULL ELSE t[33] END AS site_class, CASE WHEN t[34] = '' THEN NULL ELSE t[34] END AS rack_no, CASE WHEN t[35] = '' THEN NULL ELSE t[35] END AS port_count, CASE WHEN t[36] = '' THEN NULL ELSE t[36] END AS remark, CASE WHEN t[37] = '' THEN NULL ELSE t[37] END AS module_id FROM cf
