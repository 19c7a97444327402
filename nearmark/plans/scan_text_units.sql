-- Brute-force DuckDB statement of what scan_text_units returns.
WITH f AS (SELECT string_split(line, '|') AS s FROM unit_lines)
SELECT coalesce(s[1], '') AS record_no, coalesce(s[2], '') AS changed_at, coalesce(s[3], '') AS facility_code, coalesce(s[4], '') AS facility_name, coalesce(s[5], '') AS sector, coalesce(s[6], '') AS attr5, coalesce(s[7], '') AS sequence_id, coalesce(s[8], '') AS equip_type, coalesce(s[9], '') AS unit_id, coalesce(s[10], '') AS vendor, coalesce(s[11], '') AS model, coalesce(s[12], '') AS serial_no, coalesce(s[13], '') AS status, coalesce(s[14], '') AS branch_id, coalesce(s[15], '') AS install_date, coalesce(s[16], '') AS address, coalesce(s[17], '') AS height_m, coalesce(s[18], '') AS azimuth, coalesce(s[19], '') AS tilt, coalesce(s[20], '') AS power_dbm, coalesce(s[21], '') AS band_mhz, coalesce(s[22], '') AS owner_code, coalesce(s[23], '') AS cell_id, coalesce(s[24], '') AS pci, coalesce(s[25], '') AS tac, coalesce(s[26], '') AS note, coalesce(s[27], '') AS created_by, coalesce(s[28], '') AS modified_at, coalesce(s[29], '') AS lat_dms, coalesce(s[30], '') AS lon_dms, coalesce(s[31], '') AS geo_source, coalesce(s[32], '') AS elevation_m, coalesce(s[33], '') AS site_class, coalesce(s[34], '') AS rack_no, coalesce(s[35], '') AS port_count, coalesce(s[36], '') AS remark, coalesce(s[37], '') AS module_id FROM f
