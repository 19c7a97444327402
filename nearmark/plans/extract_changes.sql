-- The latest line of every key in either extract, joined and compared field by field.
WITH l AS (WITH f AS (SELECT line, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM (SELECT DISTINCT line FROM legacy_unit_lines) WHERE line <> ''),
  r AS (SELECT line, coalesce(t[4], '') AS unit_id, coalesce(t[6], '') AS facility_code, coalesce(t[7], '') AS sector, coalesce(t[8], '') AS sequence_id, coalesce(t[10], '') AS branch_id, coalesce(t[38], '') AS module_id, coalesce(t[3], '') AS changed_at, coalesce(t[11], '') AS facility_name, coalesce(t[12], '') AS attr5, coalesce(t[5], '') AS equip_type, coalesce(t[13], '') AS vendor, coalesce(t[14], '') AS model, coalesce(t[15], '') AS serial_no, coalesce(t[9], '') AS status, coalesce(t[16], '') AS install_date, coalesce(t[17], '') AS address, coalesce(t[18], '') AS height_m, coalesce(t[19], '') AS azimuth, coalesce(t[20], '') AS tilt, coalesce(t[21], '') AS power_dbm, coalesce(t[22], '') AS band_mhz, coalesce(t[23], '') AS owner_code, coalesce(t[24], '') AS cell_id, coalesce(t[25], '') AS pci, coalesce(t[37], '') AS tac, coalesce(t[26], '') AS note, coalesce(t[27], '') AS created_by, coalesce(t[28], '') AS modified_at, coalesce(t[29], '') AS lat_dms, coalesce(t[30], '') AS lon_dms, coalesce(t[31], '') AS geo_source, coalesce(t[32], '') AS elevation_m, coalesce(t[33], '') AS site_class, coalesce(t[34], '') AS rack_no, coalesce(t[35], '') AS port_count, coalesce(t[36], '') AS remark, list_transform([t[29], t[30]], lambda x: CASE WHEN regexp_full_match(trim(x), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)')
    THEN ((regexp_extract(trim(x), '^([^:]+):', 1)::DOUBLE + regexp_extract(trim(x), ':([0-9]+)', 1)::DOUBLE / 60)
      + regexp_extract(trim(x), '\.([0-9]+)/', 1)::DOUBLE / 3600) + regexp_extract(trim(x), '/(.*)$', 1)::DOUBLE / 3600 / 1000 END) AS deg FROM f)
  SELECT *, count(*) OVER (PARTITION BY unit_id, facility_code, sector, sequence_id, branch_id, module_id) AS n FROM r QUALIFY row_number() OVER (PARTITION BY unit_id, facility_code, sector, sequence_id, branch_id, module_id ORDER BY modified_at DESC, line DESC) = 1),
c AS (WITH f AS (SELECT line, list_transform(regexp_extract_all(line, '("[^"]*"|[^|]*)(\||$)', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN substr(x, 2, length(x) - 2) ELSE x END) AS t FROM (SELECT DISTINCT line FROM unit_lines) WHERE line <> ''),
  r AS (SELECT line, coalesce(t[9], '') AS unit_id, coalesce(t[3], '') AS facility_code, coalesce(t[5], '') AS sector, coalesce(t[7], '') AS sequence_id, coalesce(t[14], '') AS branch_id, coalesce(t[37], '') AS module_id, coalesce(t[2], '') AS changed_at, coalesce(t[4], '') AS facility_name, coalesce(t[6], '') AS attr5, coalesce(t[8], '') AS equip_type, coalesce(t[10], '') AS vendor, coalesce(t[11], '') AS model, coalesce(t[12], '') AS serial_no, coalesce(t[13], '') AS status, coalesce(t[15], '') AS install_date, coalesce(t[16], '') AS address, coalesce(t[17], '') AS height_m, coalesce(t[18], '') AS azimuth, coalesce(t[19], '') AS tilt, coalesce(t[20], '') AS power_dbm, coalesce(t[21], '') AS band_mhz, coalesce(t[22], '') AS owner_code, coalesce(t[23], '') AS cell_id, coalesce(t[24], '') AS pci, coalesce(t[25], '') AS tac, coalesce(t[26], '') AS note, coalesce(t[27], '') AS created_by, coalesce(t[28], '') AS modified_at, coalesce(t[29], '') AS lat_dms, coalesce(t[30], '') AS lon_dms, coalesce(t[31], '') AS geo_source, coalesce(t[32], '') AS elevation_m, coalesce(t[33], '') AS site_class, coalesce(t[34], '') AS rack_no, coalesce(t[35], '') AS port_count, coalesce(t[36], '') AS remark, list_transform([t[29], t[30]], lambda x: CASE WHEN regexp_full_match(trim(x), '([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(\.[0-9]+)?)')
    THEN ((regexp_extract(trim(x), '^([^:]+):', 1)::DOUBLE + regexp_extract(trim(x), ':([0-9]+)', 1)::DOUBLE / 60)
      + regexp_extract(trim(x), '\.([0-9]+)/', 1)::DOUBLE / 3600) + regexp_extract(trim(x), '/(.*)$', 1)::DOUBLE / 3600 / 1000 END) AS deg FROM f)
  SELECT *, count(*) OVER (PARTITION BY unit_id, facility_code, sector, sequence_id, branch_id, module_id) AS n FROM r QUALIFY row_number() OVER (PARTITION BY unit_id, facility_code, sector, sequence_id, branch_id, module_id ORDER BY modified_at DESC, line DESC) = 1),
j AS (SELECT coalesce(l.unit_id, c.unit_id) AS unit_id, coalesce(l.facility_code, c.facility_code) AS facility_code, coalesce(l.sector, c.sector) AS sector, coalesce(l.sequence_id, c.sequence_id) AS sequence_id, coalesce(l.branch_id, c.branch_id) AS branch_id, coalesce(l.module_id, c.module_id) AS module_id, l.n AS old, c.n AS new, list_filter([
    CASE WHEN l.changed_at <> c.changed_at THEN 'changed_at' END,
    CASE WHEN l.facility_name <> c.facility_name THEN 'facility_name' END,
    CASE WHEN l.attr5 <> c.attr5 THEN 'attr5' END,
    CASE WHEN l.equip_type <> c.equip_type THEN 'equip_type' END,
    CASE WHEN l.vendor <> c.vendor THEN 'vendor' END,
    CASE WHEN l.model <> c.model THEN 'model' END,
    CASE WHEN l.serial_no <> c.serial_no THEN 'serial_no' END,
    CASE WHEN l.status <> c.status THEN 'status' END,
    CASE WHEN l.install_date <> c.install_date THEN 'install_date' END,
    CASE WHEN l.address <> c.address THEN 'address' END,
    CASE WHEN l.height_m <> c.height_m THEN 'height_m' END,
    CASE WHEN l.azimuth <> c.azimuth THEN 'azimuth' END,
    CASE WHEN l.tilt <> c.tilt THEN 'tilt' END,
    CASE WHEN l.power_dbm <> c.power_dbm THEN 'power_dbm' END,
    CASE WHEN l.band_mhz <> c.band_mhz THEN 'band_mhz' END,
    CASE WHEN l.owner_code <> c.owner_code THEN 'owner_code' END,
    CASE WHEN l.cell_id <> c.cell_id THEN 'cell_id' END,
    CASE WHEN l.pci <> c.pci THEN 'pci' END,
    CASE WHEN l.tac <> c.tac THEN 'tac' END,
    CASE WHEN l.note <> c.note THEN 'note' END,
    CASE WHEN l.created_by <> c.created_by THEN 'created_by' END,
    CASE WHEN l.modified_at <> c.modified_at THEN 'modified_at' END,
    CASE WHEN l.lat_dms <> c.lat_dms AND (l.deg[1] = c.deg[1]) IS NOT TRUE THEN 'lat_dms' END,
    CASE WHEN l.lon_dms <> c.lon_dms AND (l.deg[2] = c.deg[2]) IS NOT TRUE THEN 'lon_dms' END,
    CASE WHEN l.geo_source <> c.geo_source THEN 'geo_source' END,
    CASE WHEN l.elevation_m <> c.elevation_m THEN 'elevation_m' END,
    CASE WHEN l.site_class <> c.site_class THEN 'site_class' END,
    CASE WHEN l.rack_no <> c.rack_no THEN 'rack_no' END,
    CASE WHEN l.port_count <> c.port_count THEN 'port_count' END,
    CASE WHEN l.remark <> c.remark THEN 'remark' END], lambda x: x IS NOT NULL) AS fields
  FROM l FULL JOIN c ON l.unit_id = c.unit_id AND l.facility_code = c.facility_code AND l.sector = c.sector AND l.sequence_id = c.sequence_id AND l.branch_id = c.branch_id AND l.module_id = c.module_id)
SELECT unit_id, facility_code, sector, sequence_id, branch_id, module_id, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN len(fields) > 0 THEN 'changed' ELSE 'same' END AS change,
  CASE WHEN old IS NULL OR new IS NULL THEN [] ELSE fields END AS changed_fields, coalesce(old, 0) AS n_legacy_lines, coalesce(new, 0) AS n_current_lines FROM j
