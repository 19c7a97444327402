"""Record layouts of the equipment extracts and the facility keys.

An extract line is a pipe-delimited record without a header.  Fields are
addressed by zero-based position; a layout gives every position a name.
Two layouts exist: the current 37-field one and an older 38-field one that
moves the key fields around.  Jobs take the layout as a parameter so the
same code serves both.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Names of the fields of one extract layout, in position order."""

    name: str
    fields: tuple[str, ...]

    @property
    def n_fields(self) -> int:
        return len(self.fields)

    def position(self, field: str) -> int:
        return self.fields.index(field)

    def positions(self, names: tuple[str, ...] | list[str]) -> list[int]:
        return [self.position(n) for n in names]


# Field names of the current extract, positions 0 to 36.
CURRENT = Layout(
    "current",
    (
        "record_no", "changed_at", "facility_code", "facility_name", "sector",
        "attr5", "sequence_id", "equip_type", "unit_id", "vendor", "model",
        "serial_no", "status", "branch_id", "install_date", "address",
        "height_m", "azimuth", "tilt", "power_dbm", "band_mhz", "owner_code",
        "cell_id", "pci", "tac", "note", "created_by", "modified_at",
        "lat_dms", "lon_dms", "geo_source", "elevation_m", "site_class",
        "rack_no", "port_count", "remark", "module_id",
    ),
)

# Field names of the older extract, positions 0 to 37.
LEGACY = Layout(
    "legacy",
    (
        "record_no", "region_code", "changed_at", "unit_id", "equip_type",
        "facility_code", "sector", "sequence_id", "status", "branch_id",
        "facility_name", "attr5", "vendor", "model", "serial_no",
        "install_date", "address", "height_m", "azimuth", "tilt", "power_dbm",
        "band_mhz", "owner_code", "cell_id", "pci", "note", "created_by",
        "modified_at", "lat_dms", "lon_dms", "geo_source", "elevation_m",
        "site_class", "rack_no", "port_count", "remark", "tac", "module_id",
    ),
)

# Six-field facility key of the self comparison, in output order.
K6 = ("unit_id", "facility_code", "sector", "sequence_id", "branch_id", "module_id")

# Seven-field facility key of the cross comparison, in output order.
K7 = ("facility_code", "sector", "attr5", "sequence_id", "unit_id", "branch_id", "module_id")

# Key and coordinate fields picked by the projection of an extract line.
PROJECTED_CURRENT = (
    "facility_code", "sector", "attr5", "sequence_id", "unit_id", "branch_id",
    "lat_dms", "lon_dms", "module_id",
)
PROJECTED_LEGACY = (
    "unit_id", "facility_code", "sector", "sequence_id", "branch_id",
    "lat_dms", "lon_dms", "module_id",
)

LAT_DMS = "lat_dms"
LON_DMS = "lon_dms"
