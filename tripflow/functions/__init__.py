"""Column functions: pure ``Column -> Column`` expressions that stay inside the JVM.

None of them runs Python per row, so they keep whole-stage code generation intact
and work unchanged on batch tables and streams.
"""

from tripflow.functions.calendar import (
    calendar_parts,
    month_name_tr,
    trip_date,
    weekday_name_tr,
)
from tripflow.functions.geo import geo_point, grid_cell, haversine_km, travel_speed
from tripflow.functions.text import (
    normalize_id,
    parse_decimal,
    parse_integer,
    parse_time,
    trim_spaces,
)

__all__ = [
    "calendar_parts",
    "geo_point",
    "grid_cell",
    "haversine_km",
    "month_name_tr",
    "normalize_id",
    "parse_decimal",
    "parse_integer",
    "parse_time",
    "travel_speed",
    "trim_spaces",
    "trip_date",
    "weekday_name_tr",
]
