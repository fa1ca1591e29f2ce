"""Geometry on a spherical Earth. A position is a struct with ``longitude`` and ``latitude``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6_371.0


def position(longitude: Column | None = None, latitude: Column | None = None) -> Column:
    """Build a position struct from two columns in degrees, defaulting to the row's coordinates."""
    if longitude is None:
        return F.struct("longitude", "latitude")
    return F.struct(longitude.alias("longitude"), latitude.alias("latitude"))


def _to_radians(point: Column) -> tuple[Column, Column]:
    return F.radians(point["longitude"]), F.radians(point["latitude"])


def distance_km(start: Column, end: Column) -> Column:
    """Compute great-circle distance with the haversine formula, which is accurate at short range."""
    (lon1, lat1), (lon2, lat2) = _to_radians(start), _to_radians(end)
    lat_term = F.sin((lat2 - lat1) / 2) ** 2
    lon_term = F.sin((lon2 - lon1) / 2) ** 2
    haversine = lat_term + F.cos(lat1) * F.cos(lat2) * lon_term
    # Rounding error can push the value just above 1 for antipodal points, making asin return NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)


def bearing(start: Column, end: Column) -> Column:
    """Return the initial bearing from ``start`` to ``end``, 0-360 degrees clockwise from north."""
    (lon1, lat1), (lon2, lat2) = _to_radians(start), _to_radians(end)
    east = F.sin(lon2 - lon1) * F.cos(lat2)
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(lon2 - lon1)
    return F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))


def destination(start: Column, bearing_deg: Column, dist_km: Column) -> Column:
    """Return the great-circle destination given a start position, initial bearing and distance."""
    _, lat = _to_radians(start)
    arc = dist_km / EARTH_RADIUS_KM
    bearing_rad = F.radians(bearing_deg)
    z = F.sin(lat) * F.cos(arc) + F.cos(lat) * F.sin(arc) * F.cos(bearing_rad)
    x = F.cos(lat) * F.cos(arc) - F.sin(lat) * F.sin(arc) * F.cos(bearing_rad)
    y = F.sin(arc) * F.sin(bearing_rad)
    longitude = wrap_longitude(start["longitude"] + F.degrees(F.atan2(y, x)))
    return position(longitude, F.degrees(F.atan2(z, F.hypot(x, y))))


def wrap_longitude(degrees: Column) -> Column:
    """Wrap an angle to [-180, 180]. The input must be at most 360 degrees outside that range."""
    return degrees + F.when(degrees > 180, -360).when(degrees < -180, 360).otherwise(0)


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Interpolate two positions linearly in degrees, taking the shorter direction in longitude."""
    delta_lon = wrap_longitude(end["longitude"] - start["longitude"])
    delta_lat = end["latitude"] - start["latitude"]
    return position(
        wrap_longitude(start["longitude"] + delta_lon * fraction),
        start["latitude"] + delta_lat * fraction,
    )


def cartesian_km(point: Column) -> tuple[Column, Column, Column]:
    """Return Earth-centred Cartesian coordinates, continuous at the antimeridian and the poles."""
    lon, lat = _to_radians(point)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return xy_radius * F.cos(lon), xy_radius * F.sin(lon), EARTH_RADIUS_KM * F.sin(lat)


def from_cartesian(x: Column, y: Column, z: Column) -> Column:
    """Project a Cartesian point, such as a centroid of positions, onto the Earth's surface."""
    return position(F.degrees(F.atan2(y, x)), F.degrees(F.atan2(z, F.hypot(x, y))))


def grid_cell(
    point: Column, cell_size_deg: float, prefix: str = "cell"
) -> tuple[Column, Column]:
    """Return a position's lat/lon grid indices as ``<prefix>_row`` and ``<prefix>_col``."""
    return (
        F.floor(point["latitude"] / cell_size_deg).cast("int").alias(f"{prefix}_row"),
        F.floor(point["longitude"] / cell_size_deg).cast("int").alias(f"{prefix}_col"),
    )
