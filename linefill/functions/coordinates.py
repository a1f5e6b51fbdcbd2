"""Great-circle distances and conversion from Web Mercator metres to degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linefill.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
MERCATOR_RADIUS_M = 6378137.0
DEGREES_CRS = "EPSG:4326"
MERCATOR_CRS = "EPSG:3857"


def distance_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute the great-circle distance with the haversine formula. Identical positions give exactly 0."""

    def haversine(angle: ColumnOrName, other_angle: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(other_angle) - as_column(angle)) / 2), 2)

    cos_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    central_haversine = haversine(latitude, other_latitude) + cos_product * haversine(
        longitude, other_longitude
    )
    return F.asin(
        F.sqrt(F.when(central_haversine > 1, 1.0).otherwise(central_haversine))
    ) * (2 * EARTH_RADIUS_KM)


def position_in_degrees(position: Column, crs: ColumnOrName) -> Column:
    """Return a GeoJSON position as ``[longitude, latitude]``, dropping altitude and reprojecting Web Mercator input."""
    x, y = F.get(position, 0), F.get(position, 1)
    reprojected = F.array(
        F.degrees(x / MERCATOR_RADIUS_M),
        F.degrees(F.atan(F.sinh(y / MERCATOR_RADIUS_M))),
    )
    return F.when(as_column(crs) == MERCATOR_CRS, reprojected).otherwise(F.array(x, y))
