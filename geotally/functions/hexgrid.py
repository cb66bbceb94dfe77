"""A hexagonal grid over planar degrees, as column arithmetic.

The edge length at resolution ``res`` is ``0.0127 * 7 ** ((7 - res) / 2)`` degrees,
close to the mean cell size of the widely used resolution-7 hexagons at the
equator.  Axial coordinates ``q, r`` come from the standard pointy-top
construction and are rounded with cube rounding; a cell id packs
``(res, q, r)`` into one long as 4 + 29 + 29 bits, with ``q`` and ``r``
offset by 2**28.  Ids are this grid's own, not those of any other library.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT3 = math.sqrt(3.0)
OFFSET = 1 << 28


def edge(res: int) -> float:
    """Edge length of a cell in degrees at a resolution."""
    return 0.0127 * 7 ** ((7 - res) / 2)


def pack(res: int, q: Column, r: Column) -> Column:
    """Cell id from integral axial coordinates."""
    return (
        F.lit(res).cast("long") * F.lit(1 << 58)
        + (q.cast("long") + F.lit(OFFSET)) * F.lit(1 << 29)
        + (r.cast("long") + F.lit(OFFSET))
    )


def centre_lon(res: int, q: Column, r: Column) -> Column:
    """Longitude of a cell centre; ``q`` and ``r`` are taken as doubles."""
    s = edge(res)
    return F.lit(s) * F.lit(SQRT3) * (q.cast("double") + r.cast("double") / 2)


def centre_lat(res: int, r: Column) -> Column:
    """Latitude of a cell centre row."""
    s = edge(res)
    return F.lit(1.5) * F.lit(s) * r.cast("double")


def axial(res: int, lat: Column, lon: Column) -> tuple[Column, Column]:
    """Rounded axial coordinates (as doubles) of the cell holding a point."""
    s = edge(res)
    q = (F.lit(SQRT3 / 3) * lon - lat / 3) / F.lit(s)
    r = (F.lit(2.0 / 3.0) * lat) / F.lit(s)
    x = -q - r
    rq, rr, rx = F.floor(q + 0.5).cast("double"), F.floor(r + 0.5).cast("double"), F.floor(x + 0.5).cast("double")
    dq, dr, dx = F.abs(rq - q), F.abs(rr - r), F.abs(rx - x)
    q_fix = (dq > dr) & (dq > dx)
    r_fix = ~q_fix & (dr > dx)
    out_q = F.when(q_fix, -rr - rx).otherwise(rq)
    out_r = F.when(r_fix, -rq - rx).otherwise(rr)
    return out_q, out_r


def cell_columns(res: int, lat: Column, lon: Column) -> list[Column]:
    """``cell, centre_lat, centre_lon`` of the cell holding a point."""
    q, r = axial(res, lat, lon)
    return [pack(res, q, r).alias("cell"), centre_lat(res, r).alias("centre_lat"), centre_lon(res, q, r).alias("centre_lon")]
