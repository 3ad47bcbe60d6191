"""Column expressions shared by the operators: exact integer arithmetic and time."""

from offgrid.functions.arith import idiv, round_ratio, trunc_long
from offgrid.functions.timefn import (
    utc_wall, local_wall, utc_hour, floor_to, from_epoch,
    wall_epoch, tz_offset_seconds, with_local_text_time,
)
