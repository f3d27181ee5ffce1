"""Column expressions shared by the operators (all JVM-side built-ins)."""

from eventlens.functions.exprs import (
    bloom_bit,
    double_text,
    epoch_micros,
    floor_div,
    strip_ws,
    to_micros,
    ts_from_micros,
)

__all__ = [
    "bloom_bit",
    "double_text",
    "epoch_micros",
    "floor_div",
    "strip_ws",
    "to_micros",
    "ts_from_micros",
]
