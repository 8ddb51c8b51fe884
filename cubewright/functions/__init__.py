"""Column expressions shared by the operators."""

from cubewright.functions.values import (
    case_when_zero,
    counted_long,
    integer_text,
    require,
    strict_long,
    strip_bom,
)

__all__ = [
    "case_when_zero",
    "counted_long",
    "integer_text",
    "require",
    "strict_long",
    "strip_bom",
]
