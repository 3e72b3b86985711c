"""Column expressions shared by the operators. All are built from Spark's own
functions, so they stay inside whole-stage code generation."""

from panelspark.functions.exprs import (
    clip_unit,
    pearson,
    ratio,
    series_label,
    zscore_expr,
)

__all__ = ["clip_unit", "pearson", "ratio", "series_label", "zscore_expr"]
