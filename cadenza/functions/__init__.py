"""Column functions: built-in Spark expressions that evaluate inside
whole-stage code generation, plus one small Arrow-batched helper for Unicode
normalisation, which Spark SQL lacks."""

from cadenza.functions.dates import earlier_first, release_date_from_text, wall_clock, week_start

__all__ = [
    "earlier_first",
    "wall_clock",
    "release_date_from_text",
    "week_start",
]
