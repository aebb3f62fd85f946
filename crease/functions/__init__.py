"""Column expressions shared by the analyses (all JVM-side, codegen-friendly)."""

from crease.functions.columns import (
    balls_from_overs,
    finite,
    floor_div,
    half_up_rate_mean,
    mean_of_rounded_rates,
    missing,
    or_zero,
    rate_sum_count,
    rounded_ratio_half_away,
    to_int,
)
from crease.functions.cricket import (
    dismissal_kind,
    parse_runs_balls,
    player_number,
)

__all__ = [
    "balls_from_overs",
    "dismissal_kind",
    "finite",
    "floor_div",
    "half_up_rate_mean",
    "mean_of_rounded_rates",
    "missing",
    "or_zero",
    "parse_runs_balls",
    "player_number",
    "rate_sum_count",
    "rounded_ratio_half_away",
    "to_int",
]
