"""Column expressions shared by the jobs."""

from .durations import MICROS_PER_MINUTE, micros_between, minutes, valid_micros
from .hashing import seeded_uniform
from .rounding import money, pct, ratio_double, round_ratio
from .stats import normal_two_sided_p, t_quantile, t_two_sided_p

__all__ = [
    "MICROS_PER_MINUTE",
    "micros_between",
    "minutes",
    "money",
    "normal_two_sided_p",
    "pct",
    "ratio_double",
    "round_ratio",
    "seeded_uniform",
    "t_quantile",
    "t_two_sided_p",
    "valid_micros",
]
