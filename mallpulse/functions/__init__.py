"""Column expressions shared by the reports."""

from .labels import fill_missing, ratio, recode
from .signup_time import SIGNUP_TIME_PATTERN, parse_signup_time

__all__ = [
    "SIGNUP_TIME_PATTERN",
    "fill_missing",
    "parse_signup_time",
    "ratio",
    "recode",
]
