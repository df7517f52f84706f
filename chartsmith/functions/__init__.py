"""Column -> Column helpers that stay inside Spark's code-generated expressions."""

from chartsmith.functions.keys import composite_key, status_class
from chartsmith.functions.text import (collapse_spaces, first_element, percent_encode,
                                       trim_spaces, trim_lower)
from chartsmith.functions.time import (load_timestamp, ntz_epoch_micros, utc_date, utc_hour,
                                       utc_wall_clock, whole_seconds_between)

__all__ = ["composite_key", "status_class", "collapse_spaces", "first_element", "percent_encode",
           "trim_spaces", "trim_lower", "load_timestamp", "ntz_epoch_micros", "utc_date", "utc_hour",
           "utc_wall_clock", "whole_seconds_between"]
