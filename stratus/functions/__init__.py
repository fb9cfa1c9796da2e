"""Column expressions shared by the batch and streaming jobs."""
from stratus.functions.measures import null_to_zero, out_of_range, safe_element
from stratus.functions.payload import number, text, with_object
from stratus.functions.times import hour_bucket, iso_text_to_utc, utc_iso_text

__all__ = [
    "hour_bucket",
    "number",
    "iso_text_to_utc",
    "null_to_zero",
    "out_of_range",
    "text",
    "with_object",
    "safe_element",
    "utc_iso_text",
]
