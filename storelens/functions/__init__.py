"""Column expressions that type the catalogue's and reviews' scraped text."""

from storelens.functions.numbers import integer_part, is_readable_number, parse_number
from storelens.functions.listing import (
    android_min_version,
    euro_price,
    install_floor,
    listing_date,
    size_value,
    split_list,
)

__all__ = [
    "android_min_version",
    "euro_price",
    "install_floor",
    "integer_part",
    "is_readable_number",
    "listing_date",
    "parse_number",
    "size_value",
    "split_list",
]
