"""Column expressions that clean and compare spreadsheet values.

All functions build on Spark's built-in expressions, so they run inside whole-stage
code generation without any Python evaluation.  The ``add_*`` helpers in
``staged`` add a standardised column to a DataFrame in small projections and are
the preferred entry points; the plain column functions suit single uses.
"""

from tallyspark.functions.text import as_text, strip_ws
from tallyspark.functions.numbers import NUMBER_PATTERN, number_text, to_number
from tallyspark.functions.dates import to_day, to_moment
from tallyspark.functions.compare import contains_match
from tallyspark.functions.staged import (
    add_canonical,
    add_day,
    add_id_differ,
    add_id_text,
    add_key_text,
    add_moment,
    add_number,
    add_values_differ,
)
from tallyspark.functions.vouchers import padded_integer, readable_integer, type_code_text

__all__ = [
    "NUMBER_PATTERN",
    "as_text",
    "strip_ws",
    "number_text",
    "to_number",
    "to_day",
    "to_moment",
    "contains_match",
    "add_number",
    "add_day",
    "add_moment",
    "add_key_text",
    "add_id_text",
    "add_canonical",
    "add_values_differ",
    "add_id_differ",
    "padded_integer",
    "readable_integer",
    "type_code_text",
]
