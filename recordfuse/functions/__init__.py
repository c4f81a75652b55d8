"""Column expressions: text normalisation, null-tolerant match rules and list handling."""

from recordfuse.functions.text import blank_as_null, digits_only, folded, trimmed
from recordfuse.functions.match import any_compatible, compatible, strict_any
from recordfuse.functions.arrays import (
    append_missing,
    clean_values,
    render_array,
    render_json_array,
    split_values,
)

__all__ = [
    "trimmed",
    "folded",
    "blank_as_null",
    "digits_only",
    "compatible",
    "any_compatible",
    "strict_any",
    "split_values",
    "append_missing",
    "clean_values",
    "render_array",
    "render_json_array",
]
