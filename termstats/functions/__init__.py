"""Column-level building blocks: the text rules as Spark expressions."""

from termstats.functions.text import (
    BOM,
    LINE_BREAK_PATTERN,
    NUMBER_PATTERN,
    REPORT_SEPARATOR,
    TOKEN_PATTERN,
    base_name,
    byte_length,
    decode_file_name,
    fold_case,
    is_hidden_name,
    is_number,
    listing_line,
    report_line,
    scrub,
    split_tokens,
    strip_bom,
)

__all__ = [
    "BOM",
    "LINE_BREAK_PATTERN",
    "NUMBER_PATTERN",
    "REPORT_SEPARATOR",
    "TOKEN_PATTERN",
    "base_name",
    "byte_length",
    "decode_file_name",
    "fold_case",
    "is_hidden_name",
    "is_number",
    "listing_line",
    "report_line",
    "scrub",
    "split_tokens",
    "strip_bom",
]
