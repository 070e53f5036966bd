"""Sources: corpus folders and tables, configuration lists, saved listings."""

from termstats.sources.corpus import (
    corpus_line_rows,
    lines_from_texts,
    read_table,
    read_text_corpus,
    scan_lines,
    spread,
    tag_source,
)
from termstats.sources.lists import (
    collect_patterns,
    collect_stop_words,
    distinct_patterns,
    load_skip_patterns,
    load_stop_words,
)

__all__ = [
    "collect_patterns",
    "collect_stop_words",
    "corpus_line_rows",
    "distinct_patterns",
    "lines_from_texts",
    "load_skip_patterns",
    "load_stop_words",
    "read_table",
    "read_text_corpus",
    "scan_lines",
    "spread",
    "tag_source",
]
