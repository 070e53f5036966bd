"""Line-to-token operators: case folding, pattern scrubbing, tokenizing and filters.

All operators are narrow (no shuffle) and take and return DataFrames. The
composite :func:`kept_words` runs the whole chain in a single ``Generate``
so that a line is scanned once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termstats.functions import text as T
from termstats.operators.rules import TokenRules

# Stop lists larger than this are not broadcast; they are anti-joined with a
# shuffle instead.
BROADCAST_STOP_WORDS_LIMIT = 1_000_000


def fold_case(lines: DataFrame, case_sensitive: bool = False, col: str = "line") -> DataFrame:
    """Lower-case the line column unless ``case_sensitive``."""
    return lines.withColumn(col, T.fold_case(col, case_sensitive))


def scrub_patterns(lines: DataFrame, patterns: Iterable[str], col: str = "line") -> DataFrame:
    """Replace all matches of each regex, in order, with one space."""
    return lines.withColumn(col, T.scrub(col, patterns))


def prepare_line(line: str | Column, rules: TokenRules, byte_pos: str | Column | None = None) -> Column:
    """The line as the tokenizer sees it: BOM removed, folded, scrubbed."""
    cleaned = T.strip_bom(line, byte_pos)
    return T.scrub(T.fold_case(cleaned, rules.case_sensitive), rules.skip_patterns)


def tokenize(lines: DataFrame, col: str = "line", out: str = "word", position: str | None = None) -> DataFrame:
    """One row per whitespace-delimited token; the line column is replaced.

    With ``position`` a 1-based token number within the line is added.
    """
    rest = [c for c in lines.columns if c != col]
    if position is None:
        return lines.select(*rest, F.explode(T.split_tokens(col)).alias(out))
    return lines.select(*rest, F.posexplode(T.split_tokens(col)).alias(position, out)).withColumn(
        position, F.col(position) + 1
    )


def drop_numbers(tokens: DataFrame, col: str = "word") -> DataFrame:
    """Drop optionally signed integers and bare signs."""
    return tokens.where(~T.is_number(col))


def drop_stop_words(tokens: DataFrame, stop_words: Sequence[str] | DataFrame, col: str = "word") -> DataFrame:
    """Drop tokens exactly equal to a stop word.

    A list becomes an ``IN`` set test inside the scan stage. A DataFrame of
    stop words (one string column) is anti-joined: broadcast when its size is
    within ``BROADCAST_STOP_WORDS_LIMIT`` rows, shuffled otherwise.
    """
    if isinstance(stop_words, DataFrame):
        stop = stop_words.select(F.col(stop_words.columns[0]).alias(col)).where(F.col(col).isNotNull()).distinct()
        n = stop.count()
        side = F.broadcast(stop) if n <= BROADCAST_STOP_WORDS_LIMIT else stop
        return tokens.join(side, col, "left_anti").select(*tokens.columns)
    words = [w for w in dict.fromkeys(stop_words) if w is not None]
    if not words:
        return tokens
    return tokens.where(~F.col(col).isin(words))


def drop_short_words(tokens: DataFrame, min_bytes: int = 3, col: str = "word") -> DataFrame:
    """Keep tokens of at least ``min_bytes`` UTF-8 bytes."""
    return tokens.where(T.byte_length(col) >= min_bytes)


def keep_test(token: Column, rules: TokenRules) -> Column:
    """True for a non-numeric token that passes the stop-word and length rules."""
    test = ~T.is_number(token) & (T.byte_length(token) >= rules.min_bytes)
    if rules.stop_words:
        test = test & ~token.isin(list(rules.stop_words))
    return test


def kept_word_array(line: str | Column, rules: TokenRules, byte_pos: str | Column | None = None) -> Column:
    """Array of the kept words of a line, in line order."""
    tokens = T.split_tokens(prepare_line(line, rules, byte_pos))
    return F.filter(tokens, lambda t: keep_test(t, rules))


def kept_words(
    lines: DataFrame,
    rules: TokenRules,
    col: str = "line",
    byte_pos: str | None = None,
    token_no: str | None = None,
    out: str = "word",
    keep_line: bool = False,
) -> DataFrame:
    """All rules in one pass: one row per kept word, the line column replaced.

    With ``token_no`` the kept words of each input row are numbered from 1.
    Without it the rules run as row filters after a plain explode, which keeps
    the whole chain in generated code. ``keep_line`` keeps the original line.
    """
    rest = [c for c in lines.columns if c != col or keep_line]
    if token_no is not None:
        gen = F.posexplode(kept_word_array(col, rules, byte_pos)).alias(token_no, out)
        return lines.select(*rest, gen).withColumn(token_no, F.col(token_no) + 1)
    tokens = lines.select(*rest, F.explode(T.split_tokens(prepare_line(col, rules, byte_pos))).alias(out))
    return tokens.where(keep_test(F.col(out), rules))


def non_numeric_tokens(
    lines: DataFrame, rules: TokenRules, col: str = "line", byte_pos: str | None = None, out: str = "word"
) -> DataFrame:
    """Tokens after number removal, before the stop-word and length rules."""
    rest = [c for c in lines.columns if c != col]
    tokens = lines.select(*rest, F.explode(T.split_tokens(prepare_line(col, rules, byte_pos))).alias(out))
    return tokens.where(~T.is_number(out))
