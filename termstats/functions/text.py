"""Column expressions for the text rules of the word-frequency engine.

Every function here returns a Spark ``Column`` built only from
``pyspark.sql.functions``, so whole rule chains stay inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks of a text file: CRLF, CR or LF.
LINE_BREAK_PATTERN = r"\r\n?|\n"

# A token is a maximal run of characters other than space, tab, LF, CR and
# form feed. Vertical tab, no-break space and other Unicode spaces are not
# delimiters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A number token: an optional sign followed only by ASCII digits. The digits
# are optional, so a bare "+" or "-" is a number too. \A and \z anchor the
# whole token (``$`` would also match before a trailing line separator).
NUMBER_PATTERN = r"\A[-+]?[0-9]*\z"

# Byte order mark that may open the first line of a file.
BOM = "\ufeff"

# Number of hyphens in the separator that closes a work's report block.
REPORT_SEPARATOR = "-" * 27


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: str | Column) -> Column:
    """Text after the last ``/`` of a path: the name of a work."""
    return F.substring_index(col_of(path), "/", -1)


def is_hidden_name(name: str | Column) -> Column:
    """True for names that file readers skip: those starting with ``_`` or ``.``."""
    n = col_of(name)
    return n.startswith("_") | n.startswith(".")


def decode_file_name(encoded: str | Column) -> Column:
    """Undo the percent-encoding of ``_metadata.file_name``.

    ``url_decode`` would turn a literal ``+`` into a space, so ``+`` is
    protected first.
    """
    return F.url_decode(F.replace(col_of(encoded), F.lit("+"), F.lit("%2B")))


def strip_bom(line: str | Column, byte_pos: str | Column | None = None) -> Column:
    """Drop a byte order mark that opens a line (only at byte 0 when offsets are known)."""
    ln = col_of(line)
    opens = ln.startswith(BOM)
    if byte_pos is not None:
        opens = opens & (col_of(byte_pos) == 0)
    return F.when(opens, F.substring(ln, 2, 2147483647)).otherwise(ln)


def fold_case(line: str | Column, case_sensitive: bool = False) -> Column:
    """Lower-case by full Unicode mapping unless case sensitivity is asked for."""
    ln = col_of(line)
    return ln if case_sensitive else F.lower(ln)


# Java's \p{Punct}: the 32 ASCII punctuation characters (without the
# UNICODE_CHARACTER_CLASS flag).
JAVA_PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Characters with a special meaning in a Java regex.
REGEX_META = set("\\^$.|?*+()[]{}")


def literal_char_set(pattern: str) -> str | None:
    r"""The characters a pattern matches when it matches exactly one of a fixed set of characters.

    Recognised forms: ``\p{Punct}``, one literal character, one escaped
    punctuation character (``\.``), an alternation of those (``a|b``) and a
    bracket of literal characters (``[abc]``). Anything else, and any set
    holding a space, gives None.
    """

    def one(tok: str) -> str | None:
        if len(tok) == 1 and tok not in REGEX_META:
            return tok
        if len(tok) == 2 and tok[0] == "\\" and not tok[1].isalnum() and not tok[1].isspace():
            return tok[1]
        return None

    if pattern == "\\p{Punct}":
        chars = JAVA_PUNCT
    elif len(pattern) >= 3 and pattern[0] == "[" and pattern[-1] == "]":
        inner = pattern[1:-1]
        if any(c in REGEX_META or c in "-&" for c in inner):
            return None
        chars = inner
    else:
        parts = [one(t) for t in pattern.split("|")]
        if not parts or any(c is None for c in parts):
            return None
        chars = "".join(parts)
    if not chars or " " in chars:
        return None
    return chars


def scrub(line: str | Column, patterns: Iterable[str]) -> Column:
    """Replace every match of each regex with one space, pattern after pattern.

    Consecutive patterns that each match a single character of a fixed set
    are applied together as one ``translate`` pass: replacing by a space can
    never create a match for such a pattern, so the result is the same as
    applying them one by one, in a fraction of the time.
    """
    out = col_of(line)
    pending = ""
    for p in patterns:
        chars = literal_char_set(p)
        if chars is not None:
            pending += chars
            continue
        if pending:
            out = F.translate(out, pending, " " * len(pending))
            pending = ""
        out = F.regexp_replace(out, F.lit(p), F.lit(" "))
    if pending:
        out = F.translate(out, pending, " " * len(pending))
    return out


def regex_compiles(pattern: str | Column) -> Column:
    """True when the JVM's regex compiler (the one the scrub uses) accepts the pattern."""
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), col_of(pattern)
    ).isNotNull()


def split_tokens(line: str | Column) -> Column:
    """Array of the whitespace-delimited tokens of a line; null for a null line."""
    return F.regexp_extract_all(col_of(line), F.lit(TOKEN_PATTERN), 0)


def is_number(token: str | Column) -> Column:
    return col_of(token).rlike(NUMBER_PATTERN)


def byte_length(token: str | Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(col_of(token))


def report_line(rank: str | Column, word: str | Column, cnt: str | Column) -> Column:
    """A report line ``rank: word,count`` with no quoting or padding."""
    return F.format_string("%d: %s,%d", col_of(rank), col_of(word), col_of(cnt))


def listing_line(cnt: str | Column, word: str | Column, source: str | Column | None = None) -> Column:
    """A listing line ``count<TAB>word`` or ``count<TAB>source word``."""
    key = col_of(word) if source is None else F.concat_ws(" ", col_of(source), col_of(word))
    return F.concat_ws("\t", col_of(cnt).cast("string"), key)
