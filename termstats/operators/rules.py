"""The token rules a count run is configured with."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TokenRules:
    """Settings of one count run.

    ``skip_patterns`` are Java-syntax regexes applied in the given order, each
    match replaced by one space. ``stop_words`` are compared exactly with the
    (folded) tokens. Tokens shorter than ``min_bytes`` UTF-8 bytes are dropped.
    """

    case_sensitive: bool = False
    skip_patterns: tuple[str, ...] = ()
    stop_words: tuple[str, ...] = field(default=())
    min_bytes: int = 3

    def __post_init__(self) -> None:
        object.__setattr__(self, "skip_patterns", tuple(self.skip_patterns))
        # Nulls can never equal a token, and a null inside an IN list would
        # make every negated test null; drop them and repeated entries.
        words = tuple(dict.fromkeys(w for w in self.stop_words if w is not None))
        object.__setattr__(self, "stop_words", words)
        if self.min_bytes < 0:
            raise ValueError("min_bytes must not be negative")

    def with_case_sensitive(self, case_sensitive: bool) -> "TokenRules":
        return TokenRules(case_sensitive, self.skip_patterns, self.stop_words, self.min_bytes)
