"""termstats: word-frequency analytics on text corpora, built on Spark DataFrames."""

from termstats.operators.rules import TokenRules

__all__ = ["TokenRules"]
__version__ = "0.1.0"
