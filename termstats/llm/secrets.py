"""Secrets in texts: known forms by pattern, others by how random their letters are.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Other long strings are judged by their letter pairs: random
strings draw them evenly from one of the usual ``ALPHABETS``, whatever the texts'
own secrets look like; ordinary identifiers are learned from ``IDENTIFIERS`` and from
the texts' long strings in which no digit touches a letter. A string whose pairs are
likelier among random strings is reported as kind ``random``.

Everything runs as column expressions. A pattern's places come from marks that are
set around its matches, after the marks' own characters were replaced in the text.

Defined cases: a null or empty text has no secrets; places count characters, not
bytes; strings that a pattern found are not reported as ``random`` again; repeated
rows are scanned each.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise, product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.session import materialize

#: Kinds in the order in which spans with one start are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"((?<![0-9a-f])[0-9a-f]{24,})",
}
KINDS = (*PATTERNS, "random")
SHORTEST_VALUE = 6
LONG_STRING = r"((?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,})"
ORDINARY = r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))"
#: What secrets are usually written in: hexadecimal, base64 and its form for URLs, and letters with digits.
ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
    digits + ascii_letters,
    digits + ascii_lowercase,
    digits + ascii_uppercase,
)
#: Pairs that all alphabets together stand for.
RANDOM_PAIRS = 100_000
IDENTIFIERS = """
    get_user_account_settings application/configuration/default_values internationalization-of-messages
    createConnectionFactory ThreadPoolExecutorService maximum_number_of_retries usr/local/share/documentation
    MAX_BUFFER_SIZE_IN_BYTES DEFAULT_REQUEST_TIMEOUT_SECONDS articles/2019/04/21/how-to-write-better-tests
    HttpServletRequestWrapper AbstractBeanDefinitionReader background-color-transition-duration
    src/main/resources/templates/index test_returns_empty_list_when_nothing_matches customer_order_history_2021_12
    responsibilities-and-requirements images/products/thumbnails/small-picture updateWindowPositionAfterScroll
""".split()
#: Mean log-ratio of a string's letter pairs from which on it counts as random.
LEAST_RATIO = 0.5
PRIOR_PAIRS = 20

OPEN, CLOSE, OTHER = "\x01", "\x02", "\x03"
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, kind: int, pattern: str) -> Column:
    """Start, kind, end and value (the pattern's group) of every match."""
    parts = F.split(F.regexp_replace(text, pattern, f"{OPEN}$0{CLOSE}"), OPEN)
    match = lambda part: F.substring_index(part, CLOSE, 1)
    start = F.struct(F.length(parts[0]).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        span = F.struct(
            state["at"].alias("start"),
            F.lit(kind).alias("kind"),
            (state["at"] + F.length(match(part))).alias("end"),
            F.regexp_extract(match(part), pattern, 1).alias("value"),
        )
        return F.struct((state["at"] + F.length(part) - 1).alias("at"), F.array_append(state["spans"], span).alias("spans"))

    found = F.aggregate(F.slice(parts, 2, F.size(parts)), start, step, lambda state: state["spans"])
    return F.when(F.size(parts) > 1, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _pairs(value: Column) -> Column:
    """Each two neighbouring letters of an ASCII string as one number."""
    at = F.sequence(F.lit(1), F.length(value) - 1)
    return F.transform(at, lambda i: F.ascii(value.substr(i, F.lit(1))) * 128 + F.ascii(value.substr(i + 1, F.lit(1))))


def pair_ratios(ordinary: DataFrame) -> list[float]:
    """Log-ratio of every letter pair after its first letter, random to ordinary, from ordinary strings in ``value``."""
    pairs = ordinary.where(F.length("value") > 1).select(F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = Counter({(False, r[0]): r[1] for r in pairs.groupBy("pair").count().collect()})  # 128 x 128 rows at most
    counts.update((False, ord(a) * 128 + ord(b)) for name in IDENTIFIERS for a, b in pairwise(name))
    for alphabet in ALPHABETS:
        for a, b in product(alphabet, repeat=2):
            counts[True, ord(a) * 128 + ord(b)] += RANDOM_PAIRS / len(ALPHABETS) / len(alphabet) ** 2
    first, second, total = Counter(), Counter(), Counter()
    for (kind, pair), n in counts.items():
        first[kind, pair // 128] += n
        second[kind, pair % 128] += n
        total[kind] += n

    def chance(kind: bool, pair: int) -> float:
        """Of the second letter after the first; rare pairs lean on how frequent the second letter is."""
        alone = (second[kind, pair % 128] + 0.5) / (total[kind] + 64)
        return (counts.get((kind, pair), 0) + PRIOR_PAIRS * alone) / (first[kind, pair // 128] + PRIOR_PAIRS)

    return [math.log(chance(True, pair) / chance(False, pair)) for pair in range(128 * 128)]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of start, kind (a place in ``KINDS``), end and value."""
    text = F.translate(F.coalesce(docs[text_col].cast("string"), F.lit("")), OPEN + CLOSE, OTHER * 2)
    slim = docs.select(docs[id_col].alias("doc_id"), text.alias("text"))
    base = [_spans(F.col("text"), kind, pattern) for kind, pattern in enumerate(PATTERNS.values())]
    base[0] = F.filter(base[0], lambda s: F.length(s["value"]) >= SHORTEST_VALUE)
    found = slim.select("doc_id", F.array_sort(F.concat(*base)).alias("base"), _spans(F.col("text"), len(PATTERNS), LONG_STRING).alias("long"))
    free = F.filter("long", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    found = materialize(found.withColumn("long", free))

    ratios = pair_ratios(found.select(F.explode("long.value").alias("value")).where(F.col("value").rlike(ORDINARY)))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    total = lambda value: F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    is_random = lambda s: total(s["value"]) >= LEAST_RATIO * (F.length(s["value"]) - 1)
    return found.select("doc_id", F.array_sort(F.concat("base", F.filter("long", is_random))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the secrets in every document, with counts and a digest of those found by pattern."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        "doc_id",
        *counts[: len(PATTERNS)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        *counts[len(PATTERNS) :],
    )
