"""Vocabulary analytics over kept words: spread, rarity, length, rank laws,
lookups, and views by language, genre and arrival time.

Most views start from one of two aggregates, per-(work, word) counts or
per-word counts, so a large work or a frequent word is pre-aggregated map-side
before any shuffle. Top-k cuts use ``row_number`` filters, which plan as
partial window-group limits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termstats.functions.dates import utc_day, utc_midnight
from termstats.functions import text as T
from termstats.operators.counts import word_counts
from termstats.operators.ranking import listing_order, positions, top_words, top_words_by_source, top_words_with_ties
from termstats.operators.rules import TokenRules
from termstats.plans import catalog as C
from termstats.plans.jobs import corpus_counts, stored_work_counts, work_counts

# Stop lists that name a language, in the order that breaks ties.
LANGUAGE_LISTS = [("english.txt", "en"), ("french.txt", "fr"), ("german.txt", "de"), ("spanish.txt", "es")]

# Surrounding white space (Unicode) and byte order marks.
TRIM_PATTERN = r"(?U)\A[\s\x{FEFF}]+|[\s\x{FEFF}]+\z"


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, TRIM_PATTERN, "")


def document_frequency(by_work: DataFrame) -> DataFrame:
    """``(word, works, cnt, work_share)`` from per-(work, word) counts."""
    n_works = C.scalar(by_work.agg(F.count_distinct("work")))
    per_word = by_work.groupBy("word").agg(
        F.count(F.lit(1)).alias("works"), F.sum("cnt").cast("long").alias("cnt")
    )
    return per_word.withColumn("work_share", F.col("works") / F.lit(float(n_works or 1)))


def stop_candidates(by_work: DataFrame, min_work_share: float = 0.5, min_corpus_share: float = 0.001) -> DataFrame:
    """Words in at least half the works and at least 0.1% of all kept words, ranked by spread."""
    df = document_frequency(by_work)
    total = C.scalar(by_work.agg(F.sum("cnt")))
    cands = df.where((F.col("work_share") >= min_work_share) & (F.col("cnt") >= F.lit(min_corpus_share) * F.lit(total)))
    order = [F.col("work_share").desc(), F.col("cnt").desc(), F.col("word").asc()]
    return cands.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "word", "works", "cnt", "work_share")


def hapax(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Words seen exactly once in the corpus, with the location of that one row.

    Words are counted with a hash of their row, so only numbers are aggregated; the rows of the
    words that remain are then looked up.
    """
    place = ["path", "mtime", "byte_pos"]
    kept = C.kept_rows(lines, rules, numbered=False)
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*place)).alias("row"))
    rows = C.line_rows(lines).select("work", *place, F.xxhash64(*place).alias("row")).distinct()
    return counts.where(F.col("n") == 1).join(rows, "row").select("word", "work", *place)


def vocabulary_stats(by_work: DataFrame) -> DataFrame:
    """Per work: kept words, distinct words, hapax, type-token ratio, mean word length in characters."""
    stats = by_work.groupBy("work").agg(
        F.sum("cnt").cast("long").alias("kept"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("cnt") == 1, 1)).alias("hapax"),
        F.sum(F.col("cnt") * F.char_length("word")).alias("_chars"),
    )
    return stats.select(
        "work",
        "kept",
        "distinct_words",
        "hapax",
        (F.col("distinct_words") / F.col("kept")).alias("type_token_ratio"),
        (F.col("_chars") / F.col("kept")).alias("mean_word_chars"),
    )


def private_words(by_work: DataFrame, k: int = 20) -> DataFrame:
    """Per work, its words found in no other work, most frequent first, ranks 1..k."""
    spread = by_work.groupBy("word").agg(
        F.count(F.lit(1)).alias("works"), F.min("work").alias("work"), F.sum("cnt").cast("long").alias("cnt")
    )
    private = spread.where(F.col("works") == 1).select("work", "word", "cnt")
    return top_words_by_source(private, k)


def length_distribution(counts: DataFrame) -> DataFrame:
    """Per length in characters: occurrences, distinct words, least and greatest byte length."""
    return counts.groupBy(F.char_length("word").cast("long").alias("chars")).agg(
        F.sum("cnt").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.min(T.byte_length("word")).cast("long").alias("min_bytes"),
        F.max(T.byte_length("word")).cast("long").alias("max_bytes"),
    )


def zipf_fit(by_work: DataFrame) -> DataFrame:
    """Least-squares fit of ln(count) on ln(rank) per work with at least 2 distinct words.

    Ranks come from the skew-safe numbering, so a work with a huge vocabulary
    is spread over many tasks; the regression sums are partial aggregates.
    """
    ranked = positions(by_work, listing_order(), by="work", name="r")
    x = F.ln(F.col("r").cast("double"))
    y = F.ln(F.col("cnt").cast("double"))
    fit = ranked.groupBy("work").agg(
        F.count(F.lit(1)).alias("words"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    return fit.where(F.col("words") >= 2)


def lookup(by_work: DataFrame, query_words: Sequence[str]) -> DataFrame:
    """Corpus count, number of works and top work of each query word (trimmed, lower-cased)."""
    spark = by_work.sparkSession
    words = sorted({w.strip().lower() for w in query_words if w is not None})
    wanted = spark.createDataFrame([(w,) for w in words], "word string")
    hits = by_work.where(F.col("word").isin(words)).groupBy("word").agg(
        F.sum("cnt").cast("long").alias("cnt"),
        F.count(F.lit(1)).alias("works"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("work").alias("work")))["work"].alias("top_work"),
    )
    return wanted.join(hits, "word", "left").select(
        "word",
        F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"),
        F.coalesce("works", F.lit(0)).cast("long").alias("works"),
        "top_work",
    )


def concordance(lines: DataFrame, rules: TokenRules, word: str) -> DataFrame:
    """Every kept occurrence of ``word`` with its location, token number and original line."""
    kept = C.kept_rows(lines, rules, keep_line=True)
    return kept.where(F.col("word") == word).select("work", "path", "mtime", "byte_pos", "token_no", "line")


def catalog_language(works: DataFrame) -> DataFrame:
    """``(work, lang)``: the catalog language, trimmed and lower-cased."""
    return works.select(F.col("work_name").alias("work"), F.lower(trimmed(F.col("lang"))).alias("lang"))


def language_top(by_work: DataFrame, works: DataFrame, k: int = 20) -> DataFrame:
    """Top k words of each catalog language; works without a language are 'unknown'."""
    langs = catalog_language(works)
    joined = by_work.join(langs, "work", "left").withColumn("lang", F.coalesce("lang", F.lit("unknown")))
    per_lang = joined.groupBy("lang", "word").agg(F.sum("cnt").cast("long").alias("cnt"))
    return top_words_by_source(per_lang, k, by="lang")


def genre_top(by_work: DataFrame, works: DataFrame, k: int = 20) -> DataFrame:
    """Top k words of each labelled genre with their share of the genre's kept words."""
    genres = works.where(F.col("genre").isNotNull()).select(F.col("work_name").alias("work"), "genre")
    per_genre = by_work.join(genres, "work").groupBy("genre", "word").agg(F.sum("cnt").cast("long").alias("cnt"))
    top = top_words_by_source(per_genre, k, by="genre")
    totals = per_genre.groupBy("genre").agg(F.sum("cnt").alias("_total"))
    return top.join(totals, "genre").select(
        "genre", "rank", "word", "cnt", (F.col("cnt") / F.col("_total")).alias("share")
    )


def stop_list_languages(stop_lists: DataFrame) -> DataFrame:
    """``(word, lang, lang_order)`` from the language stop lists, entries trimmed of space and BOM."""
    names = F.create_map(*[x for name, lang in LANGUAGE_LISTS for x in (F.lit(name), F.lit(lang))])
    order = F.create_map(*[x for i, (name, _) in enumerate(LANGUAGE_LISTS) for x in (F.lit(name), F.lit(i))])
    rows = stop_lists.where(F.col("list_name").isin([n for n, _ in LANGUAGE_LISTS]))
    return (
        rows.select(
            trimmed(F.col("word")).alias("word"),
            names[F.col("list_name")].alias("lang"),
            order[F.col("list_name")].alias("lang_order"),
        )
        .where(F.col("word") != "")
        .distinct()
    )


def guess_language(lines: DataFrame, rules: TokenRules, stop_lists: DataFrame, works: DataFrame) -> DataFrame:
    """Per work: the language whose stop list its tokens hit most, against the catalog language."""
    lang_words = stop_list_languages(stop_lists)
    listed = [r["word"] for r in C.collect_bounded(lang_words.select("word").distinct(), C.MAX_STOP_WORDS, "stop words")]
    tokens = C.non_numeric_rows(lines, rules)
    per_work = tokens.groupBy("work").agg(F.count(F.lit(1)).alias("_tokens"))
    hits = (
        tokens.where(F.col("word").isin(listed))
        .groupBy("work", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(lang_words), "word")
        .groupBy("work", "lang", "lang_order")
        .agg(F.sum("n").cast("long").alias("hits"))
    )
    best = hits.groupBy("work").agg(
        F.min(F.struct((-F.col("hits")).alias("neg"), F.col("lang_order"), F.col("lang"), F.col("hits"))).alias("b")
    )
    cat = catalog_language(works).withColumnRenamed("lang", "catalog_lang")
    out = per_work.join(best, "work", "left").join(cat, "work", "left")
    guessed = F.when(F.col("b.hits") > 0, F.col("b.lang"))
    return out.select(
        "work",
        guessed.alias("guessed"),
        F.when(guessed.isNotNull(), F.col("b.hits")).otherwise(F.lit(0)).cast("long").alias("hits"),
        "catalog_lang",
        (guessed == F.col("catalog_lang")).alias("agrees"),
    )


def stop_coverage(lines: DataFrame, rules: TokenRules, stop_lists: DataFrame, works: DataFrame) -> DataFrame:
    """Per work and stop list: how many of the work's tokens (numbers aside) equal a line of the list as written."""
    listed = C.collect_bounded(stop_lists.select("list_name", "word").distinct(), C.MAX_STOP_WORDS, "stop words")
    words: dict[str, list[str]] = {}
    for row in listed:
        words.setdefault(row["list_name"], []).append(row["word"] or "")
    removed = {f"_{i}": F.count_if(F.col("word").isin(words[name])) for i, name in enumerate(sorted(words))}
    per_work = C.non_numeric_rows(lines, rules).groupBy("work").agg(
        F.count("*").alias("tokens"), *[count.alias(c) for c, count in removed.items()]
    )
    each = F.array(*[F.struct(F.lit(name).alias("list_name"), F.col(c).alias("removed")) for name, c in zip(sorted(words), removed)])
    return per_work.join(catalog_language(works), "work", "left").select(
        "work", F.coalesce("lang", F.lit("unknown")).alias("lang"), "tokens", F.explode(each).alias("l")
    ).select("work", "l.list_name", "lang", "tokens", "l.removed", (F.col("l.removed") / F.col("tokens")).alias("share"))


def shared_lines(lines: DataFrame) -> DataFrame:
    """Line texts (with a non-space character) found in two or more works."""
    rows = C.line_rows(lines).where(F.col("line").isNotNull() & ~F.col("line").rlike(r"(?U)\A\s*\z"))
    per = rows.groupBy("line", "work").agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("line").agg(
        F.count(F.lit(1)).alias("works"), F.sum("n").cast("long").alias("occurrences"), F.min("work").alias("example_work")
    )
    return agg.where(F.col("works") >= 2)


def arrival_month(ts: str = "arrived_at") -> Column:
    return F.trunc(utc_day(ts), "month")


def monthly_top(kept: DataFrame, k: int = 20) -> DataFrame:
    per = kept.groupBy(arrival_month().alias("arrival_month"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return top_words_by_source(per, k, by="arrival_month")


def first_seen(kept: DataFrame) -> DataFrame:
    """Per kept word: its first arrival and the (least) work of a row arriving then."""
    # Per work first: a least time is kept in place, while least pairs have all their rows sorted.
    by_work = kept.groupBy("word", "work").agg(F.min("arrived_at").alias("arrived_at"))
    agg = by_work.groupBy("word").agg(F.min(F.struct("arrived_at", "work")).alias("f"))
    return agg.select("word", F.col("f.arrived_at").alias("first_arrived_at"), F.col("f.work").alias("first_work"))


def new_words_by_day(first: DataFrame) -> DataFrame:
    per_day = first.groupBy(utc_day("first_arrived_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("new_words")
    )
    running = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("vocabulary", F.sum("new_words").over(running).cast("long"))


def corpus_growth(lines: DataFrame, kept: DataFrame, first: DataFrame) -> DataFrame:
    """Per arrival month: versions first arriving, input rows, kept words and new words."""
    month = arrival_month()
    versions = (
        lines.groupBy("path", "mtime").agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy(month.alias("arrival_month")).agg(F.count(F.lit(1)).alias("versions"))
    )
    rows = lines.groupBy(month.alias("arrival_month")).agg(F.count(F.lit(1)).alias("input_rows"))
    kept_m = kept.groupBy(month.alias("arrival_month")).agg(F.count(F.lit(1)).alias("kept"))
    new = first.groupBy(arrival_month("first_arrived_at").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("new_words")
    )
    out = rows.join(versions, "arrival_month", "full").join(kept_m, "arrival_month", "full").join(new, "arrival_month", "full")
    return out.select(
        "arrival_month",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["versions", "input_rows", "kept", "new_words"]],
    )


def sliding_week_top(kept: DataFrame, k: int = 10) -> DataFrame:
    """Top k words of every 7-day arrival window sliding by one day (window_start at UTC midnight).

    Rows are first counted per (day, word), then each daily count is assigned
    to the seven windows that hold its day.
    """
    daily = kept.groupBy(utc_day("arrived_at").alias("day"), "word").agg(F.count(F.lit(1)).alias("n"))
    windows = daily.select(F.window(utc_midnight("day"), "7 days", "1 day").alias("w"), "word", "n")
    per = windows.groupBy(F.col("w.start").alias("window_start"), "word").agg(F.sum("n").cast("long").alias("cnt"))
    return top_words_by_source(per, k, by="window_start")


def bigrams(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """``(work, word1, word2)`` for each pair of consecutive kept words of one input row."""
    lists = C.kept_word_lists(lines, rules)
    # No filter on the number of words: it would be applied to the scan and tokenize every line twice.
    n = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("words", 1, n).alias("word1"), F.slice("words", 2, n).alias("word2"))
    return lists.select("work", F.explode(pairs).alias("p")).select("work", "p.word1", "p.word2")


def bigram_counts(lines: DataFrame, rules: TokenRules) -> DataFrame:
    return bigrams(lines, rules).groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("cnt"))


def top_bigrams(lines: DataFrame, rules: TokenRules, k: int = 100) -> DataFrame:
    order = [F.col("cnt").desc(), F.col("word1").asc(), F.col("word2").asc()]
    return top_words(bigram_counts(lines, rules), k, order=order)


def top_bigrams_by_work(lines: DataFrame, rules: TokenRules, k: int = 20) -> DataFrame:
    """Each work's k most frequent consecutive kept-word pairs: ``work, rank, word1, word2, cnt``."""
    counts = bigrams(lines, rules).groupBy("work", "word1", "word2").agg(F.count(F.lit(1)).alias("cnt"))
    order = [F.col("cnt").desc(), F.col("word1").asc(), F.col("word2").asc()]
    return top_words_by_source(counts, k, order=order).select("work", "rank", "word1", "word2", "cnt")


def collocations(lines: DataFrame, rules: TokenRules, min_count: int = 20, k: int = 100) -> DataFrame:
    """Bigrams seen at least ``min_count`` times ranked by pointwise mutual information."""
    pairs = bigram_counts(lines, rules)
    counts = word_counts(C.kept_rows(lines, rules, numbered=False))
    b_total = C.scalar(pairs.agg(F.sum("cnt")))
    n_total = C.scalar(counts.agg(F.sum("cnt")))
    if not b_total:
        return lines.sparkSession.createDataFrame([], "rank long, word1 string, word2 string, cnt long, pmi double")
    strong = pairs.where(F.col("cnt") >= min_count)
    c1 = counts.select(F.col("word").alias("word1"), F.col("cnt").alias("c1"))
    c2 = counts.select(F.col("word").alias("word2"), F.col("cnt").alias("c2"))
    scored = strong.join(c1, "word1").join(c2, "word2").select(
        "word1",
        "word2",
        "cnt",
        F.ln(
            (F.col("cnt") / F.lit(float(b_total)))
            / ((F.col("c1") / F.lit(float(n_total))) * (F.col("c2") / F.lit(float(n_total))))
        ).alias("pmi"),
    )
    order = [F.col("pmi").desc(), F.col("cnt").desc(), F.col("word1").asc(), F.col("word2").asc()]
    return top_words(scored, k, order=order)


# ---------------------------------------------------------------------------
# Views over a corpus folder under the standard rules.


def kept_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.kept_tokens(spark, data_dir)


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_frequency(stored_work_counts(spark, data_dir))


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_candidates(stored_work_counts(spark, data_dir))


def corpus_hapax_words(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = C.standard_rules(spark, data_dir)
    return hapax(C.corpus_lines(spark, data_dir), rules)


def work_vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary_stats(work_counts(spark, data_dir))


def words_unique_to_work(spark: SparkSession, data_dir: str) -> DataFrame:
    return private_words(work_counts(spark, data_dir))


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_distribution(corpus_counts(spark, data_dir))


def zipf_slope_by_work(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipf_fit(work_counts(spark, data_dir))


def work_top_words_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_with_ties(work_counts(spark, data_dir), C.STANDARD_K).select("work", "word", "rank", "cnt")


def word_lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup of the corpus rank 1, 10 and 100 words and one absent word."""
    by_work = stored_work_counts(spark, data_dir)
    corpus = by_work.groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"))
    top = {r["rank"]: r["word"] for r in top_words(corpus, C.STANDARD_K).collect()}
    words = [top[r] for r in (1, 10, 100) if r in top] + ["zzzq"]
    return lookup(by_work, words)


def word_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword in context for the corpus's most frequent word."""
    rules = C.standard_rules(spark, data_dir)
    first = top_words(corpus_counts(spark, data_dir, rules), 1).first()
    word = first["word"] if first else ""
    return concordance(C.corpus_lines(spark, data_dir), rules, word)


def language_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_top(work_counts(spark, data_dir), C.works_table(spark, data_dir))


def genre_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_top(stored_work_counts(spark, data_dir), C.works_table(spark, data_dir))


def lang_from_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return guess_language(
        C.corpus_lines(spark, data_dir),
        C.standard_rules(spark, data_dir),
        C.stop_list_table(spark, data_dir),
        C.works_table(spark, data_dir),
    )


def stop_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each work's tokens that each stop list would remove."""
    return stop_coverage(
        C.corpus_lines(spark, data_dir), C.standard_rules(spark, data_dir), C.stop_list_table(spark, data_dir), C.works_table(spark, data_dir)
    )


def duplicate_lines_across_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_lines(C.corpus_lines(spark, data_dir))


def monthly_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = C.standard_rules(spark, data_dir)
    return monthly_top(C.kept_rows(C.corpus_lines(spark, data_dir), rules, numbered=False))


def first_seen_words(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = C.standard_rules(spark, data_dir)
    return first_seen(C.kept_rows(C.corpus_lines(spark, data_dir), rules, numbered=False))


def new_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_words_by_day(first_seen_words(spark, data_dir))


def monthly_corpus_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = C.standard_rules(spark, data_dir)
    lines = C.corpus_lines(spark, data_dir)
    kept = C.kept_rows(lines, rules, numbered=False)
    return corpus_growth(lines, kept, first_seen(kept))


def sliding_week_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = C.standard_rules(spark, data_dir)
    return sliding_week_top(C.kept_rows(C.corpus_lines(spark, data_dir), rules, numbered=False))


def corpus_top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_bigrams(C.corpus_lines(spark, data_dir), C.standard_rules(spark, data_dir))


def work_top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_bigrams_by_work(C.corpus_lines(spark, data_dir), C.standard_rules(spark, data_dir))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(C.corpus_lines(spark, data_dir), C.standard_rules(spark, data_dir))
