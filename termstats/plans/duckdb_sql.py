"""The same queries written as DuckDB SQL over the corpus tables.

They restate the rules in another engine's dialect so tests can compare the
Spark jobs with an independent computation over the same tables (registered
as views under their table names). DuckDB's regexes are RE2, so the Java
class ``\\p{Punct}`` is rewritten to ``[[:punct:]]``; DuckDB's ``lower`` uses
the simple case mapping, so the two full-mapping cases the rules rely on
(capital dotted I and word-final capital sigma) are mapped first. Days and
months are taken in UTC whatever the session time zone.
"""

from __future__ import annotations


def _list(items) -> str:
    return ", ".join("'" + i.replace("'", "''") + "'" for i in items)


def kept_token_ctes(
    case_sensitive: bool = False,
    skip_files: tuple[str, ...] = ("punctuation.txt",),
    stop_lists: tuple[str, ...] = ("short.txt",),
    drop_last_line: bool = False,
    source: str = "corpus_lines",
) -> str:
    """CTEs of the token rules over ``source``.

    `rows` (all input rows with a row id and work), `kept_rows` (rows of
    non-hidden works), `prepared` (the line as the tokenizer sees it), `toks`
    (every token), `nonnum` (tokens after number removal), `kept` (kept words
    with token_no).
    """
    file_order = " ".join(f"WHEN '{f}' THEN {i}" for i, f in enumerate(skip_files))
    fold = "{x}" if case_sensitive else (
        "lower(regexp_replace(replace({x}, chr(304), 'i' || chr(775)), "
        "'([\\p{Lu}\\p{Ll}\\p{Lt}])' || chr(931) || '([^\\p{Lu}\\p{Ll}\\p{Lt}]|$)', "
        "'\\1' || chr(962) || '\\2', 'g'))"
    )
    last_filter = (
        "AND line_no < (SELECT max(line_no) FROM stop_rows s2 WHERE s2.list_name = stop_rows.list_name)"
        if drop_last_line
        else ""
    )
    debom = "CASE WHEN byte_pos = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END"
    return f"""
WITH RECURSIVE
pat_rows AS (SELECT DISTINCT pattern_file, line_no, pattern FROM skip_patterns
             WHERE pattern_file IN ({_list(skip_files)})),
pats AS (
  SELECT row_number() OVER (ORDER BY first_at) AS seq,
         replace(pattern, '\\p{{Punct}}', '[[:punct:]]') AS pattern
  FROM (SELECT pattern, min((CASE pattern_file {file_order} END) * 1000000000 + line_no) AS first_at
        FROM pat_rows WHERE pattern <> '' GROUP BY pattern)),
stop_rows AS (SELECT DISTINCT list_name, line_no, word FROM stop_lists WHERE list_name IN ({_list(stop_lists)})),
stops AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_rows WHERE word <> '' {last_filter}),
rows AS (
  SELECT row_number() OVER () AS rid, path, mtime, arrived_at, byte_pos, line,
         regexp_extract(path, '[^/]*$') AS work
  FROM {source}),
kept_rows AS (SELECT * FROM rows WHERE NOT (work LIKE '\\_%' ESCAPE '\\' OR work LIKE '.%')),
folded AS (SELECT rid, {fold.replace("{x}", debom)} AS s FROM kept_rows WHERE line IS NOT NULL),
scrub(rid, seq, s) AS (
  SELECT rid, 0, s FROM folded
  UNION ALL
  SELECT scrub.rid, pats.seq, regexp_replace(scrub.s, pats.pattern, ' ', 'g')
  FROM scrub JOIN pats ON pats.seq = scrub.seq + 1),
prepared AS (SELECT rid, s FROM scrub WHERE seq = (SELECT coalesce(max(seq), 0) FROM pats)),
tok_lists AS (SELECT rid, regexp_extract_all(s, '[^ \\t\\n\\r\\f]+') AS ts FROM prepared),
toks AS (
  SELECT r.rid, r.work, r.path, r.mtime, r.arrived_at, r.byte_pos, t.word
  FROM kept_rows r JOIN (SELECT rid, unnest(ts) AS word FROM tok_lists) t ON r.rid = t.rid),
nonnum AS (SELECT * FROM toks WHERE NOT regexp_full_match(word, '[-+]?[0-9]*')),
kept_lists AS (
  SELECT p.rid, list_filter(p.ts, lambda t: NOT regexp_full_match(t, '[-+]?[0-9]*') AND strlen(t) >= 3
                                     AND NOT list_contains(stops.words, t)) AS ws
  FROM tok_lists p, stops),
kept AS (
  SELECT r.work, r.path, r.mtime, r.arrived_at, r.byte_pos, k.token_no, k.word, r.rid
  FROM kept_rows r JOIN (SELECT rid, unnest(ws) AS word, CAST(generate_subscripts(ws, 1) AS BIGINT) AS token_no
                         FROM kept_lists) k ON r.rid = k.rid),
corpus_counts AS (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM kept GROUP BY word),
work_counts AS (SELECT work, word, CAST(count(*) AS BIGINT) AS cnt FROM kept GROUP BY work, word)
"""


KEPT_TOKENS_CTES = kept_token_ctes()

_TOP100 = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt
FROM corpus_counts ORDER BY cnt DESC, word LIMIT 100
"""

_WORK_TOP100 = """
SELECT work, rank, word, cnt FROM (
  SELECT work, CAST(row_number() OVER (PARTITION BY work ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt
  FROM work_counts) WHERE rank <= 100
"""

KEPT_TOKENS_SQL = KEPT_TOKENS_CTES + "SELECT work, path, mtime, arrived_at, byte_pos, token_no, word FROM kept"

CORPUS_TOP_WORDS_SQL = KEPT_TOKENS_CTES + _TOP100

WORK_TOP_WORDS_SQL = KEPT_TOKENS_CTES + _WORK_TOP100

CORPUS_AND_WORK_TOP_WORDS_SQL = KEPT_TOKENS_CTES + f"""
, c AS ({_TOP100}), w AS ({_WORK_TOP100})
SELECT 'corpus' AS level, CAST(NULL AS VARCHAR) AS work, rank, word, cnt FROM c
UNION ALL SELECT 'work', work, rank, word, cnt FROM w
"""

CASE_SENSITIVE_TOP_WORDS_SQL = kept_token_ctes(case_sensitive=True) + _TOP100

MULTILINGUAL_TOP_WORDS_SQL = kept_token_ctes(
    skip_files=("fullwidth.txt", "markup.txt", "punctuation.txt"),
    stop_lists=("english.txt", "french.txt", "german.txt", "spanish.txt", "short.txt"),
) + _TOP100

PARITY_TOP_WORDS_SQL = kept_token_ctes(
    skip_files=("legacy.txt",), stop_lists=("english.txt",), drop_last_line=True
) + _TOP100

CORPUS_WORD_LISTING_SQL = KEPT_TOKENS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT) AS pos, word, cnt FROM corpus_counts
"""

WORK_WORD_LISTING_SQL = KEPT_TOKENS_CTES + """
SELECT work, CAST(row_number() OVER (PARTITION BY work ORDER BY cnt DESC, word) AS BIGINT) AS pos, word, cnt
FROM work_counts
"""

INPUT_WORD_COUNT_SQL = KEPT_TOKENS_CTES + "SELECT CAST(count(*) AS BIGINT) AS input_words FROM nonnum"

CORPUS_REPORT_LINES_SQL = KEPT_TOKENS_CTES + f"""
SELECT rank AS line_no, CAST(rank AS VARCHAR) || ': ' || word || ',' || CAST(cnt AS VARCHAR) AS line
FROM ({_TOP100})
"""

WORK_REPORT_LINES_SQL = KEPT_TOKENS_CTES + f"""
, t AS ({_WORK_TOP100})
SELECT work, CAST(0 AS BIGINT) AS line_no, work AS line FROM t GROUP BY work
UNION ALL SELECT work, rank, CAST(rank AS VARCHAR) || ': ' || word || ',' || CAST(cnt AS VARCHAR) FROM t
UNION ALL SELECT work, max(rank) + 1, repeat('-', 27) FROM t GROUP BY work
"""

# --- versions -------------------------------------------------------------

_SNAPSHOT = """
SELECT path, byte_pos, mtime, min(arrived_at) AS arrived_at,
       arg_max_null(line, (epoch_us(arrived_at), line IS NOT NULL, coalesce(line, ''))) AS line
FROM corpus_lines c
WHERE mtime = (SELECT max(mtime) FROM corpus_lines c2 WHERE c2.path = c.path)
GROUP BY path, byte_pos, mtime
"""

CURRENT_CORPUS_SNAPSHOT_SQL = _SNAPSHOT

DEDUP_DELIVERIES_SQL = """
SELECT path, mtime, byte_pos, line, min(arrived_at) AS first_arrived_at, CAST(count(*) AS BIGINT) AS copies
FROM corpus_lines GROUP BY path, mtime, byte_pos, line
"""

LATE_FILE_VERSIONS_SQL = """
WITH v AS (SELECT path, mtime, min(arrived_at) AS first_arrived_at FROM corpus_lines GROUP BY path, mtime)
SELECT a.path, a.mtime, a.first_arrived_at, max(b.mtime) AS newer_mtime,
       arg_max(b.first_arrived_at, b.mtime) AS newer_arrived_at
FROM v a JOIN v b ON a.path = b.path AND b.mtime > a.mtime AND b.first_arrived_at < a.first_arrived_at
GROUP BY a.path, a.mtime, a.first_arrived_at
"""

FILE_VERSION_INVENTORY_SQL = """
SELECT path, mtime, regexp_extract(path, '[^/]*$') AS work,
       CAST(count(DISTINCT byte_pos) AS BIGINT) AS lines, CAST(count(DISTINCT arrived_at) AS BIGINT) AS deliveries,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       mtime = (SELECT max(mtime) FROM corpus_lines c2 WHERE c2.path = c.path) AS is_current,
       CAST(floor((epoch_us(min(arrived_at)) - epoch_us(mtime)) / 86400000000) AS BIGINT) AS lag_days
FROM corpus_lines c GROUP BY path, mtime
"""

VERSION_WORD_CHANGES_SQL = kept_token_ctes(
    source="(SELECT DISTINCT path, mtime, byte_pos, line, NULL::TIMESTAMPTZ AS arrived_at FROM corpus_lines)"
) + """
, v AS (SELECT path, mtime, row_number() OVER (PARTITION BY path ORDER BY mtime DESC) AS n
        FROM (SELECT DISTINCT path, mtime FROM corpus_lines)),
pick AS (SELECT a.path, a.mtime AS new_m, b.mtime AS old_m FROM v a JOIN v b ON a.path = b.path AND a.n = 1 AND b.n = 2),
c AS (SELECT k.path, k.word, count(*) FILTER (WHERE k.mtime = p.old_m) AS old_cnt,
             count(*) FILTER (WHERE k.mtime = p.new_m) AS new_cnt
      FROM kept k JOIN pick p ON k.path = p.path GROUP BY k.path, k.word)
SELECT path, word, CAST(old_cnt AS BIGINT) AS old_cnt, CAST(new_cnt AS BIGINT) AS new_cnt,
       CAST(new_cnt - old_cnt AS BIGINT) AS delta FROM c WHERE old_cnt <> new_cnt
"""

CURRENT_TOP_WORDS_SQL = kept_token_ctes(source=f"({_SNAPSHOT})") + f"""
, c AS ({_TOP100}), w AS ({_WORK_TOP100})
SELECT 'corpus' AS level, CAST(NULL AS VARCHAR) AS work, rank, word, cnt FROM c
UNION ALL SELECT 'work', work, rank, word, cnt FROM w
"""

SNAPSHOT_CHANGE_FEED_SQL = """
WITH dated AS (SELECT *, CAST(timezone('UTC', arrived_at) AS DATE) AS day FROM corpus_lines),
days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT DISTINCT day FROM dated)),
upto AS (SELECT d.day AS as_of, d.next_day, l.* EXCLUDE (day) FROM days d JOIN dated l ON l.day <= d.day),
newest AS (SELECT as_of, path, max(mtime) AS mtime FROM upto GROUP BY as_of, path),
snap AS (
  SELECT as_of, next_day, path, byte_pos, mtime, min(arrived_at) AS arrived_at,
         arg_max_null(line, (epoch_us(arrived_at), line IS NOT NULL, coalesce(line, ''))) AS line
  FROM upto JOIN newest USING (as_of, path, mtime) GROUP BY ALL),
was AS (SELECT next_day AS as_of, path, byte_pos, mtime, line FROM snap WHERE next_day IS NOT NULL)
SELECT as_of AS arrival_day, path, byte_pos,
       CASE WHEN w.mtime IS NULL THEN 'insert' WHEN n.mtime IS NULL THEN 'delete' ELSE 'update' END AS change,
       n.mtime, n.arrived_at, n.line
FROM snap n FULL JOIN was w USING (as_of, path, byte_pos)
WHERE n.mtime IS DISTINCT FROM w.mtime OR n.line IS DISTINCT FROM w.line
"""

# --- passages and speeches ---------------------------------------------------

_SHARED_RUNS = rf"""
snap AS ({_SNAPSHOT}),
text_lines AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS work, byte_pos, mtime, line,
         row_number() OVER (PARTITION BY path ORDER BY byte_pos) AS i
  FROM snap WHERE NOT regexp_full_match(line, '[\t\n\x0B\f\r\x{{85}}\p{{Z}}]*')
    AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')),
same_lines AS (
  SELECT a.path AS path_a, a.i AS i_a, a.byte_pos AS byte_a, a.mtime AS mtime_a,
         b.path AS path_b, b.i AS i_b, b.byte_pos AS byte_b, b.mtime AS mtime_b
  FROM text_lines a JOIN text_lines b ON a.line = b.line AND a.path < b.path AND a.work <> b.work),
in_runs AS (
  SELECT *, i_a - row_number() OVER (PARTITION BY path_a, path_b, i_a - i_b ORDER BY i_a) AS run FROM same_lines),
long_runs AS (
  SELECT *, count(*) OVER (PARTITION BY path_a, path_b, i_a - i_b, run) AS n FROM in_runs)
"""

REUSED_PASSAGES_SQL = f"""
WITH {_SHARED_RUNS}
SELECT path_a, min(byte_a) AS start_a, path_b, min(byte_b) AS start_b, CAST(count(*) AS BIGINT) AS lines
FROM long_runs WHERE n >= 3 GROUP BY path_a, path_b, i_a - i_b, run
"""

_SPEECHES = f"""
SELECT *, last_value(opens IGNORE NULLS) OVER (PARTITION BY path ORDER BY byte_pos) AS speaker
FROM (SELECT *, nullif(regexp_extract(
        CASE WHEN byte_pos = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
        '^(\\p{{Lu}}{{2,}})\\.( |$)', 1), '') AS opens
      FROM ({_SNAPSHOT}))
"""

SPEAKER_TOP_WORDS_SQL = kept_token_ctes(
    source=f"""(SELECT path, mtime, arrived_at, byte_pos, CASE WHEN opens IS NULL THEN line
                ELSE substr(line, strpos(line, opens) + length(opens) + 1) END AS line FROM ({_SPEECHES}))"""
) + f"""
, c AS (SELECT k.work, s.speaker, k.word, CAST(count(*) AS BIGINT) AS cnt
        FROM kept k JOIN ({_SPEECHES}) s ON s.path = k.path AND s.byte_pos = k.byte_pos
        WHERE s.speaker IS NOT NULL GROUP BY ALL)
SELECT work, speaker, rank, word, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY work, speaker ORDER BY cnt DESC, word) AS BIGINT) AS rank FROM c)
WHERE rank <= 100
"""

SPEAKER_EXCHANGES_SQL = f"""
WITH o AS (SELECT regexp_extract(path, '[^/]*$') AS work, opens AS speaker,
                  lead(opens) OVER (PARTITION BY path ORDER BY byte_pos) AS answered_by
           FROM ({_SPEECHES}) WHERE opens IS NOT NULL AND NOT regexp_matches(path, '(^|/)[_.][^/]*$'))
SELECT work, speaker, answered_by, CAST(count(*) AS BIGINT) AS exchanges
FROM o WHERE speaker <> answered_by GROUP BY ALL
"""

RANKED_WORK_SEARCH_SQL = KEPT_TOKENS_CTES + """
, listing AS (SELECT word, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM corpus_counts),
asked AS (SELECT CASE WHEN pos IN (10, 100, 1000) THEN 1 ELSE 2 END AS search, word
          FROM listing WHERE pos IN (10, 100, 1000, 200, 2000)),
lengths AS (SELECT work, sum(cnt) AS len FROM work_counts GROUP BY work),
totals AS (SELECT count(*) AS n, avg(len) AS mean FROM lengths),
holders AS (SELECT word, count(*) AS df FROM work_counts GROUP BY word),
scores AS (
  SELECT a.search, c.work, sum(ln(1 + (t.n - h.df + 0.5) / (h.df + 0.5))
           * c.cnt * 2.2 / (c.cnt + 1.2 * (0.25 + 0.75 * l.len / t.mean))) AS score
  FROM asked a JOIN work_counts c USING (word) JOIN holders h USING (word) JOIN lengths l USING (work), totals t
  GROUP BY a.search, c.work)
SELECT CAST(search AS BIGINT) AS search, rank, work, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, work) AS BIGINT) AS rank FROM scores)
WHERE rank <= 100
"""

# --- input checks -----------------------------------------------------------

STOP_LIST_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT list_name, line_no, word FROM stop_lists),
f AS (
  SELECT list_name, line_no, word, list_filter([
    CASE WHEN contains(word, chr(65279)) THEN 'bom' END,
    CASE WHEN word = '' THEN 'empty' END,
    CASE WHEN line_no = max(line_no) OVER (PARTITION BY list_name) THEN 'last_line' END,
    CASE WHEN row_number() OVER (PARTITION BY list_name, word ORDER BY line_no) > 1 THEN 'repeat' END,
    CASE WHEN regexp_matches(word, '^[ \\t]|[ \\t]$') THEN 'space' END,
    CASE WHEN word <> lower(word) THEN 'upper' END], lambda x: x IS NOT NULL) AS issues
  FROM r)
SELECT list_name, line_no, word, issues FROM f WHERE len(issues) > 0
"""

STOP_WORD_SET_SQL = """
WITH r AS (SELECT DISTINCT list_name, line_no, word FROM stop_lists),
m AS (SELECT list_name, max(line_no) AS last FROM r GROUP BY list_name)
SELECT r.list_name, r.word, bool_or(r.line_no <> m.last) AS in_parity_set
FROM r JOIN m USING (list_name) WHERE r.word <> '' GROUP BY r.list_name, r.word
"""

SKIP_PATTERN_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY f, l) AS BIGINT) AS seq, pattern FROM (
  SELECT pattern, min(pattern_file) AS f0, arg_min(pattern_file, (pattern_file, line_no)) AS f,
         arg_min(line_no, (pattern_file, line_no)) AS l
  FROM skip_patterns WHERE pattern_file <> 'broken.txt' AND pattern <> '' GROUP BY pattern)
"""

QUARANTINE_CORPUS_LINES_SQL = """
SELECT path, mtime, arrived_at, byte_pos, line,
       CASE WHEN line IS NULL THEN 'null_line' ELSE 'bad_bytes' END AS reason
FROM corpus_lines WHERE line IS NULL OR contains(line, chr(65533))
"""

WORKS_CATALOG_CHECK_SQL = """
WITH w AS (SELECT regexp_extract(path, '[^/]*$') AS work, CAST(count(*) AS BIGINT) AS lines
           FROM corpus_lines GROUP BY 1)
SELECT work, 'not_in_catalog' AS issue, lines FROM w WHERE work NOT IN (SELECT work_name FROM works)
UNION ALL
SELECT work_name, 'no_text', CAST(0 AS BIGINT) FROM works WHERE work_name NOT IN (SELECT work FROM w)
"""

WORK_LINE_PROFILE_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS work, CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) AS null_lines,
       CAST(count(*) FILTER (WHERE regexp_full_match(line, '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]*')) AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE length(line) > 1000) AS BIGINT) AS long_lines,
       CAST(coalesce(max(length(line)), 0) AS BIGINT) AS max_chars,
       avg(length(line)) AS mean_chars
FROM corpus_lines GROUP BY 1
"""

SKIP_PATTERN_HITS_SQL = KEPT_TOKENS_CTES + """
, hits AS (
  SELECT s.seq + 1 AS seq, len(regexp_extract_all(s.s, p.pattern)) AS n
  FROM scrub s JOIN pats p ON p.seq = s.seq + 1)
SELECT CAST(p.seq AS BIGINT) AS seq, o.pattern, CAST(coalesce(sum(h.n), 0) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE h.n > 0) AS BIGINT) AS lines_hit
FROM pats p
JOIN (SELECT row_number() OVER (ORDER BY first_at) AS seq, pattern FROM (
        SELECT pattern, min(line_no) AS first_at FROM pat_rows WHERE pattern <> '' GROUP BY pattern)) o ON o.seq = p.seq
LEFT JOIN hits h ON h.seq = p.seq
GROUP BY p.seq, o.pattern
"""

STOP_WORD_HITS_SQL = KEPT_TOKENS_CTES + """
SELECT s.word, CAST(count(n.word) AS BIGINT) AS removed, strlen(s.word) < 3 AS also_short
FROM (SELECT DISTINCT word FROM stop_rows WHERE word <> '') s LEFT JOIN nonnum n ON n.word = s.word
GROUP BY s.word
"""

_FATES = """
, fates AS (
  SELECT t.work, t.word, CASE WHEN regexp_full_match(t.word, '[-+]?[0-9]*') THEN 'number'
                              WHEN list_contains(stops.words, t.word) THEN 'stop'
                              WHEN strlen(t.word) < 3 THEN 'short' ELSE 'kept' END AS fate
  FROM toks t, stops)
"""

DROPPED_TOKEN_SUMMARY_SQL = KEPT_TOKENS_CTES + _FATES + """
SELECT work, fate, CAST(count(*) AS BIGINT) AS tokens, CAST(count(DISTINCT word) AS BIGINT) AS distinct_tokens
FROM fates GROUP BY work, fate
UNION ALL
SELECT NULL, fate, CAST(count(*) AS BIGINT), CAST(count(DISTINCT word) AS BIGINT) FROM fates GROUP BY fate
"""

CORPUS_TOKEN_SUMMARY_SQL = KEPT_TOKENS_CTES + _FATES + """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM kept_rows) AS input_rows,
  (SELECT CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) FROM kept_rows) AS null_lines,
  (SELECT CAST(coalesce(sum(strlen(line)), 0) AS BIGINT) FROM kept_rows) AS text_bytes,
  (SELECT CAST(count(*) AS BIGINT) FROM toks) AS tokens,
  (SELECT CAST(count(*) AS BIGINT) FROM nonnum) AS input_words,
  (SELECT CAST(count(*) AS BIGINT) FROM kept) AS kept,
  (SELECT CAST(count(*) FILTER (WHERE length(word) < 3) AS BIGINT) FROM kept) AS kept_under_3_chars,
  (SELECT CAST(count(*) AS BIGINT) FROM corpus_counts) AS distinct_words,
  (SELECT CAST(count(*) AS BIGINT) FROM work_counts) AS distinct_work_words,
  (SELECT CAST(count(DISTINCT work) AS BIGINT) FROM work_counts) AS works
"""

# --- vocabulary -------------------------------------------------------------

_DF = """
, df AS (SELECT word, CAST(count(*) AS BIGINT) AS works, CAST(sum(cnt) AS BIGINT) AS cnt,
                count(*) / (SELECT count(DISTINCT work) FROM work_counts) AS work_share
         FROM work_counts GROUP BY word)
"""

WORD_DOCUMENT_FREQUENCY_SQL = KEPT_TOKENS_CTES + _DF + "SELECT word, works, cnt, work_share FROM df"

STOP_WORD_CANDIDATES_SQL = KEPT_TOKENS_CTES + _DF + """
SELECT CAST(row_number() OVER (ORDER BY work_share DESC, cnt DESC, word) AS BIGINT) AS rank, word, works, cnt, work_share
FROM df WHERE work_share >= 0.5 AND cnt >= 0.001 * (SELECT count(*) FROM kept)
"""

CORPUS_HAPAX_WORDS_SQL = KEPT_TOKENS_CTES + """
SELECT k.word, k.work, k.path, k.mtime, k.byte_pos FROM kept k JOIN corpus_counts c ON c.word = k.word AND c.cnt = 1
"""

WORK_VOCABULARY_STATS_SQL = KEPT_TOKENS_CTES + """
SELECT work, CAST(sum(cnt) AS BIGINT) AS kept, CAST(count(*) AS BIGINT) AS distinct_words,
       CAST(count(*) FILTER (WHERE cnt = 1) AS BIGINT) AS hapax, count(*) / sum(cnt) AS type_token_ratio,
       sum(cnt * length(word)) / sum(cnt) AS mean_word_chars
FROM work_counts GROUP BY work
"""

WORDS_UNIQUE_TO_WORK_SQL = KEPT_TOKENS_CTES + """
, p AS (SELECT min(work) AS work, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM work_counts GROUP BY word HAVING count(*) = 1)
SELECT work, rank, word, cnt FROM (
  SELECT work, CAST(row_number() OVER (PARTITION BY work ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt FROM p)
WHERE rank <= 20
"""

WORD_LENGTH_DISTRIBUTION_SQL = KEPT_TOKENS_CTES + """
SELECT CAST(length(word) AS BIGINT) AS chars, CAST(sum(cnt) AS BIGINT) AS tokens, CAST(count(*) AS BIGINT) AS distinct_words,
       CAST(min(strlen(word)) AS BIGINT) AS min_bytes, CAST(max(strlen(word)) AS BIGINT) AS max_bytes
FROM corpus_counts GROUP BY 1
"""

ZIPF_SLOPE_BY_WORK_SQL = KEPT_TOKENS_CTES + """
, r AS (SELECT work, ln(row_number() OVER (PARTITION BY work ORDER BY cnt DESC, word)) AS x, ln(cnt) AS y FROM work_counts)
SELECT work, CAST(count(*) AS BIGINT) AS words, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) = 0 THEN 1.0 ELSE regr_r2(y, x) END AS r2
FROM r GROUP BY work HAVING count(*) >= 2
"""

WORK_TOP_WORDS_WITH_TIES_SQL = KEPT_TOKENS_CTES + """
SELECT work, word, rank, cnt FROM (
  SELECT work, word, CAST(rank() OVER (PARTITION BY work ORDER BY cnt DESC) AS BIGINT) AS rank, cnt FROM work_counts)
WHERE rank <= 100
"""

WORD_LOOKUP_COUNTS_SQL = KEPT_TOKENS_CTES + f"""
, t AS ({_TOP100}),
q AS (SELECT DISTINCT lower(trim(word)) AS word FROM (
        SELECT word FROM t WHERE rank IN (1, 10, 100) UNION ALL SELECT 'zzzq'))
SELECT q.word, CAST(coalesce(sum(w.cnt), 0) AS BIGINT) AS cnt, CAST(count(w.work) AS BIGINT) AS works,
       arg_min(w.work, (-w.cnt, w.work)) AS top_work
FROM q LEFT JOIN work_counts w ON w.word = q.word GROUP BY q.word
"""

WORD_CONCORDANCE_SQL = KEPT_TOKENS_CTES + f"""
SELECT k.work, k.path, k.mtime, k.byte_pos, k.token_no, r.line
FROM kept k JOIN rows r ON r.rid = k.rid
WHERE k.word = (SELECT word FROM ({_TOP100}) WHERE rank = 1)
"""

_CATALOG_LANG = "lower(regexp_replace(lang, '^[\\s\\x{FEFF}\\p{Z}]+|[\\s\\x{FEFF}\\p{Z}]+$', '', 'g'))"

LANGUAGE_TOP_WORDS_SQL = KEPT_TOKENS_CTES + f"""
, l AS (SELECT coalesce({_CATALOG_LANG.replace('lang', 'w.lang', 1)}, 'unknown') AS lang, c.word, c.cnt
        FROM work_counts c LEFT JOIN works w ON w.work_name = c.work),
g AS (SELECT lang, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM l GROUP BY lang, word)
SELECT lang, rank, word, cnt FROM (
  SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt FROM g)
WHERE rank <= 20
"""

GENRE_TOP_WORDS_SQL = KEPT_TOKENS_CTES + """
, g AS (SELECT w.genre, c.word, CAST(sum(c.cnt) AS BIGINT) AS cnt
        FROM work_counts c JOIN works w ON w.work_name = c.work WHERE w.genre IS NOT NULL GROUP BY w.genre, c.word),
tot AS (SELECT genre, sum(cnt) AS total FROM g GROUP BY genre)
SELECT genre, rank, word, cnt, share FROM (
  SELECT g.genre, CAST(row_number() OVER (PARTITION BY g.genre ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt,
         cnt / total AS share
  FROM g JOIN tot USING (genre))
WHERE rank <= 20
"""

LANG_FROM_STOP_WORDS_SQL = KEPT_TOKENS_CTES + f"""
, lw AS (
  SELECT DISTINCT regexp_replace(word, '^[\\s\\x{{FEFF}}\\p{{Z}}]+|[\\s\\x{{FEFF}}\\p{{Z}}]+$', '', 'g') AS word,
         CASE list_name WHEN 'english.txt' THEN 'en' WHEN 'french.txt' THEN 'fr'
                        WHEN 'german.txt' THEN 'de' ELSE 'es' END AS lang,
         CASE list_name WHEN 'english.txt' THEN 0 WHEN 'french.txt' THEN 1
                        WHEN 'german.txt' THEN 2 ELSE 3 END AS lang_order
  FROM stop_lists WHERE list_name IN ('english.txt', 'french.txt', 'german.txt', 'spanish.txt')),
lwf AS (SELECT * FROM lw WHERE word <> ''),
ws AS (SELECT DISTINCT work FROM nonnum),
h AS (SELECT n.work, l.lang, l.lang_order, count(*) AS hits FROM nonnum n JOIN lwf l ON l.word = n.word
      GROUP BY n.work, l.lang, l.lang_order),
b AS (SELECT work, arg_min(lang, (-hits, lang_order)) AS lang, max(hits) AS hits FROM h GROUP BY work),
cat AS (SELECT work_name, {_CATALOG_LANG} AS catalog_lang FROM works)
SELECT ws.work, b.lang AS guessed, CAST(coalesce(b.hits, 0) AS BIGINT) AS hits, cat.catalog_lang,
       b.lang = cat.catalog_lang AS agrees
FROM ws LEFT JOIN b USING (work) LEFT JOIN cat ON cat.work_name = ws.work
"""

DUPLICATE_LINES_ACROSS_WORKS_SQL = KEPT_TOKENS_CTES + """
SELECT line, CAST(count(DISTINCT work) AS BIGINT) AS works, CAST(count(*) AS BIGINT) AS occurrences,
       min(work) AS example_work
FROM kept_rows WHERE line IS NOT NULL AND NOT regexp_full_match(line, '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]*')
GROUP BY line HAVING count(DISTINCT work) >= 2
"""

_MONTH = "CAST(date_trunc('month', timezone('UTC', {x})) AS DATE)"

MONTHLY_TOP_WORDS_SQL = KEPT_TOKENS_CTES + f"""
, m AS (SELECT {_MONTH.format(x='arrived_at')} AS arrival_month, word, CAST(count(*) AS BIGINT) AS cnt
        FROM kept GROUP BY 1, 2)
SELECT arrival_month, rank, word, cnt FROM (
  SELECT arrival_month, CAST(row_number() OVER (PARTITION BY arrival_month ORDER BY cnt DESC, word) AS BIGINT) AS rank,
         word, cnt FROM m)
WHERE rank <= 20
"""

_FIRST_SEEN = """
, fs AS (SELECT word, min(arrived_at) AS first_arrived_at, arg_min(work, (arrived_at, work)) AS first_work
         FROM kept GROUP BY word)
"""

FIRST_SEEN_WORDS_SQL = KEPT_TOKENS_CTES + _FIRST_SEEN + "SELECT word, first_arrived_at, first_work FROM fs"

NEW_WORDS_PER_DAY_SQL = KEPT_TOKENS_CTES + _FIRST_SEEN + """
, d AS (SELECT CAST(timezone('UTC', first_arrived_at) AS DATE) AS arrival_day, CAST(count(*) AS BIGINT) AS new_words
        FROM fs GROUP BY 1)
SELECT arrival_day, new_words, CAST(sum(new_words) OVER (ORDER BY arrival_day) AS BIGINT) AS vocabulary FROM d
"""

MONTHLY_CORPUS_GROWTH_SQL = KEPT_TOKENS_CTES + _FIRST_SEEN + f"""
, v AS (SELECT {_MONTH.format(x='min(arrived_at)')} AS m FROM corpus_lines GROUP BY path, mtime),
months AS (SELECT DISTINCT {_MONTH.format(x='arrived_at')} AS m FROM corpus_lines)
SELECT months.m AS arrival_month,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.m = months.m) AS versions,
  (SELECT CAST(count(*) AS BIGINT) FROM corpus_lines c WHERE {_MONTH.format(x='c.arrived_at')} = months.m) AS input_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM kept k WHERE {_MONTH.format(x='k.arrived_at')} = months.m) AS kept,
  (SELECT CAST(count(*) AS BIGINT) FROM fs WHERE {_MONTH.format(x='fs.first_arrived_at')} = months.m) AS new_words
FROM months
"""

SLIDING_WEEK_TOP_WORDS_SQL = KEPT_TOKENS_CTES + """
, d AS (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, word, count(*) AS n FROM kept GROUP BY 1, 2),
w AS (SELECT (CAST(day AS TIMESTAMP) - to_days(CAST(i AS INTEGER))) AT TIME ZONE 'UTC' AS window_start, word, n
      FROM d, range(0, 7) r(i)),
g AS (SELECT window_start, word, CAST(sum(n) AS BIGINT) AS cnt FROM w GROUP BY 1, 2)
SELECT window_start, rank, word, cnt FROM (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS BIGINT) AS rank,
         word, cnt FROM g)
WHERE rank <= 10
"""

_BIGRAMS = """
, bg AS (SELECT a.word AS word1, b.word AS word2, count(*) AS cnt
         FROM kept a JOIN kept b ON a.rid = b.rid AND b.token_no = a.token_no + 1 GROUP BY 1, 2)
"""

CORPUS_TOP_BIGRAMS_SQL = KEPT_TOKENS_CTES + _BIGRAMS + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word1, word2) AS BIGINT) AS rank, word1, word2, CAST(cnt AS BIGINT) AS cnt
FROM bg ORDER BY cnt DESC, word1, word2 LIMIT 100
"""

WORK_TOP_BIGRAMS_SQL = KEPT_TOKENS_CTES + """
, wb AS (SELECT a.work, a.word AS word1, b.word AS word2, CAST(count(*) AS BIGINT) AS cnt
         FROM kept a JOIN kept b ON a.rid = b.rid AND b.token_no = a.token_no + 1 GROUP BY 1, 2, 3)
SELECT work, rank, word1, word2, cnt FROM (
  SELECT work, CAST(row_number() OVER (PARTITION BY work ORDER BY cnt DESC, word1, word2) AS BIGINT) AS rank,
         word1, word2, cnt FROM wb)
WHERE rank <= 20
"""

CORPUS_COLLOCATIONS_SQL = KEPT_TOKENS_CTES + _BIGRAMS + """
, s AS (
  SELECT bg.word1, bg.word2, CAST(bg.cnt AS BIGINT) AS cnt,
         ln((bg.cnt / (SELECT sum(cnt) FROM bg)) /
            ((c1.cnt / (SELECT sum(cnt) FROM corpus_counts)) * (c2.cnt / (SELECT sum(cnt) FROM corpus_counts)))) AS pmi
  FROM bg JOIN corpus_counts c1 ON c1.word = bg.word1 JOIN corpus_counts c2 ON c2.word = bg.word2
  WHERE bg.cnt >= 20)
SELECT CAST(row_number() OVER (ORDER BY pmi DESC, cnt DESC, word1, word2) AS BIGINT) AS rank, word1, word2, cnt, pmi
FROM s ORDER BY pmi DESC, cnt DESC, word1, word2 LIMIT 100
"""

WORK_TFIDF_TOP_TERMS_SQL = KEPT_TOKENS_CTES + """
, n AS (SELECT count(DISTINCT work) AS n FROM work_counts),
df AS (SELECT word, count(*) AS df FROM work_counts GROUP BY word),
tot AS (SELECT work, sum(cnt) AS total FROM work_counts GROUP BY work),
wt AS (SELECT c.work, c.word, (c.cnt / tot.total) * ln(n.n / df.df) AS weight
       FROM work_counts c JOIN df USING (word) JOIN tot USING (work) CROSS JOIN n)
SELECT work, rank, word, weight FROM (
  SELECT work, CAST(row_number() OVER (PARTITION BY work ORDER BY weight DESC, word) AS BIGINT) AS rank, word, weight FROM wt)
WHERE rank <= 20
"""

WORK_SIMILARITY_TOP_SQL = KEPT_TOKENS_CTES + """
, norms AS (SELECT work, sqrt(sum(cnt * cnt)) AS norm FROM work_counts GROUP BY work),
dots AS (SELECT a.work AS a, b.work AS b, sum(a.cnt * b.cnt) AS dot
         FROM work_counts a JOIN work_counts b ON a.word = b.word AND a.work <> b.work GROUP BY 1, 2),
sim AS (SELECT x.work AS a, y.work AS b, coalesce(d.dot, 0) / (x.norm * y.norm) AS similarity
        FROM norms x JOIN norms y ON x.work <> y.work LEFT JOIN dots d ON d.a = x.work AND d.b = y.work)
SELECT a AS work, rank, b AS other_work, similarity FROM (
  SELECT a, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS BIGINT) AS rank, b, similarity FROM sim)
WHERE rank <= 10
"""

_GENRE_MODEL = """
, lab AS (SELECT c.work, c.word, c.cnt, w.genre FROM work_counts c JOIN works w ON w.work_name = c.work),
tr AS (SELECT * FROM lab WHERE genre IS NOT NULL),
gw AS (SELECT genre, count(DISTINCT work) AS n FROM tr GROUP BY genre),
ntr AS (SELECT count(DISTINCT work) AS n FROM tr),
vocab AS (SELECT DISTINCT word FROM tr),
vs AS (SELECT count(*) AS v FROM vocab),
gt AS (SELECT genre, sum(cnt) AS total FROM tr GROUP BY genre),
gc AS (SELECT genre, word, sum(cnt) AS g_cnt FROM tr GROUP BY genre, word)
"""

_BEST = """
, ranked AS (SELECT work, genre, score, row_number() OVER (PARTITION BY work ORDER BY score DESC, genre) AS r FROM sc),
best AS (SELECT work, max(genre) FILTER (WHERE r = 1) AS predicted,
                max(score) FILTER (WHERE r = 1) - max(score) FILTER (WHERE r = 2) AS margin
         FROM ranked GROUP BY work)
"""

GENRE_NAIVE_BAYES_SQL = KEPT_TOKENS_CTES + _GENRE_MODEL + """
, te AS (SELECT * FROM lab WHERE genre IS NULL),
tw AS (SELECT DISTINCT work FROM te),
sums AS (
  SELECT te.work, g.genre, sum(te.cnt * ln((coalesce(gc.g_cnt, 0) + 1) / (gt.total + vs.v))) AS s
  FROM te JOIN vocab USING (word) CROSS JOIN gw g JOIN gt ON gt.genre = g.genre CROSS JOIN vs
  LEFT JOIN gc ON gc.genre = g.genre AND gc.word = te.word
  GROUP BY 1, 2),
sc AS (SELECT tw.work, gw.genre, ln(gw.n / ntr.n) + coalesce(sums.s, 0) AS score
       FROM tw CROSS JOIN gw CROSS JOIN ntr LEFT JOIN sums ON sums.work = tw.work AND sums.genre = gw.genre)
""" + _BEST + "SELECT work, predicted, margin FROM best"

GENRE_LEAVE_ONE_OUT_SQL = KEPT_TOKENS_CTES + _GENRE_MODEL + """
, wdf AS (SELECT word, count(*) AS df FROM tr GROUP BY word),
tstats AS (SELECT tr.work, tr.genre, sum(cnt) AS t_total, count(*) FILTER (WHERE wdf.df = 1) AS private
           FROM tr JOIN wdf USING (word) GROUP BY 1, 2),
grid0 AS (SELECT t.work, t.genre AS own, g.genre,
                 g.n - CASE WHEN g.genre = t.genre THEN 1 ELSE 0 END AS n_g,
                 gt.total - CASE WHEN g.genre = t.genre THEN t.t_total ELSE 0 END AS tot,
                 vs.v - t.private AS vv
          FROM tstats t CROSS JOIN gw g JOIN gt ON gt.genre = g.genre CROSS JOIN vs),
grid AS (SELECT * FROM grid0 WHERE n_g > 0),
sums AS (
  SELECT grid.work, grid.genre,
         sum(tr.cnt * ln((coalesce(gc.g_cnt, 0) - CASE WHEN grid.genre = grid.own THEN tr.cnt ELSE 0 END + 1)
                         / (grid.tot + grid.vv))) AS s
  FROM grid JOIN tr ON tr.work = grid.work JOIN wdf ON wdf.word = tr.word AND wdf.df >= 2
  LEFT JOIN gc ON gc.genre = grid.genre AND gc.word = tr.word
  GROUP BY 1, 2),
sc AS (SELECT grid.work, grid.genre, ln(grid.n_g / (ntr.n - 1)) + coalesce(sums.s, 0) AS score
       FROM grid CROSS JOIN ntr LEFT JOIN sums ON sums.work = grid.work AND sums.genre = grid.genre)
""" + _BEST + """
SELECT t.work, t.genre, b.predicted, b.predicted = t.genre AS correct
FROM (SELECT DISTINCT work, genre FROM tr) t LEFT JOIN best b USING (work)
"""

# Final tables of the streaming jobs: each equals a batch aggregate of the kept words.
REPRINT_FREE_COUNT_RUN_SQL = kept_token_ctes(source=f"({_SNAPSHOT})") + f"""
, {_SHARED_RUNS},
gone AS (
  SELECT DISTINCT CASE WHEN (mtime_a, path_a) < (mtime_b, path_b) THEN path_b ELSE path_a END AS path,
         CASE WHEN (mtime_a, path_a) < (mtime_b, path_b) THEN byte_b ELSE byte_a END AS byte_pos
  FROM long_runs WHERE n >= 3),
words AS (SELECT rid, count(*) AS n FROM kept GROUP BY rid)
SELECT r.work, count(*) AS lines, count(g.path) AS reprinted, CAST(coalesce(sum(w.n), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(w.n) FILTER (WHERE g.path IS NULL), 0) AS BIGINT) AS kept_own
FROM kept_rows r LEFT JOIN gone g USING (path, byte_pos) LEFT JOIN words w USING (rid) GROUP BY r.work
"""

# --- saved and accounted runs -------------------------------------------------

SAVED_COUNTS_REPORT_SQL = KEPT_TOKENS_CTES + """
, c AS (SELECT CAST(NULL AS VARCHAR) AS work, word, cnt FROM corpus_counts UNION ALL SELECT work, word, cnt FROM work_counts)
SELECT work, rank, word, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY work ORDER BY cnt DESC, word) AS BIGINT) AS rank FROM c)
WHERE rank <= 250
"""

_RANKED_RUN = """
SELECT work, word, cnt, rank() OVER (PARTITION BY work ORDER BY cnt DESC) AS rank FROM (
  SELECT CAST(NULL AS VARCHAR) AS work, word, cnt FROM corpus_counts UNION ALL SELECT work, word, cnt FROM work_counts)
"""

COMPARE_COUNT_RUNS_SQL = f"""
WITH o AS ({KEPT_TOKENS_CTES}{_RANKED_RUN}),
n AS ({kept_token_ctes(skip_files=("legacy.txt",), stop_lists=("english.txt",), drop_last_line=True)}{_RANKED_RUN})
SELECT coalesce(o.work, n.work) AS work, coalesce(o.word, n.word) AS word, coalesce(o.cnt, 0) AS old_cnt,
       coalesce(n.cnt, 0) AS new_cnt, o.rank AS old_rank, n.rank AS new_rank
FROM o FULL JOIN n ON o.work IS NOT DISTINCT FROM n.work AND o.word = n.word
WHERE coalesce(o.cnt, 0) <> coalesce(n.cnt, 0)
"""

QUARANTINED_COUNT_RUN_SQL = kept_token_ctes(source="(SELECT * FROM corpus_lines WHERE NOT contains(line, chr(65533)))") + """
, r AS (
  SELECT regexp_extract(path, '[^/]*$') AS work, count(*) AS input_rows, count(*) FILTER (WHERE line IS NULL) AS null_rows,
         count(*) FILTER (WHERE contains(line, chr(65533))) AS bad_byte_rows
  FROM corpus_lines GROUP BY 1),
k AS (SELECT work, sum(cnt) AS kept, count(*) AS distinct_words FROM work_counts GROUP BY work)
SELECT r.work, input_rows, null_rows, bad_byte_rows, input_rows - null_rows - bad_byte_rows AS clean_rows,
       CAST(coalesce(kept, 0) AS BIGINT) AS kept, coalesce(distinct_words, 0) AS distinct_words
FROM r LEFT JOIN k ON k.work = r.work
"""

STOP_LIST_COVERAGE_SQL = KEPT_TOKENS_CTES + f"""
, t AS (SELECT work, word, count(*) AS n FROM nonnum GROUP BY work, word),
lists AS (SELECT DISTINCT list_name, word FROM stop_lists),
per AS (
  SELECT t.work, l.list_name, sum(t.n) AS tokens, coalesce(sum(t.n) FILTER (WHERE s.word IS NOT NULL), 0) AS removed
  FROM t CROSS JOIN (SELECT DISTINCT list_name FROM lists) l
  LEFT JOIN lists s ON s.list_name = l.list_name AND s.word = t.word GROUP BY ALL)
SELECT p.work, list_name, coalesce({_CATALOG_LANG.replace('lang', 'w.lang', 1)}, 'unknown') AS lang,
       CAST(tokens AS BIGINT) AS tokens, CAST(removed AS BIGINT) AS removed, removed / tokens AS share
FROM per p LEFT JOIN works w ON w.work_name = p.work
"""

STREAMING_WORD_COUNTS_SQL = KEPT_TOKENS_CTES + "SELECT word, cnt FROM corpus_counts"

STREAMING_WORK_WORD_COUNTS_SQL = KEPT_TOKENS_CTES + """
SELECT work, word, CAST(count(*) AS BIGINT) AS cnt, max(arrived_at) AS last_arrived_at FROM kept GROUP BY work, word
"""

DAILY_ARRIVAL_WORD_COUNTS_SQL = KEPT_TOKENS_CTES + """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day, word, CAST(count(*) AS BIGINT) AS cnt
FROM kept GROUP BY 1, 2
"""

LISTING_ROUND_TRIP_SQL = KEPT_TOKENS_CTES + """
SELECT CAST(NULL AS VARCHAR) AS work, word, cnt FROM corpus_counts
UNION ALL SELECT work, word, cnt FROM work_counts
"""

STREAM_RESULTS = {
}

_DOCUMENT_KEPT = r"""
WITH lines AS (
  SELECT source, unnest(regexp_split_to_array(text, '\r\n?|\n')) AS line FROM documents),
toks AS (
  SELECT source, unnest(regexp_extract_all(
    regexp_replace(lower(line), '[[:punct:]]', ' ', 'g'), '[^ \t\n\r\f]+')) AS word FROM lines),
kept AS (
  SELECT * FROM toks WHERE NOT regexp_full_match(word, '[-+]?[0-9]*') AND strlen(word) >= 3 AND word NOT IN (
    'the', 'of', 'and', 'that', 'for', 'was', 'with', 'this', 'are', 'que', 'des', 'die', 'der', 'und'))
"""

DOCUMENT_TOP_WORDS_SQL = _DOCUMENT_KEPT + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt
FROM (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM kept GROUP BY word) ORDER BY cnt DESC, word LIMIT 100
"""

DOCUMENT_SOURCE_TOP_WORDS_SQL = _DOCUMENT_KEPT + """
SELECT source, rank, word, cnt FROM (
  SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt
  FROM (SELECT source, word, CAST(count(*) AS BIGINT) AS cnt FROM kept GROUP BY source, word))
WHERE rank <= 100
"""

# Query name -> SQL, for every query whose result DuckDB can state.
BY_QUERY = {
    "kept_tokens": KEPT_TOKENS_SQL,
    "ranked_work_search": RANKED_WORK_SEARCH_SQL,
    "snapshot_change_feed": SNAPSHOT_CHANGE_FEED_SQL,
    "stop_list_coverage": STOP_LIST_COVERAGE_SQL,
    "speaker_top_words": SPEAKER_TOP_WORDS_SQL,
    "speaker_exchanges": SPEAKER_EXCHANGES_SQL,
    "word_document_frequency": WORD_DOCUMENT_FREQUENCY_SQL,
    "stop_word_candidates": STOP_WORD_CANDIDATES_SQL,
    "corpus_hapax_words": CORPUS_HAPAX_WORDS_SQL,
    "work_vocabulary_stats": WORK_VOCABULARY_STATS_SQL,
    "words_unique_to_work": WORDS_UNIQUE_TO_WORK_SQL,
    "word_length_distribution": WORD_LENGTH_DISTRIBUTION_SQL,
    "zipf_slope_by_work": ZIPF_SLOPE_BY_WORK_SQL,
    "work_top_words_with_ties": WORK_TOP_WORDS_WITH_TIES_SQL,
    "word_lookup_counts": WORD_LOOKUP_COUNTS_SQL,
    "word_concordance": WORD_CONCORDANCE_SQL,
    "language_top_words": LANGUAGE_TOP_WORDS_SQL,
    "genre_top_words": GENRE_TOP_WORDS_SQL,
    "lang_from_stop_words": LANG_FROM_STOP_WORDS_SQL,
    "duplicate_lines_across_works": DUPLICATE_LINES_ACROSS_WORKS_SQL,
    "monthly_top_words": MONTHLY_TOP_WORDS_SQL,
    "first_seen_words": FIRST_SEEN_WORDS_SQL,
    "new_words_per_day": NEW_WORDS_PER_DAY_SQL,
    "monthly_corpus_growth": MONTHLY_CORPUS_GROWTH_SQL,
    "sliding_week_top_words": SLIDING_WEEK_TOP_WORDS_SQL,
    "corpus_top_bigrams": CORPUS_TOP_BIGRAMS_SQL,
    "corpus_collocations": CORPUS_COLLOCATIONS_SQL,
    "work_top_bigrams": WORK_TOP_BIGRAMS_SQL,
    "document_top_words": DOCUMENT_TOP_WORDS_SQL,
    "document_source_top_words": DOCUMENT_SOURCE_TOP_WORDS_SQL,
}
