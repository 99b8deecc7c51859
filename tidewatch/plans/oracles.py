"""DuckDB statements of what the queries return.

Each constant states one query's result in SQL over the raw tables (``tweets``,
``stop_lines``, ``watch_terms``, ``stream_messages``), written independently of the Spark plans
so the tests can compare the two.  The shared fragments below restate the
token and time rules once:

* tokens: ``string_split(text, ' ')``, empty tokens kept;
* stop key: lower-cased, stripped of U+0000..U+0020 at both ends;
* UTF-16 length: code points plus code points above U+FFFF;
* written time: weekday dropped, 'Mon d HH:MM:SS +zzzz yyyy' parsed twice,
  once with the offset (instant, in UTC) and once without (wall clock).
"""

from __future__ import annotations

# -- shared fragments -----------------------------------------------------------------

_EDGE_RE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_SUPPLEMENTARY_RE = r"'[\x{10000}-\x{10FFFF}]'"
_WRITTEN_RE = r"'^[A-Za-z]{3} ([A-Za-z]{3} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$'"
_DUMP_RE = r"'(^|/)Twitter-Day([0-9]+)\.json$'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGE_RE}, '', 'g')"


def _utf16_len(expr: str) -> str:
    return f"(length({expr}) + len(regexp_extract_all({expr}, {_SUPPLEMENTARY_RE})))"


def _not_stop(expr: str) -> str:
    return f"NOT list_contains(sw, lower({_strip(expr)}))"


def _noise_free(w: str) -> str:
    return (
        f"({_not_stop(w)} AND {_utf16_len(w)} >= 2 AND NOT starts_with({w}, '&') "
        f"AND NOT contains({w}, ''''))"
    )


def _is_hashtag(w: str) -> str:
    return f"(starts_with({w}, '#') AND {_utf16_len(w)} > 3 AND NOT contains({w}, 'https://') AND {_not_stop(w)})"


def _words(text: str) -> str:
    body = f"rtrim(lower({text}), ' ')"
    keep = f"lambda w: NOT (list_contains(sw, {_strip('w')}) OR starts_with(w, 'http://') OR contains(w, 'https://'))"
    return (
        f"(CASE WHEN {text} IS NULL OR ({body} = '' AND lower({text}) <> '') THEN []::VARCHAR[] "
        f"ELSE list_filter(string_split({body}, ' '), {keep}) END)"
    )


def _hashtags(text: str) -> str:
    return f"coalesce(list_filter(string_split({text}, ' '), lambda h: {_is_hashtag('h')}), []::VARCHAR[])"


def _matches(words: str, keyword: str) -> str:
    return f"len(list_filter({words}, lambda x: contains(x, lower('{keyword}'))))"


def _hour_slots(hour: str, weight: str | None = None) -> str:
    if weight is None:
        slots = [f"count(*) FILTER (WHERE {hour} = {h})" for h in range(24)]
    else:
        slots = [f"coalesce(sum({weight}) FILTER (WHERE {hour} = {h}), 0)::BIGINT" for h in range(24)]
    return "[" + ", ".join(slots) + "]"


_STOP = f"""stop AS (
    SELECT DISTINCT lower({_strip('line')}) AS word FROM stop_lines WHERE list_name = 'english'
),
stopl AS (SELECT list(word) AS sw FROM stop)"""


def _parsed_posts(source: str, name: str = "posts") -> str:
    """CTEs adding ts, local_ts, country and batch to the rows of ``source``."""
    return f"""{name}_parts AS (
    SELECT t.*,
           regexp_extract(created_at, {_WRITTEN_RE}, 1) AS _b,
           regexp_extract(created_at, {_WRITTEN_RE}, 2) AS _z,
           regexp_extract(created_at, {_WRITTEN_RE}, 3) AS _y
    FROM {source} t
),
{name}_parsed AS (
    SELECT *, timezone('UTC', try_strptime(_b || ' ' || _z || ' ' || _y, '%b %d %H:%M:%S %z %Y')) AS ts
    FROM {name}_parts
),
{name} AS (
    SELECT *,
           CASE WHEN ts IS NOT NULL THEN try_strptime(_b || ' ' || _y, '%b %d %H:%M:%S %Y') END AS local_ts,
           place.country AS country,
           CASE WHEN regexp_extract(source_file, {_DUMP_RE}, 2) <> ''
                THEN 'Day' || regexp_extract(source_file, {_DUMP_RE}, 2) END AS batch
    FROM {name}_parsed
)"""


_POSTS = _parsed_posts("tweets")

_DAY_LABEL = "upper(strftime(local_ts, '%A %B'))"

# Token occurrences of every tweets row that pass the word-count noise rules.
_NOISE_FREE_TOKENS = f"""toks AS (
    SELECT p.*, unnest(string_split(p.text, ' ')) AS word FROM posts p
),
clean AS (
    SELECT toks.* FROM toks, stopl WHERE {_noise_free('word')}
)"""

# Hashtag occurrences of every tweets row.
_HASHTAG_OCC = f"""occ_all AS (
    SELECT p.*, unnest({_hashtags('p.text')}) AS hashtag FROM posts p, stopl
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# -- queries --------------------------------------------------------------------------

TOP_WORDS_SQL = _with(_STOP, _POSTS, _NOISE_FREE_TOKENS) + """
SELECT word, count(*) AS count FROM clean WHERE hour(local_ts) BETWEEN 0 AND 23
GROUP BY word ORDER BY count DESC, word LIMIT 10"""

WORD_COUNTS_SQL = _with(_STOP, _POSTS, _NOISE_FREE_TOKENS) + """
SELECT word, count(*) AS count FROM clean GROUP BY word"""

TOP_K_WORDS_SQL = WORD_COUNTS_SQL + " ORDER BY count DESC, word LIMIT 10"

TOP_MENTIONS_SQL = _with(_STOP, _POSTS, _NOISE_FREE_TOKENS) + """
SELECT word AS mention, count(*) AS count FROM clean WHERE starts_with(word, '@')
GROUP BY word ORDER BY count DESC, mention LIMIT 10"""

TOP_HASHTAGS_IN_HOURS_SQL = _with(_STOP, _POSTS, _NOISE_FREE_TOKENS) + """
SELECT word AS hashtag, count(*) AS count FROM clean
WHERE hour(local_ts) BETWEEN 0 AND 23 AND starts_with(word, '#')
GROUP BY word ORDER BY count DESC, hashtag LIMIT 10"""

HASHTAG_COUNTS_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """
SELECT hashtag, count(*) AS count FROM occ_all GROUP BY hashtag"""

COUNTRY_COUNTS_SQL = """
SELECT place.country AS country, count(*) AS count FROM tweets GROUP BY 1"""

HASHTAG_DAY_COUNTS_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + f"""
SELECT hashtag, {_DAY_LABEL} AS day_label, count(*) AS count FROM occ_all
WHERE ts IS NOT NULL GROUP BY 1, 2 ORDER BY count DESC, hashtag, day_label"""

HASHTAG_HOUR_COUNTS_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + f"""
SELECT hashtag, {_DAY_LABEL} AS day_label, hour(local_ts)::INTEGER AS hour, count(*) AS count
FROM occ_all WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_HISTOGRAM_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + f"""
SELECT hashtag, {_DAY_LABEL} AS day_label, {_hour_slots('hour(local_ts)')} AS hours
FROM occ_all WHERE ts IS NOT NULL GROUP BY 1, 2"""

HASHTAG_TIMELINE_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """
SELECT ts, count(*) AS count FROM occ_all WHERE ts IS NOT NULL AND hashtag = '#Zelvora'
GROUP BY ts ORDER BY ts DESC"""

FIRST_LAST_SEEN_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """
SELECT hashtag, min(ts) AS first_seen, max(ts) AS last_seen FROM occ_all
WHERE ts IS NOT NULL GROUP BY hashtag"""

SORT_BY_COUNT_SQL = COUNTRY_COUNTS_SQL + " ORDER BY count DESC, country NULLS LAST"

SORT_BY_KEY_SQL = HASHTAG_COUNTS_SQL + " ORDER BY hashtag"

TOP_K_PER_BATCH_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """,
counts AS (SELECT batch, hashtag, count(*) AS count FROM occ_all WHERE batch IS NOT NULL GROUP BY 1, 2)
SELECT batch, rank::INTEGER AS rank, hashtag, count FROM (
    SELECT *, row_number() OVER (PARTITION BY batch ORDER BY count DESC, hashtag) AS rank FROM counts
) WHERE rank <= 10"""

TOP_EVENT_SPAN_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """
SELECT hashtag, count(*) AS count, min(ts) AS first_seen, max(ts) AS last_seen
FROM occ_all WHERE ts IS NOT NULL GROUP BY hashtag ORDER BY count DESC, hashtag LIMIT 1"""

TOP_EVENT_SPAN_IN_HOURS_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """
SELECT hashtag, count(*) FILTER (WHERE hour(local_ts) BETWEEN 8 AND 10) AS count,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM occ_all WHERE ts IS NOT NULL GROUP BY hashtag
HAVING count(*) FILTER (WHERE hour(local_ts) BETWEEN 8 AND 10) > 0
ORDER BY count DESC, hashtag LIMIT 1"""

HASHTAG_SPAN_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """
SELECT hashtag, min(ts) AS first_seen, max(ts) AS last_seen FROM occ_all
WHERE ts IS NOT NULL AND hashtag = '#Zelvora' GROUP BY hashtag"""

DAILY_HASHTAG_PROFILES_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + f""",
cells AS (
    SELECT batch, hashtag, {_DAY_LABEL} AS day_label, {_hour_slots('hour(local_ts)')} AS hours, count(*) AS n
    FROM occ_all WHERE ts IS NOT NULL AND batch IS NOT NULL GROUP BY 1, 2, 3
),
totals AS (SELECT *, sum(n) OVER (PARTITION BY batch, hashtag) AS total FROM cells),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY batch ORDER BY total DESC, hashtag) AS rank FROM totals)
SELECT batch, rank::INTEGER AS rank, hashtag, day_label, hours FROM ranked WHERE rank <= 10"""

_KEYWORD_WORDS = f"""kw AS (
    SELECT t.tweet_id, t.source_file, t.text, t.place.country AS country, {_words('t.text')} AS words
    FROM tweets t, stopl
),
kwm AS (SELECT *, {_matches('words', 'asim')} AS m FROM kw)"""

KEYWORD_BY_COUNTRY_SQL = _with(_STOP, _KEYWORD_WORDS) + """
SELECT country, sum(m)::BIGINT AS count FROM kwm WHERE m > 0 GROUP BY country
ORDER BY count DESC, country NULLS LAST"""

WRITE_COUNTS_SQL = _with(_STOP, _KEYWORD_WORDS) + """
SELECT coalesce(country, 'null') || ', ' || CAST(sum(m) AS VARCHAR) AS line FROM kwm WHERE m > 0 GROUP BY country"""

KEYWORD_POSTS_SQL = _with(_STOP, _KEYWORD_WORDS) + """
SELECT text FROM (
    SELECT text, unnest(list_filter(words, lambda x: contains(x, 'asim'))) AS matched FROM kwm
)"""

FILTER_KEYWORD_SQL = _with(_STOP, _KEYWORD_WORDS) + """
SELECT tweet_id, source_file, text, matched FROM (
    SELECT tweet_id, source_file, text, unnest(list_filter(words, lambda x: contains(x, 'asim'))) AS matched FROM kwm
)"""

KEYWORD_COOCCURRENCE_SQL = _with(_STOP, _KEYWORD_WORDS) + """
SELECT word, sum(m)::BIGINT AS count FROM (
    SELECT unnest(words) AS word, m FROM kwm WHERE m > 0
) GROUP BY word ORDER BY count DESC, word"""

TOP_WORDS_IF_HASHTAG_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + f""",
words AS (SELECT unnest({_words('p.text')}) AS word FROM posts p, stopl)
SELECT word, count(*) AS count FROM words
WHERE EXISTS (SELECT 1 FROM occ_all WHERE hashtag = '#Asim')
GROUP BY word ORDER BY count DESC, word LIMIT 20"""

FILTER_HOUR_RANGE_SQL = _with(_POSTS) + """
SELECT tweet_id, source_file, created_at, text FROM posts WHERE hour(local_ts) BETWEEN 22 AND 23"""

EXPLODE_TOKENS_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """
SELECT tweet_id, source_file, hashtag FROM occ_all"""

FILTER_KEY_EQUALS_SQL = EXPLODE_TOKENS_SQL + " WHERE hashtag = '#Zelvora'"

RESTRICT_TO_TOP_KEYS_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """,
top AS (SELECT hashtag FROM occ_all GROUP BY hashtag ORDER BY count(*) DESC, hashtag LIMIT 10)
SELECT tweet_id, source_file, hashtag FROM occ_all WHERE hashtag IN (SELECT hashtag FROM top)"""

SCAN_BY_BATCH_SQL = _with(_POSTS) + "SELECT tweet_id, source_file, batch FROM posts"

SCAN_JSON_MULTI_SQL = """
SELECT tweet_id, source_file, created_at, text, place FROM tweets
WHERE source_file IN ('English/Twitter-Day1.json', 'English/Twitter-Day2.json', 'English/Twitter-Day3.json')"""

PROJECT_COUNTRY_SQL = "SELECT tweet_id, source_file, place.country AS country FROM tweets"

PROJECT_POSTS_SQL = _with(_POSTS) + """
SELECT tweet_id, text, ts, local_ts, country, batch, source_file FROM posts"""

INGEST_DUMPS_SQL = PROJECT_POSTS_SQL

LOAD_STOP_WORDS_SQL = _with(_STOP) + "SELECT word FROM stop"

PARSE_CREATED_AT_SQL = _with(_POSTS) + "SELECT tweet_id, source_file, created_at, ts, local_ts FROM posts"

HOUR_OF_DAY_SQL = _with(_POSTS) + """
SELECT tweet_id, source_file, created_at, hour(local_ts)::INTEGER AS hour FROM posts"""

MINUTE_OF_HOUR_SQL = _with(_POSTS) + """
SELECT tweet_id, source_file, created_at, minute(local_ts)::INTEGER AS minute FROM posts"""

MINUTE_OF_DAY_SQL = _with(_POSTS) + """
SELECT tweet_id, source_file, created_at, (hour(local_ts) * 60 + minute(local_ts))::INTEGER AS minute_of_day FROM posts"""

DAY_LABEL_SQL = _with(_POSTS) + f"""
SELECT tweet_id, source_file, created_at, {_DAY_LABEL} AS day_label FROM posts"""

SPLIT_TOKENS_SQL = """
SELECT tweet_id, source_file, coalesce(string_split(text, ' '), []::VARCHAR[]) AS tokens FROM tweets"""

EXTRACT_WORDS_SQL = _with(_STOP) + f"""
SELECT t.tweet_id, t.source_file, {_words('t.text')} AS words FROM tweets t, stopl"""

EXTRACT_HASHTAGS_SQL = _with(_STOP) + f"""
SELECT t.tweet_id, t.source_file, {_hashtags('t.text')} AS hashtags FROM tweets t, stopl"""

_TOKEN_ROWS = """token_rows AS (
    SELECT tweet_id, source_file,
           unnest(string_split(text, ' ')) AS token,
           (generate_subscripts(string_split(text, ' '), 1) - 1)::INTEGER AS pos
    FROM tweets
)"""

DROP_STOP_WORDS_SQL = _with(_STOP, _TOKEN_ROWS) + f"""
SELECT tweet_id, source_file, pos, token FROM token_rows, stopl WHERE {_not_stop('token')}"""

DROP_NOISE_TOKENS_SQL = _with(_STOP, _TOKEN_ROWS) + f"""
SELECT tweet_id, source_file, pos, token FROM token_rows, stopl WHERE {_noise_free('token')}"""

DROP_URLS_SQL = _with(_TOKEN_ROWS) + """
SELECT tweet_id, source_file, pos, token FROM token_rows
WHERE NOT starts_with(token, 'http://') AND NOT contains(token, 'https://')"""

FILTER_HASHTAGS_SQL = _with(_TOKEN_ROWS) + """
SELECT tweet_id, source_file, pos, token FROM token_rows WHERE starts_with(token, '#')"""

FILTER_MENTIONS_SQL = _with(_TOKEN_ROWS) + """
SELECT tweet_id, source_file, pos, token FROM token_rows WHERE starts_with(token, '@')"""

TOP_WORDS_PER_HOUR_SQL = _with(_STOP, _POSTS, _NOISE_FREE_TOKENS) + """,
counts AS (SELECT hour(local_ts)::INTEGER AS hour, word, count(*) AS count FROM clean
           WHERE local_ts IS NOT NULL GROUP BY 1, 2)
SELECT hour, rank::INTEGER AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY count DESC, word) AS rank FROM counts
) WHERE rank <= 10"""

TOP_WORDS_PER_BATCH_SQL = _with(_STOP, _POSTS, _NOISE_FREE_TOKENS) + """,
counts AS (SELECT batch, word, count(*) AS count FROM clean
           WHERE local_ts IS NOT NULL AND batch IS NOT NULL GROUP BY 1, 2)
SELECT batch, rank::INTEGER AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY batch ORDER BY count DESC, word) AS rank FROM counts
) WHERE rank <= 10"""

TOP_HASHTAGS_PER_COUNTRY_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """,
counts AS (SELECT country, hashtag, count(*) AS count FROM occ_all WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT country, rank::INTEGER AS rank, hashtag, count FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY count DESC, hashtag) AS rank FROM counts
) WHERE rank <= 10"""

TOP_EVENT_SPAN_PER_BATCH_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """,
spans AS (SELECT batch, hashtag, count(*) AS count, min(ts) AS first_seen, max(ts) AS last_seen
          FROM occ_all WHERE ts IS NOT NULL AND batch IS NOT NULL GROUP BY 1, 2)
SELECT batch, hashtag, count, first_seen, last_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY batch ORDER BY count DESC, hashtag) AS rank FROM spans
) WHERE rank = 1"""

POST_VOLUME_BY_HOUR_SQL = _with(_POSTS) + f"""
SELECT batch, {_DAY_LABEL} AS day_label, {_hour_slots('hour(local_ts)')} AS hours, count(*) AS posts
FROM posts WHERE ts IS NOT NULL AND batch IS NOT NULL GROUP BY 1, 2"""

POST_VOLUME_BY_MINUTE_SQL = _with(_POSTS) + """
SELECT batch, (hour(local_ts) * 60 + minute(local_ts))::INTEGER AS minute_of_day, count(*) AS posts
FROM posts WHERE ts IS NOT NULL AND batch IS NOT NULL GROUP BY 1, 2"""

KEYWORD_HOURLY_PROFILE_SQL = _with(_STOP, _POSTS) + f""",
kw AS (
    SELECT p.batch, {_DAY_LABEL} AS day_label, hour(p.local_ts) AS hour,
           {_matches(_words('p.text'), 'asim')} AS m
    FROM posts p, stopl WHERE p.ts IS NOT NULL AND p.batch IS NOT NULL
)
SELECT batch, day_label, {_hour_slots('hour', 'm')} AS hours FROM kw WHERE m > 0 GROUP BY 1, 2"""

HASHTAG_COOCCURRENCE_PAIRS_SQL = _with(_STOP) + f""",
rows AS (SELECT row_number() OVER () AS rid, {_hashtags('t.text')} AS tags FROM tweets t, stopl),
tags AS (SELECT DISTINCT rid, unnest(tags) AS tag FROM rows)
SELECT a.tag AS hashtag_a, b.tag AS hashtag_b, count(*) AS posts
FROM tags a JOIN tags b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2"""

WATCH_TERMS_BY_COUNTRY_SQL = _with(_STOP) + f""",
terms AS (
    SELECT DISTINCT lower({_strip('term')}) AS term FROM watch_terms
    WHERE kind = 'keyword' AND term IS NOT NULL AND {_strip('term')} <> ''
),
kw AS (SELECT t.place.country AS country, {_words('t.text')} AS words FROM tweets t, stopl),
hits AS (SELECT terms.term, kw.country, len(list_filter(kw.words, lambda x: contains(x, terms.term))) AS m
         FROM kw, terms)
SELECT term, country, sum(m)::BIGINT AS count FROM hits WHERE m > 0 GROUP BY 1, 2"""

WATCH_HASHTAG_SPANS_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + f""",
tracked AS (
    SELECT DISTINCT {_strip('term')} AS hashtag FROM watch_terms
    WHERE kind = 'hashtag' AND term IS NOT NULL AND {_strip('term')} <> ''
),
seen AS (SELECT hashtag, count(*) AS count, min(ts) AS first_seen, max(ts) AS last_seen
         FROM occ_all WHERE ts IS NOT NULL GROUP BY hashtag)
SELECT tracked.hashtag, coalesce(seen.count, 0)::BIGINT AS count, seen.first_seen, seen.last_seen
FROM tracked LEFT JOIN seen ON tracked.hashtag = seen.hashtag"""


# -- the live stream ------------------------------------------------------------------

_MESSAGES = r"""msgs AS (
    SELECT msg_offset, received_at, payload,
           CASE WHEN payload IS NULL OR regexp_matches(payload, '^\s*$') THEN 'blank'
                WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'invalid'
                WHEN coalesce(json_type(payload, '$.delete'), 'NULL') <> 'NULL' THEN 'delete'
                WHEN coalesce(json_type(payload, '$.limit'), 'NULL') <> 'NULL' THEN 'limit'
                WHEN json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT') THEN 'post'
                ELSE 'other' END AS kind
    FROM stream_messages
),
stream_posts_all AS (
    SELECT json_extract(payload, '$.id')::BIGINT AS tweet_id,
           json_extract_string(payload, '$.created_at') AS created_at,
           json_extract_string(payload, '$.text') AS text,
           json_extract_string(payload, '$.lang') AS lang,
           json_extract(payload, '$.user.id')::BIGINT AS user_id,
           json_extract_string(payload, '$.user.screen_name') AS user_screen_name,
           json_extract_string(payload, '$.place.country') AS country,
           received_at, msg_offset
    FROM msgs WHERE kind = 'post'
),
stream_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY received_at, msg_offset) AS rn
        FROM stream_posts_all
    ) WHERE rn = 1
),
stream_deleted AS (
    SELECT DISTINCT json_extract(payload, '$.delete.status.id')::BIGINT AS tweet_id
    FROM msgs WHERE kind = 'delete' AND json_extract(payload, '$.delete.status.id') IS NOT NULL
)"""

_STREAM_PARSED = """stream_src AS (
    SELECT tweet_id, created_at, text, {'country': country} AS place, NULL::VARCHAR AS source_file
    FROM stream_first
),
""" + _parsed_posts("stream_src", "sposts")

_STREAM_HASHTAGS = f"""socc AS (
    SELECT p.tweet_id, p.ts, unnest({_hashtags('p.text')}) AS hashtag FROM sposts p, stopl WHERE p.ts IS NOT NULL
)"""

STREAM_BAD_MESSAGES_SQL = _with(_MESSAGES) + """
SELECT msg_offset, received_at, payload, kind AS reason FROM msgs WHERE kind IN ('blank', 'invalid')"""

STREAM_INGEST_POSTS_SQL = _with(_MESSAGES) + """
SELECT tweet_id, created_at, text, lang, user_id, user_screen_name, country, received_at
FROM stream_first WHERE tweet_id NOT IN (SELECT tweet_id FROM stream_deleted)"""

STREAM_HASHTAG_HOUR_COUNTS_SQL = _with(_STOP, _MESSAGES, _STREAM_PARSED, _STREAM_HASHTAGS) + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, hashtag, count(*) AS count FROM socc GROUP BY 1, 2"""

STREAM_TOP_HASHTAGS_BY_HOUR_SQL = _with(_STOP, _MESSAGES, _STREAM_PARSED, _STREAM_HASHTAGS) + """,
counts AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, hashtag, count(*) AS count FROM socc GROUP BY 1, 2)
SELECT window_start, rank::INTEGER AS rank, hashtag, count FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rank FROM counts
) WHERE rank <= 10"""

STREAM_TRENDING_SPANS_SQL = _with(_STOP, _MESSAGES, _STREAM_PARSED, _STREAM_HASHTAGS) + """
SELECT hashtag, count(*) AS count, min(ts) AS first_seen, max(ts) AS last_seen FROM socc GROUP BY hashtag"""

STREAM_KEYWORD_BY_COUNTRY_SQL = _with(_STOP, _MESSAGES) + f""",
kw AS (SELECT f.country, {_matches(_words('f.text'), 'asim')} AS m FROM stream_first f, stopl)
SELECT country, sum(m)::BIGINT AS count FROM kw WHERE m > 0 GROUP BY country"""

STREAM_POST_VOLUME_BY_HOUR_SQL = _with(_MESSAGES, _STREAM_PARSED) + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS posts FROM sposts
WHERE ts IS NOT NULL GROUP BY 1"""


USER_TOP_HASHTAGS_SQL = _with(_STOP, _POSTS, _HASHTAG_OCC) + """,
posted AS (SELECT user_id, count(*) AS posts FROM tweets GROUP BY user_id),
counts AS (SELECT user_id, hashtag, count(*) AS count FROM occ_all GROUP BY 1, 2)
SELECT user_id, posts, rank::INTEGER AS rank, hashtag, count FROM (
    SELECT c.user_id, p.posts, c.hashtag, c.count,
           row_number() OVER (PARTITION BY c.user_id ORDER BY c.count DESC, c.hashtag) AS rank
    FROM counts c JOIN posted p ON c.user_id = p.user_id WHERE p.posts >= 50
) WHERE rank <= 5"""

HASHTAG_HOUR_ANOMALIES_SQL = _with(_STOP, _POSTS) + f""",
hp AS (
    SELECT batch, {_DAY_LABEL} AS day_label, hour(local_ts)::INTEGER AS hour,
           list_distinct({_hashtags('text')}) AS tags
    FROM posts, stopl WHERE ts IS NOT NULL AND batch IS NOT NULL
),
vol AS (SELECT batch, day_label, hour, count(*) AS posts FROM hp GROUP BY 1, 2, 3),
day_vol AS (SELECT batch, day_label, sum(posts) AS day_posts FROM vol GROUP BY 1, 2),
tag_hours AS (
    SELECT batch, day_label, hour, hashtag, count(*) AS count
    FROM (SELECT batch, day_label, hour, unnest(tags) AS hashtag FROM hp) GROUP BY 1, 2, 3, 4
),
tag_days AS (SELECT batch, day_label, hashtag, sum(count) AS day_count FROM tag_hours GROUP BY 1, 2, 3),
scored AS (
    SELECT t.batch, t.day_label, t.hour, t.hashtag, t.count, v.posts,
           t.count / v.posts AS share, d.day_count / dv.day_posts AS usual_share
    FROM tag_hours t
    JOIN vol v ON t.batch = v.batch AND t.day_label = v.day_label AND t.hour = v.hour
    JOIN tag_days d ON t.batch = d.batch AND t.day_label = d.day_label AND t.hashtag = d.hashtag
    JOIN day_vol dv ON t.batch = dv.batch AND t.day_label = dv.day_label
)
SELECT *, share / usual_share AS lift FROM scored WHERE count >= 5 AND share / usual_share >= 3.0"""


ORACLE_SQL: dict[str, str] = {
    "top_words": TOP_WORDS_SQL,
    "word_counts": WORD_COUNTS_SQL,
    "top_k": TOP_K_WORDS_SQL,
    "top_mentions": TOP_MENTIONS_SQL,
    "top_hashtags_in_hours": TOP_HASHTAGS_IN_HOURS_SQL,
    "hashtag_counts": HASHTAG_COUNTS_SQL,
    "country_counts": COUNTRY_COUNTS_SQL,
    "hashtag_day_counts": HASHTAG_DAY_COUNTS_SQL,
    "hashtag_hour_counts": HASHTAG_HOUR_COUNTS_SQL,
    "hourly_histogram": HOURLY_HISTOGRAM_SQL,
    "hashtag_timeline": HASHTAG_TIMELINE_SQL,
    "first_last_seen": FIRST_LAST_SEEN_SQL,
    "sort_by_count": SORT_BY_COUNT_SQL,
    "sort_by_key": SORT_BY_KEY_SQL,
    "top_k_per_batch": TOP_K_PER_BATCH_SQL,
    "top_event_span": TOP_EVENT_SPAN_SQL,
    "top_event_span_in_hours": TOP_EVENT_SPAN_IN_HOURS_SQL,
    "hashtag_span": HASHTAG_SPAN_SQL,
    "daily_hashtag_profiles": DAILY_HASHTAG_PROFILES_SQL,
    "keyword_by_country": KEYWORD_BY_COUNTRY_SQL,
    "write_counts": WRITE_COUNTS_SQL,
    "keyword_posts": KEYWORD_POSTS_SQL,
    "write_texts": KEYWORD_POSTS_SQL,
    "filter_keyword": FILTER_KEYWORD_SQL,
    "keyword_cooccurrence": KEYWORD_COOCCURRENCE_SQL,
    "top_words_if_hashtag": TOP_WORDS_IF_HASHTAG_SQL,
    "filter_hour_range": FILTER_HOUR_RANGE_SQL,
    "explode_tokens": EXPLODE_TOKENS_SQL,
    "filter_key_equals": FILTER_KEY_EQUALS_SQL,
    "restrict_to_top_keys": RESTRICT_TO_TOP_KEYS_SQL,
    "scan_by_batch": SCAN_BY_BATCH_SQL,
    "scan_json_multi": SCAN_JSON_MULTI_SQL,
    "project_country": PROJECT_COUNTRY_SQL,
    "project_posts": PROJECT_POSTS_SQL,
    "ingest_dumps": INGEST_DUMPS_SQL,
    "load_stop_words": LOAD_STOP_WORDS_SQL,
    "parse_created_at": PARSE_CREATED_AT_SQL,
    "hour_of_day": HOUR_OF_DAY_SQL,
    "minute_of_hour": MINUTE_OF_HOUR_SQL,
    "minute_of_day": MINUTE_OF_DAY_SQL,
    "day_label": DAY_LABEL_SQL,
    "split_tokens": SPLIT_TOKENS_SQL,
    "extract_words": EXTRACT_WORDS_SQL,
    "extract_hashtags": EXTRACT_HASHTAGS_SQL,
    "drop_stop_words": DROP_STOP_WORDS_SQL,
    "drop_noise_tokens": DROP_NOISE_TOKENS_SQL,
    "drop_urls": DROP_URLS_SQL,
    "filter_hashtags": FILTER_HASHTAGS_SQL,
    "filter_mentions": FILTER_MENTIONS_SQL,
    "top_words_per_hour": TOP_WORDS_PER_HOUR_SQL,
    "top_words_per_batch": TOP_WORDS_PER_BATCH_SQL,
    "top_hashtags_per_country": TOP_HASHTAGS_PER_COUNTRY_SQL,
    "top_event_span_per_batch": TOP_EVENT_SPAN_PER_BATCH_SQL,
    "post_volume_by_hour": POST_VOLUME_BY_HOUR_SQL,
    "post_volume_by_minute": POST_VOLUME_BY_MINUTE_SQL,
    "keyword_hourly_profile": KEYWORD_HOURLY_PROFILE_SQL,
    "hashtag_cooccurrence_pairs": HASHTAG_COOCCURRENCE_PAIRS_SQL,
    "watch_terms_by_country": WATCH_TERMS_BY_COUNTRY_SQL,
    "watch_hashtag_spans": WATCH_HASHTAG_SPANS_SQL,
    "stream_bad_messages": STREAM_BAD_MESSAGES_SQL,
    "stream_ingest_posts": STREAM_INGEST_POSTS_SQL,
    "stream_hashtag_hour_counts": STREAM_HASHTAG_HOUR_COUNTS_SQL,
    "stream_top_hashtags_by_hour": STREAM_TOP_HASHTAGS_BY_HOUR_SQL,
    "stream_trending_spans": STREAM_TRENDING_SPANS_SQL,
    "stream_keyword_by_country": STREAM_KEYWORD_BY_COUNTRY_SQL,
    "stream_post_volume_by_hour": STREAM_POST_VOLUME_BY_HOUR_SQL,
    "user_top_hashtags": USER_TOP_HASHTAGS_SQL,
    "hashtag_hour_anomalies": HASHTAG_HOUR_ANOMALIES_SQL,
}
