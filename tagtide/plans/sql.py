"""Reusable SQL expressions and CTEs for the jobs' reference queries, in DuckDB's dialect.

Each definition uses the simplest relational form and shares no patterns or constants with
the Spark code that is tested against it.
"""

START_TIMESTAMP = "TIMESTAMP '2021-06-26 00:00:00'"
FEED_PREDICATE = f"lang = 'pt' AND posted_at >= {START_TIMESTAMP}"
POST_COLUMNS = (
    "id, created_at, date, tweet, user_id, user_id_str, username, nlikes, nretweets"
)
WHITESPACE_CHARS = r"\s\x0B\x1C-\x1F\x85\p{Z}"
MENTION_PATTERN = "@[A-Za-z][A-Za-z0-9_-]+"


def parse_bigint(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def replace(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"


def lower(text: str) -> str:
    """Build a lowercase expression, handling the dotted I and final sigma that DuckDB's per-letter mapping misses."""
    with_final_sigma = replace(text, r"([\p{Lu}\p{Ll}])Σ(\P{L}|$)", r"\1ς\2")
    return f"lower(replace({with_final_sigma}, 'İ', 'i' || chr(775)))"


def tokens(text: str) -> str:
    letters_and_spaces = replace(lower(text), r"[^\p{L}\s\x0B]")
    return rf"regexp_extract_all({letters_and_spaces}, '\p{{L}}+')"


def extract_search_terms(text: str) -> str:
    return (
        rf"list_distinct(regexp_extract_all({lower(text)}, '[#@]?[\p{{L}}\p{{N}}_]+'))"
    )


def collect_ordered_list(value: str, source: str, order_by: str = "pos") -> str:
    """Collect a document's values in ``source`` into an ordered, possibly empty list, or null if its text is null."""
    subquery = f"SELECT list({value} ORDER BY {order_by}) FROM {source} AS listed WHERE listed.doc = docs.doc"
    return f"CASE WHEN tweet IS NOT NULL THEN coalesce(({subquery}), []) END"


DOCS_CTE = """docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, * EXCLUDE (parsed),
           CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = date AND year(parsed) > 0 THEN parsed END AS posted_at
    FROM (SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS parsed FROM posts))"""

TOKENS_CTE = f"""tokens AS (
    SELECT doc, unnest(list) AS token, generate_subscripts(list, 1) AS pos
    FROM (SELECT doc, {tokens("tweet")} AS list FROM docs))"""

WORDS_CTE = f"""{TOKENS_CTE},
words AS (SELECT doc, pos, coalesce(lemma, token) AS word FROM tokens LEFT JOIN lemmas ON form = token)"""

UNIGRAMS_CTE = "unigrams AS (SELECT * FROM words WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en'))"

NGRAMS_CTE = """grams AS (
    SELECT * FROM (
        SELECT doc, pos, unnest([1, 2, 3]) AS n,
               unnest([word, word || '_' || second, word || '_' || second || '_' || third]) AS term
        FROM (SELECT *, lead(word, 1) OVER text AS second, lead(word, 2) OVER text AS third
              FROM words WINDOW text AS (PARTITION BY doc ORDER BY pos)))
    WHERE term IS NOT NULL)"""

TERMS_CTE = f"""{WORDS_CTE}, {UNIGRAMS_CTE}, {NGRAMS_CTE},
terms AS (SELECT doc, pos, 0 AS n, word AS term FROM unigrams UNION ALL SELECT * FROM grams)"""

SENTIMENT_SCORES_CTE = """polar AS (SELECT doc, pos, polarity, negator FROM tokens JOIN polarity_terms ON term = token),
sums AS (
    SELECT this.doc, sum(CASE WHEN prior.negator THEN -this.polarity ELSE this.polarity END) AS total
    FROM polar AS this LEFT JOIN polar AS prior ON prior.doc = this.doc AND prior.pos = this.pos - 1
    GROUP BY ALL),
scores AS (
    SELECT doc, CASE WHEN tweet IS NOT NULL THEN coalesce(total, 0)::BIGINT END AS score,
           ['negative', 'neutral', 'positive'][sign(score) + 2] AS label
    FROM docs LEFT JOIN sums USING (doc))"""

LABEL_COUNTS = ", ".join(
    f"count(*) FILTER (label = '{label}') AS n_{label}"
    for label in ("positive", "negative", "neutral")
)

HASHTAGS_CTE = rf"""hashtags AS (
    SELECT DISTINCT doc, unnest(regexp_extract_all({lower("tweet")}, '#[\p{{L}}\p{{N}}_]+')) AS hashtag FROM docs)"""

KEYWORD_MATCHES_CTE = f"""wanted AS (
    SELECT keyword, unnest(list) AS term, len(list) AS n_terms
    FROM (SELECT keyword, {extract_search_terms("keyword")} AS list FROM keywords)),
found AS (
    SELECT keyword, doc
    FROM wanted JOIN (SELECT doc, unnest({extract_search_terms("tweet")}) AS term FROM docs) USING (term)
    GROUP BY keyword, doc, n_terms HAVING count(*) = n_terms),
matches AS (SELECT * FROM found JOIN docs USING (doc))"""

REGISTRY_MATCHES_CTE = f"keywords AS (SELECT DISTINCT keyword FROM keyword_registry), {KEYWORD_MATCHES_CTE}"
