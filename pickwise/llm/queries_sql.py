"""Brute-force DuckDB implementations of the text queries that can be expressed in SQL."""

_FOLDED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_SPACE = r"[^\x20\x09-\x0D]+"
_LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str, pattern: str) -> str:
    return f"coalesce(regexp_extract_all({text}, '{pattern}'), [])"


def _word_ngrams_sql(table: str, key: str, size: int) -> str:
    """Build SQL returning each word in ``table``, its position, and the n-gram of up to ``size`` words it starts."""
    return f"""
    SELECT *, list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)
           AS phrase
    FROM (SELECT {key}, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM {table})"""


PASSAGE_REMOVALS = f"""
WITH docs AS (SELECT doc_id, {_words("text", _NON_SPACE)} AS words FROM documents),
placed AS ({_word_ngrams_sql("docs", "doc_id", 50)}),
judged AS (
    SELECT doc_id, place, word,
           len(phrase) = 50 AND min(doc_id) OVER (PARTITION BY array_to_string(phrase, ' ')) < doc_id AS is_later
    FROM placed
),
kept AS (
    SELECT * FROM judged QUALIFY NOT bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
),
joined AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN joined USING (doc_id)"""

NEAR_COPY_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_words(_FOLDED, _NON_SPACE)} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(phrase, ' ') AS shingle FROM ({_word_ngrams_sql("docs", "doc_id", 4)})
    WHERE len(phrase) = least(n, 4)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reach AS (SELECT doc_id, doc_id AS reached FROM docs UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_words(_FOLDED, _LETTERS_AND_DIGITS)} AS words FROM documents),
items AS (SELECT item_id, {_words(_FOLDED, _LETTERS_AND_DIGITS)} AS words FROM benchmark),
windows AS (SELECT item_id, phrase FROM ({_word_ngrams_sql("items", "item_id", 13)}) WHERE len(phrase) = least(n, 13)),
beginnings AS (
    SELECT doc_id, place, phrase[:size] AS phrase
    FROM ({_word_ngrams_sql("docs", "doc_id", 13)}), (SELECT DISTINCT len(phrase) AS size FROM windows)
),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, place + unnest(range(len(phrase))) AS hit
    FROM beginnings JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

BENCHMARK_NEIGHBORS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, unnest({_words(_FOLDED, _LETTERS_AND_DIGITS)}) AS term FROM documents) GROUP BY doc_id, term
),
totals AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings),
asked AS (SELECT item_id, unnest({_words(_FOLDED, _LETTERS_AND_DIGITS)}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, CAST(sum(
               CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1))) AS BIGINT)
               * (1000000000 * tf // (1000 * tf + 8 * (100 - 75 + 75 * n * n_docs // n_terms)))
           ) AS BIGINT) AS score
    FROM asked JOIN postings USING (term), totals GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
