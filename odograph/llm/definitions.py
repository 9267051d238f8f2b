"""Reference implementations of selected corpus queries in DuckDB SQL.

These queries deliberately ignore scalability; they give the tests an independent implementation to
compare against. They require a ``documents`` view.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATE_GROUPS = f"""
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        CASE WHEN len(words) < 2 THEN words
        ELSE [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] END
    ) AS shingles
    FROM split
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id, len(shingles)
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS copies FROM windows),
judged AS (
    SELECT *, max(copies) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
    FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

QUALITY_RULE_VERDICTS = rf"""
WITH
split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS content,
        regexp_extract_all(content, {_WORD_PATTERN_SQL}) AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split
),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY start)
),
repeated AS (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) AS steps (step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND 10 * n_symbols <= n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 2 * n_dup_lines <= len(lines)
        AND 2 * len(regexp_extract_all(content, '\p{{Lu}}')) <= word_chars
        AND 2 * len(regexp_extract_all(content, '[^\pL\pM\x20\x09-\x0D]')) <= word_chars AS kept
FROM split LEFT JOIN covered USING (doc_id)
"""
