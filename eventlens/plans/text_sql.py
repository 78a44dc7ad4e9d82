"""Reference SQL (DuckDB) for the word jobs, over views text_lines and feed_records.

DuckDB lower-cases with the simple Unicode mapping; the default (full) mapping turns
capital I with dot above (U+0130) into 'i' followed by a combining dot (U+0307), so
the statements spell that one special case out before lower-casing.
"""

_TOKENS = r"""
tokens AS (
  SELECT line_id, source,
         list_filter(regexp_split_to_array(lower(replace(coalesce(line, ''), chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+'),
                     lambda x: x <> '') AS t
  FROM text_lines
)"""

WORD_COUNT = "WITH " + _TOKENS + r"""
SELECT word, count(*)::BIGINT AS n, 2 AS tag
FROM (SELECT unnest(t) AS word FROM tokens) GROUP BY word
"""

TOKENIZE_LINES = "WITH " + _TOKENS + r"""
SELECT line_id, unnest(range(1, len(t) + 1))::INT AS position, unnest(t) AS token
FROM tokens WHERE len(t) > 0
"""

TOP_WORDS_PER_SOURCE = "WITH " + _TOKENS + r""",
counted AS (
  SELECT source, word, count(*)::BIGINT AS n
  FROM (SELECT source, unnest(t) AS word FROM tokens) GROUP BY source, word
)
SELECT source, pos::INT AS pos, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS pos FROM counted
) WHERE pos <= 3
"""
