"""Queries over lines of text (the ``source_lines`` table: path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import search
from quarry.operators import wordcount as wc
from quarry.session import work_dir
from quarry.sources import sinks
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines, read_numbered_lines


#: Searches answered when none are given.
SEARCHES = ("Shared notice, revision", "plugin dependency", "don't")


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "source_lines")


def word_counts_letters(spark: SparkSession, tables: str) -> DataFrame:
    """Frequencies of lower-cased ASCII letter runs over all lines."""
    return wc.word_counts(_lines(spark, tables), wc.LETTERS)


def word_counts_apostrophe(spark: SparkSession, tables: str) -> DataFrame:
    """Frequencies after lower-casing and deleting ASCII apostrophes."""
    return wc.word_counts(_lines(spark, tables), wc.APOSTROPHE)


def word_counts_by_path(spark: SparkSession, tables: str) -> DataFrame:
    """Letter-run word frequencies per file path."""
    return wc.word_counts_by_path(_lines(spark, tables))


def file_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart from the rest."""
    return wc.file_keywords(_lines(spark, tables), k)


def text_search_job(spark: SparkSession, tables: str, searches: list[str] | None = None, index: str | None = None) -> DataFrame:
    """Build a stored word index over all files and answer searches from it, best-matching files first."""
    path = index or work_dir(spark, "word-index")
    search.build_index(_lines(spark, tables), path)
    return search.search(spark, path, list(SEARCHES) if searches is None else searches)


def top_words(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent letter-run words, ranked."""
    return wc.top_words(_lines(spark, tables), k)


def raw_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of raw space-separated tokens, as the streaming token count counts them."""
    return wc.raw_token_counts(_lines(spark, tables))


def distinct_words_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Word occurrences and an estimate of distinct letter-run words."""
    return wc.distinct_words_approx(_lines(spark, tables))


def word_counts_semicolon_files(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write letter-run counts as ``word;count`` lines to a new folder and read them back."""
    path = output or work_dir(spark, "word-counts-semicolon")
    sinks.write_pairs(wc.word_counts(_lines(spark, tables), wc.LETTERS), path, sep=";")
    return read_lines(spark, path)


def word_counts_sorted_tab_file(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write apostrophe-deleting counts as one sorted ``word<TAB>count`` file; read it back numbered."""
    path = output or work_dir(spark, "word-counts-sorted")
    sinks.write_sorted_pairs_file(wc.word_counts(_lines(spark, tables), wc.APOSTROPHE), path, sep="\t")
    return read_numbered_lines(spark, path)


# Reference SQL (DuckDB dialect) stating what each query returns.

# Lower-cased ASCII letter runs and their counts.
WORD_COUNTS_LETTERS_SQL = """
SELECT lower(w) AS word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS w FROM source_lines)
GROUP BY lower(w)
"""

# Words after lower-casing and deleting ASCII apostrophes; the Unicode lower-case of a
# dotted capital I is i plus a combining dot, which DuckDB's lower() does not produce.
WORD_COUNTS_APOSTROPHE_SQL = """
SELECT w AS word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(replace(lower(replace(line, 'İ', 'i' || chr(775))), '''', ''), '[a-z]+')) AS w FROM source_lines)
GROUP BY w
"""

# Letter-run counts per file.
WORD_COUNTS_BY_PATH_SQL = """
SELECT path, lower(w) AS word, count(*) AS cnt
FROM (SELECT path, unnest(regexp_extract_all(line, '[A-Za-z]+')) AS w FROM source_lines)
GROUP BY path, lower(w)
"""

# Ten words per file with the highest count times log inverse file frequency.
FILE_KEYWORDS_SQL = """
WITH counts AS (""" + WORD_COUNTS_BY_PATH_SQL + """),
     spread AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word),
     weighted AS (SELECT path, word, cnt, n_files,
                         round(cnt * ln((SELECT count(DISTINCT path) FROM counts) / n_files), 6) AS weight
                  FROM counts JOIN spread USING (word))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY weight DESC, word) AS INTEGER) AS rank, word, cnt, n_files, weight
FROM weighted QUALIFY rank <= 10
"""

# Twenty most frequent letter-run words.
TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM (""" + WORD_COUNTS_LETTERS_SQL + """) ORDER BY rank LIMIT 20
"""

# Raw space-separated tokens, trailing empties dropped, an empty line one empty token.
RAW_TOKEN_COUNTS_SQL = """
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM source_lines) GROUP BY word
"""

# Lines word;count of the letter-run counts.
WORD_COUNTS_SEMICOLON_FILES_SQL = """
SELECT word || ';' || CAST(cnt AS VARCHAR) AS line FROM (""" + WORD_COUNTS_LETTERS_SQL + """)
"""

# Lines word<TAB>count of the apostrophe counts, numbered in word order.
WORD_COUNTS_SORTED_TAB_FILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS line_no, word || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM (""" + WORD_COUNTS_APOSTROPHE_SQL + """)
"""

# The ten best files of each default search by BM25.
TEXT_SEARCH_JOB_SQL = """
WITH w AS (SELECT path, lower(unnest(regexp_extract_all(line, '[A-Za-z]+'))) AS word FROM source_lines),
c AS (SELECT path, word, count(*) AS c FROM w GROUP BY ALL),
f AS (SELECT path, sum(c) AS l FROM c GROUP BY path),
n AS (SELECT word, count(*) AS n FROM c GROUP BY word),
s AS (SELECT DISTINCT search, lower(unnest(regexp_extract_all(search, '[A-Za-z]+'))) AS word
      FROM (VALUES ('Shared notice, revision'), ('plugin dependency'), ('don''t')) AS v(search)),
r AS (SELECT search, path, round(sum(ln(1 + ((SELECT count(*) FROM f) - n + 0.5) / (n + 0.5))
             * 2.2 * c / (c + 0.3 + 0.9 * l / (SELECT avg(l) FROM f))), 6) AS score
      FROM s JOIN c USING (word) JOIN n USING (word) JOIN f USING (path) GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, path) AS INTEGER) AS rank, path, score
FROM r QUALIFY rank <= 10
"""
