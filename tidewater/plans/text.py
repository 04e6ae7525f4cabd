"""Jobs over lines of text: tokens and word counts.

Words are the pieces between U+0020 spaces only; tabs and punctuation stay in
words, nothing is normalised, trailing empty pieces are dropped and inner ones
kept as the word ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import words
from tidewater.sources.tables import load


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence: line_no, 0-based position, word."""
    lines = load(spark, root, "text_lines").select("line_no", "line")
    out = lines.select("line_no", F.posexplode(words(F.col("line"))).alias("pos", "word"))
    return out.select("line_no", F.col("pos").cast("int").alias("pos"), "word")


_WORDS_CTE = """
with p as (select line_no,
  case when line = '' then [''] when rtrim(line, ' ') = '' then []::varchar[]
       else string_split(rtrim(line, ' '), ' ') end as ws from text_lines)
"""
LINE_TOKENS_SQL = _WORDS_CTE + """
select line_no, (i - 1)::int as pos, ws[i] as word from p, range(1, len(ws) + 1) t(i)
"""


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct word over all lines (a partial aggregate per word)."""
    return count_words(load(spark, root, "text_lines").select("line"))


def count_words(lines: DataFrame, col: str = "line") -> DataFrame:
    """Word counts of a DataFrame of lines; the same code runs on a table or a stream."""
    return (lines.select(F.explode(words(F.col(col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


WORD_COUNT_SQL = _WORDS_CTE + """
select ws[i] as word, count(*)::bigint as n from p, range(1, len(ws) + 1) t(i) group by ws[i]
"""
