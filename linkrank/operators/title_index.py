"""A search index over page titles, best ranked pages first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.keys import match_key
from linkrank.operators.report import numbered

#: Everything but letters, their marks and decimal digits separates words.
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{Nd}]+"


def title_index(titled: DataFrame) -> DataFrame:
    """``word, position, id, rank`` from ``id, title, rank``: the pages whose title has the word.

    Words are those of the title's match key, so case, Unicode form and layout
    make no difference; a word repeated within a title gives one row.
    Positions count each word's pages by rank, ties to the lower id.  The pages
    of a word found in every title are spread over all tasks.
    """
    words = F.array_distinct(F.split(match_key(F.col("title")), BETWEEN_WORDS))
    rows = titled.select("id", "rank", F.explode(words).alias("word")).where("word != ''")
    return numbered(rows.orderBy("word", F.desc("rank"), "id"), "position", within=("word",)).select("word", "position", "id", "rank")
