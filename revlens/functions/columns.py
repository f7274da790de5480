"""Scalar column expressions used throughout the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.session import materialize

# Characters removed from both ends of text values.
_EDGE_SPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim surrounding white space, keeping inner text, case and Unicode."""
    return F.btrim(_col(c), F.lit(_EDGE_SPACE))


def blank_to_null(c) -> Column:
    """Trimmed text, or NULL when nothing is left after trimming."""
    t = clean_text(c)
    return F.when(F.length(t) > 0, t)


def text_flag(c) -> Column:
    """Boolean text: true only for a trimmed, case-folded 'true'; else false."""
    return F.coalesce(F.lower(clean_text(c)) == F.lit("true"), F.lit(False))


def utc_date(c) -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return F.to_date(_col(c))


def double_ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL.

    Both sides are cast to double first, so exact decimal sums keep their
    precision up to the division instead of being rounded to a decimal scale.
    """
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def whole_word_pattern(word: str) -> str:
    """Regex that finds `word` with no letter, digit or underscore beside it."""
    return rf"(^|[^\p{{L}}\p{{N}}_]){word}($|[^\p{{L}}\p{{N}}_])"


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to a DDL schema, in its order."""
    st = StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def guarded_broadcast(df: DataFrame, row_bound: int, limit: int = 2_000_000) -> DataFrame:
    """Broadcast `df` only when its proven row bound is under `limit`.

    `row_bound` must be an upper bound on the rows of `df` that the caller
    has established (from parameters or a cheap aggregate). Beyond the limit
    the hint is dropped and Spark plans a shuffle join instead.
    """
    return F.broadcast(df) if row_bound <= limit else df


def lookup_table(df: DataFrame, name: str) -> DataFrame:
    """Compute a usually small table once and broadcast it to the rows that are looked up in it.

    Its rows are counted first; a table that has turned out large is joined by a shuffle.
    """
    table = materialize(df, name)
    return guarded_broadcast(table, table.count())


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row.

    Each frame is padded with typed NULLs to the union of columns, the frames
    are unioned and one global aggregate keeps each column's only value, so
    no product of the inputs is ever formed.
    """
    fields = []
    for df in frames:
        fields += [(f.name, f.dataType) for f in df.schema.fields]
    names = [n for n, _ in fields]
    padded = []
    for df in frames:
        own = set(df.columns)
        padded.append(df.select(*[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in fields]))
    u = padded[0]
    for p in padded[1:]:
        u = u.unionByName(p)
    return u.agg(*[F.max(n).alias(n) for n in names])
