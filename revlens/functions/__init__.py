"""Column-level helpers shared by the operators."""

from revlens.functions.columns import (
    blank_to_null,
    clean_text,
    conform,
    double_ratio,
    guarded_broadcast,
    lookup_table,
    one_row,
    text_flag,
    utc_date,
    whole_word_pattern,
)
