"""Parsing of interest-tag lists written ``tag:score,tag:score,...``.

An entry is valid when it holds a ``:`` and the text after the first ``:`` is one or more ASCII
digits that fit a bigint. The tag is the text before the first ``:``, kept exactly (case, spaces
and Unicode as stored). Empty entries, entries without a score, with an empty score or a decimal
score are invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_tag_entry(entry: str | Column, drop_digits: int = 0) -> tuple[Column, Column, Column]:
    """(tag, score, valid) expressions for one ``tag:score`` entry. ``drop_digits`` first cuts
    that many trailing characters from the score text (for exports whose scores carry a fixed
    suffix); an empty remainder is invalid."""
    e = F.col(entry) if isinstance(entry, str) else entry
    colon = F.instr(e, ":")
    after = F.substring(e, colon + 1, 1 << 30)
    if drop_digits:
        after = F.when(F.length(after) > drop_digits,
                       F.substring(after, F.lit(1), F.length(after) - F.lit(drop_digits)))
    score = F.when((colon > 0) & after.rlike(r"^[0-9]+\z"), after.try_cast("bigint"))
    tag = F.substring_index(e, ":", 1)
    return tag, score, score.isNotNull()


def tag_entries(df: DataFrame, tags_col: str = "tags", keep: tuple[str, ...] = ("uid",),
                with_position: bool = False, only_valid: bool = True, drop_digits: int = 0) -> DataFrame:
    """One row per entry of each list: ``keep`` columns, ``tag``, ``score`` (and ``pos``, ``valid``).

    Rows with a NULL list give no entries. With ``only_valid`` the invalid entries are dropped."""
    exploded = df.select(*keep, F.posexplode(F.split(F.col(tags_col), ",")).alias("pos", "entry"))
    tag, score, valid = parse_tag_entry("entry", drop_digits)
    cols = [*keep, tag.alias("tag"), score.alias("score"), valid.alias("valid")]
    if with_position:
        cols.append("pos")
    if not only_valid:
        cols.append("entry")
    out = exploded.select(*cols)
    if only_valid:
        out = out.where("valid").drop("valid")
    return out
