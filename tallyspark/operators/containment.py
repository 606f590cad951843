"""Containment join: pairs of texts where one contains the other.

Spark has no index for substring search, and a theta join on ``contains`` plans a
nested loop over all pairs.  Instead each text is cut into its substrings whose
lengths occur among the other side's texts, and those are equi-joined with the
other side's whole texts: text x contains text y exactly when y equals one of x's
substrings of y's length.  Of a text y longer than ``_ANCHOR`` characters, only the last
ones are looked up and the whole is compared afterwards, so the substrings of x grow with
its length and not with the square of it.  Only distinct texts take part, and exact key
parts join as extra equality keys, so the shuffle carries keys only.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Long enough to be rare where it is not part of the same text.
_ANCHOR = 64


def _contained(outer: DataFrame, outer_text: str, inner: DataFrame, inner_text: str,
               exact: Sequence[str], min_length: int) -> DataFrame:
    """Pairs (exact..., outer_text, inner_text) with inner a proper substring of outer."""
    anchor = max(_ANCHOR, min_length)
    inner_keys = inner.where(F.length(inner_text) >= min_length).select(
        *exact, F.expr(f"right({inner_text}, {anchor})").alias("__sub"), F.col(inner_text))
    # One row for each length up to the anchor's, so the table can be broadcast.
    lengths = F.broadcast(inner_keys.select(F.length("__sub").alias("__len")).distinct())
    cands = (
        outer.select(*exact, outer_text)
        .withColumn("__olen", F.length(outer_text))
        .filter(F.col("__olen") > min_length)
        .withColumn("__len", F.explode(F.sequence(F.lit(min_length), F.least(F.lit(anchor), F.col("__olen") - 1))))
        .join(lengths, "__len", "left_semi")
        .withColumn("__at", F.explode(F.sequence(F.lit(1), F.col("__olen") - F.col("__len") + 1)))
        .withColumn("__sub", F.substring(F.col(outer_text), F.col("__at"), F.col("__len")))
        .select(*exact, outer_text, "__sub")
    )
    # Spark takes the substrings for no larger than their texts and would broadcast them.
    found = cands.join(inner_keys.hint("merge"), [*exact, "__sub"]).where(F.length(outer_text) > F.length(inner_text))
    return found.where(F.contains(F.col(outer_text), F.col(inner_text))).select(*exact, outer_text, inner_text)


def containment_pairs(
    a: DataFrame,
    b: DataFrame,
    a_text: str,
    b_text: str,
    exact: Sequence[str] = (),
    min_length: int = 3,
) -> DataFrame:
    """Distinct (exact..., a_text, b_text) where one text contains the other.

    Case counts.  When either text is shorter than ``min_length`` characters the
    pair counts only if the texts are equal.  ``a`` and ``b`` hold the texts
    (trimmed as the caller wants) and any exact key parts, which must be equal.
    When ``a_text`` and ``b_text`` share a name, the B text is returned as
    ``<name>_B``.
    """
    exact = list(exact)
    a_keys = a.select(*exact, F.col(a_text).alias("__a")).distinct()
    b_keys = b.select(*exact, F.col(b_text).alias("__b")).distinct()
    equal = a_keys.withColumn("__k", F.col("__a")).join(
        b_keys.withColumn("__k", F.col("__b")), [*exact, "__k"]
    ).select(*exact, "__a", "__b")
    a_over_b = _contained(a_keys, "__a", b_keys, "__b", exact, min_length)
    b_over_a = _contained(b_keys, "__b", a_keys, "__a", exact, min_length).select(
        *exact, "__a", "__b"
    )
    b_out = b_text if b_text != a_text else f"{b_text}_B"
    pairs = equal.unionByName(a_over_b).unionByName(b_over_a).distinct()
    return pairs.select(*exact, F.col("__a").alias(a_text), F.col("__b").alias(b_out))
