"""Catalog entries that rows with an unusable diagnosis may have meant.

Misspelled texts are looked up in an index of deletions: two texts are within a number of
edits only if they become equal when at most that many characters are taken from each.  So
a hash join finds every near entry, and only such pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.history import match_key

# An edit inserts, deletes or replaces one character.
MAX_EDITS = 2


def deletions(text: Column, most: int = MAX_EDITS) -> Column:
    """The text and all that is left of it when at most this many characters are deleted."""

    def shorter(t: Column) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.length(t)), lambda at: F.overlay(t, F.lit(""), at, F.lit(1)))
        return F.when(F.length(t) > 0, each).otherwise(F.array().cast("array<string>"))

    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, shorter))))
    return found


def diagnosis_repairs(history: DataFrame, catalog: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Per rejected pair of code and description, the catalog entries within max_edits of either text.

    Texts are compared by their match keys.  ``edits`` is the smaller distance of the two
    texts; a missing text is near nothing.  Pairs without a near entry have one row with nulls.
    Rows collapse to distinct pairs first, so frequent misspellings are looked up once.
    """
    delivered = ("diagnosis_code", "diagnosis_description")
    cases = (
        history.where(F.col("reject_reason") == "diagnosis")
        .groupBy(*delivered)
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .withColumns({"code_key": match_key("diagnosis_code"), "description_key": match_key("diagnosis_description")})
    )
    entries = catalog.select(
        F.col("diagnosis_code").alias("suggested_code"),
        F.col("diagnosis_description").alias("suggested_description"),
        match_key("diagnosis_code").alias("entry_code_key"),
        match_key("diagnosis_description").alias("entry_description_key"),
    )
    near = None
    for key in ("code_key", "description_key"):
        # Longer texts than these are near no entry, and have many deletions.
        longest = entries.agg(F.max(F.length(f"entry_{key}")) + max_edits).scalar()
        texts = cases.where(F.length(key) <= longest).select(key).distinct()
        asked = texts.select(key, F.explode(deletions(F.col(key), max_edits)).alias("rest"))
        index = entries.select("suggested_code", "suggested_description", f"entry_{key}").withColumn(
            "rest", F.explode(deletions(F.col(f"entry_{key}"), max_edits))
        )
        found = (
            asked.join(index, "rest")
            .drop("rest")
            .distinct()
            .where(F.levenshtein(key, f"entry_{key}") <= max_edits)
            .withColumn("edits", F.levenshtein(key, f"entry_{key}"))
        )
        by_text = cases.join(found, key).select(*delivered, "suggested_code", "suggested_description", "edits")
        near = by_text if near is None else near.unionByName(by_text)
    suggested = near.groupBy(*delivered, "suggested_code", "suggested_description").agg(F.min("edits").alias("edits"))
    same = F.lit(True)
    for name in delivered:
        same &= F.col(f"case.{name}").eqNullSafe(F.col(f"near.{name}"))
    return (
        cases.alias("case")
        .join(suggested.alias("near"), same, "left")
        .select(*(f"case.{name}" for name in delivered), "rejected_rows", "suggested_code", "suggested_description", "edits")
    )
