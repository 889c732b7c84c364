"""Repairing a history whose series are split by letter case or stray white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.operators.audit import normal_form
from feedledger.session import join_small


def main_texts(history: DataFrame, column: str) -> DataFrame:
    """Each stored text of ``column`` with its main text: of all variants, the one that most rows carry."""
    texts = history.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("normal", normal_form(F.col(column)))
    main = texts.groupBy("normal").agg(F.min(F.struct(-F.col("n"), F.col(column).alias("main")))["main"].alias(f"main_{column}"))
    return texts.join(main, "normal").select(column, f"main_{column}")


def unify_variants(history: DataFrame) -> DataFrame:
    """The history with main texts for counties and pathogens, and what became of each row.

    Adds ``stored_county`` and ``stored_pathogen``, the texts as they were, and ``kept``: of the rows
    that now share a key, the one that was polled first is kept, and among those of one poll the one
    whose texts didn't change.
    """
    out = history
    for column in (spec.COUNTY, spec.PATHOGEN):
        out = join_small(out, main_texts(history, column), column)
    county, pathogen = F.col(f"main_{spec.COUNTY}"), F.col(f"main_{spec.PATHOGEN}")
    changed = (county != F.col(spec.COUNTY)) | (pathogen != F.col(spec.PATHOGEN))
    new = {spec.COUNTY: county, spec.PATHOGEN: pathogen}
    out = out.select(
        *[new.get(c, F.col(c)).alias(c) for c in spec.HISTORY_COLUMNS],
        F.col(spec.COUNTY).alias("stored_county"), F.col(spec.PATHOGEN).alias("stored_pathogen"), changed.alias("changed"),
    )
    first = Window.partitionBy(*spec.KEY).orderBy(spec.POLL, "changed", "stored_county", "stored_pathogen")
    return out.withColumn("kept", F.row_number().over(first) == 1).drop("changed")
