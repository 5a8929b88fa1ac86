"""Distinct substation codes and their likely aliases, prepared for manual mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.text import normalize_text
from gridpanel.operators.graph import connected_components, one_edit_links
from gridpanel.operators.ordered import add_row_numbers
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import read_cleaned_outages
from gridpanel.plans.substations.matching import get_distinct_codes
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import materialize

# In shorter codes, a one-character difference is more likely a different station than a typo.
MIN_FUZZY_MATCH_LENGTH = 5


def substation_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Export the distinct raw codes as CSV, numbered in binary sort order."""
    codes = get_distinct_codes(read_cleaned_outages(spark, data_dir, period))
    numbered = add_row_numbers(codes, ["substationid"], "list_no")
    return OutputFolder(spark, output_dir).write_csv(
        "substation_list", numbered, ["list_no"]
    )


def substation_alias_groups(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Group likely spelling variants of a code, using each group's minimum code as its ID."""
    return find_alias_groups(read_cleaned_outages(spark, data_dir, period))


def find_alias_groups(df: DataFrame) -> DataFrame:
    """Return ``(substationid, group_id, group_size)`` for each distinct code in ``df``.

    Codes are linked if their normalised forms are equal and non-empty, or meet the minimum length
    and have an edit distance of one. Each group is a connected component of the resulting graph.
    """
    codes = materialize(
        get_distinct_codes(df).withColumn("node", normalize_text("substationid"))
    )
    nodes = (
        codes.filter(f"length(node) >= {MIN_FUZZY_MATCH_LENGTH}")
        .select("node")
        .distinct()
    )
    components = connected_components(one_edit_links(nodes, "node"))
    # A code with no alphanumerics uses its raw value, which cannot collide with a normalised code.
    members = codes.join(components, "node", "left").selectExpr(
        "substationid", "coalesce(root, nullif(node, ''), substationid) AS family"
    )
    groups = members.groupBy("family").agg(
        F.expr("min(substationid) AS group_id"), F.expr("count(*) AS group_size")
    )
    return members.join(groups, "family").drop("family")
