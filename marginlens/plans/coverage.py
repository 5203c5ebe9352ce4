"""Score written reports by the findings whose key terms they mention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finding_terms(reports: DataFrame, findings: DataFrame) -> DataFrame:
    """Per report an array ``findings`` with each finding's id, weight, terms asked and terms found.

    Terms and texts are compared in lower case and otherwise as written; null
    terms are ignored and repeated ones count once.  The findings are a short
    list kept by hand: they enter every report's row as one array, so the texts
    are read once and never shuffled.
    """
    terms = F.array_distinct(F.transform(F.array_compact(F.coalesce("must_mention", F.array())), F.lower))
    asked = findings.select(F.struct("finding_id", F.coalesce("weight", F.lit(0)).alias("weight"), terms.alias("terms")).alias("f"))
    listed = asked.agg(F.sort_array(F.collect_list("f"))).scalar()

    def found(finding: Column) -> Column:
        mentioned = F.filter(finding["terms"], lambda term: F.contains(F.col("_text"), term))
        return F.struct(
            finding["finding_id"].alias("finding_id"), finding["weight"].alias("weight"),
            F.size(finding["terms"]).alias("terms_asked"), F.size(mentioned).alias("terms_found"),
        )

    texts = reports.select("report_id", F.lower(F.coalesce("report_text", F.lit(""))).alias("_text"), listed.alias("_asked"))
    return texts.select("report_id", F.transform("_asked", found).alias("findings"))


def keyword_coverage(scored: DataFrame) -> DataFrame:
    """Per report the findings it covers, the weight it earns and the weight of all findings."""

    def weight(findings: Column) -> Column:
        return F.aggregate(findings, F.lit(0).cast("long"), lambda total, f: total + f["weight"])

    covered = F.filter("findings", lambda f: f["terms_found"] == f["terms_asked"])
    return scored.select(
        "report_id", F.transform(covered, lambda f: f["finding_id"]).alias("covered_findings"),
        weight(covered).alias("earned_weight"), weight(F.col("findings")).alias("total_weight"),
    )
