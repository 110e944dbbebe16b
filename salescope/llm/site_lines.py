"""Removal of boilerplate lines, which are those that many sites share, and of repeated passages.

Each line is known by a hash. The sites that show it are counted in a
HyperLogLog sketch for each hash, merged by aggregation, so a line on millions
of pages costs one small sketch a task. Where the estimate is too near the
threshold to decide, the sites are counted exactly. Of a line on ``MIN_SITES``
sites or more, the first occurrence (smallest document id, then line number)
stays and all others are removed, so no wording is lost from the corpus. Lines
of more than ``PASSAGE`` words are no common wording: of them, one occurrence
stays as soon as two documents have them, on whatever sites.

Lines are compared without the white space around them. Blank lines always
stay. A null site is a site of its own. Null texts have no lines and stay null.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import join_with_hot_keys, stored

# Sites that must share a line for it to be boilerplate.
MIN_SITES = 4
# Lines of more words than this are passages.
PASSAGE = 50
# Sketches have 2 ** PRECISION registers; their relative error is 1.04 / sqrt of that.
PRECISION = 10
# Estimates within so many errors of the threshold, and one site more, are checked exactly.
ERRORS = 4


def _lines(docs: DataFrame, site: str) -> DataFrame:
    each = docs.where("doc_id is not null").select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                                                   F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    line = F.trim(F.translate("line", "\t\r\x0b\x0c", "    "))
    return each.where(line != "").select(F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b")).alias("line"), "site", "doc_id", "line_no",
                                    F.col("line").rlike(rf"^\s*+(?:\S++\s++){{{PASSAGE}}}\S").alias("passage"))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Those of ``lines`` (line, site, doc_id, line_no, passage) on ``min_sites`` sites or more, and passages in two documents or more.

    Returns line (hash), copies and first (doc_id, line_no).
    """
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(PRECISION)).alias("sketch"), F.count(F.lit(1)).alias("copies"),
                                       F.min(F.struct("doc_id", "line_no")).alias("first"),
                                       (F.max("passage") & (F.min("doc_id") < F.max("doc_id"))).alias("repeated"))
    margin = 1 + ERRORS * 1.04 / 2 ** (PRECISION / 2) * min_sites
    likely = stored(spread.withColumn("sites", F.hll_sketch_estimate("sketch")).drop("sketch").where(
        F.col("repeated") | (F.col("sites") >= min_sites - margin) & (F.col("copies") >= min_sites)), "site_lines/likely")
    is_certain = F.col("repeated") | (F.col("sites") > min_sites + margin)
    certain, near = likely.where(is_certain).drop("repeated"), likely.where(~is_certain).drop("repeated")
    copies = near.agg(F.sum("copies")).first()[0] or 0
    exact = join_with_hot_keys(lines.select("line", "site"), near.select("line", "copies"), "line", "copies", copies).select(
        "line", "site").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("exact")).where(F.col("exact") >= min_sites)
    return certain.drop("sites").unionByName(near.drop("sites").join(exact.select("line"), "line", "left_semi"))


def remove_shared_lines(docs: DataFrame, site: str, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` (doc_id, text, ``site`` and any others) without boilerplate lines and repeated passages in text, and lines_removed.

    Rows without doc_id stay as they are. A column lines_removed is replaced.
    """
    @F.arrow_udf("string")
    def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts, cuts, strict=True):
            text, gone = text.as_py(), set(cut.as_py() or ())
            out.append(text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
        return pa.array(out, pa.string())

    lines = stored(_lines(docs, site), "site_lines/lines")  # hashes, so that texts are split once
    shared = stored(shared_lines(lines, min_sites), "site_lines/shared")
    copies = shared.agg(F.sum("copies")).first()[0] or 0
    cuts = join_with_hot_keys(lines.drop("site", "passage"), shared, "line", "copies", copies).where(
        F.struct("doc_id", "line_no") != F.col("first")).groupBy("doc_id").agg(F.collect_set("line_no").alias("lines_removed"))
    joined = docs.drop("lines_removed").join(cuts, "doc_id", "left")
    changed = without(F.when(F.col("lines_removed").isNotNull(), F.col("text")), F.col("lines_removed"))
    return joined.withColumns({"text": F.coalesce(changed, "text"), "lines_removed": F.coalesce(F.size("lines_removed"), F.lit(0))})
