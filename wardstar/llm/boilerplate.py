"""Remove boilerplate lines shared across sites: menus, footers, cookie notices and licences."""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.corpus import document_key
from wardstar.operators.joins import broadcast_if_small
from wardstar.sources.scratch import materialize, materialize_with_count

MIN_SITES = 3

# An HLL sketch has 2 ** bits registers and a relative standard error of 1.04 / sqrt(registers).
SKETCH_BITS = 10
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove from `text` every line that occurs on at least `min_sites` distinct sites.

    Returns all rows and columns of `docs`, with the cleaned `text` and a `lines_removed` count.
    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept, as are
    lines repeated only within one site. Null sites don't count towards the threshold, but their
    documents are still cleaned. Null text stays null, and text with every line removed becomes an
    empty string. Duplicate rows are cleaned identically.

    With `keep_first`, each line is kept in the document with the lowest `doc_id` containing it, so
    that an article mirrored across many sites is not removed entirely.
    """
    occurrences = docs.select(
        document_key().alias("document"),
        F.col(site_col).cast("string").alias("site"),
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(" \t\r"))
    occurrences = occurrences.filter(trimmed != "").select(
        "document",
        "position",
        F.when(F.col("site").isNotNull(), F.xxhash64("site")).alias("site"),
        F.xxhash64(trimmed).alias("line"),
    )
    occurrences = materialize(occurrences, "lines")
    boilerplate = _materialize_for_join(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    )

    removals = occurrences.join(boilerplate, "line")
    if keep_first:
        removals = removals.filter(
            ~F.col("document.doc_id").eqNullSafe(F.col("first_doc_id"))
        )
    removals = removals.groupBy("document").agg(
        F.collect_set("position").alias("unwanted")
    )
    return _remove_lines(docs, removals)


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each `line` hash that occurs on at least `min_sites` sites, with its `first_doc_id`.

    Each task aggregates sites into one HyperLogLog sketch per line before the sketches are merged,
    so a line on millions of sites shuffles only a few hundred bytes per task. Exact distinct
    counts are computed only for estimates within the error margin of the threshold.
    """
    estimates = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("document.doc_id").alias("first_doc_id"),
    )
    margin = max(1, min_sites * _MARGIN_STD_ERRORS * 1.04 / sqrt(2**sketch_bits))
    estimates = materialize(
        estimates.filter(F.col("sites") >= min_sites - margin), "line-spread"
    )
    is_above_margin = F.col("sites") > min_sites + margin

    borderline = _materialize_for_join(estimates.filter(~is_above_margin).drop("sites"))
    exact_counts = occurrences.join(borderline, "line").groupBy("line", "first_doc_id")
    exact_counts = exact_counts.agg(F.count_distinct("site").alias("sites"))
    confirmed = exact_counts.filter(F.col("sites") >= min_sites)
    return estimates.filter(is_above_margin).unionByName(confirmed).drop("sites")


def _materialize_for_join(lines: DataFrame) -> DataFrame:
    """Materialize `lines` and broadcast if small; otherwise Spark can split skewed join keys."""
    return broadcast_if_small(*materialize_with_count(lines, "line-hashes"))


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the lines at the given positions. This join is the only step that shuffles text."""

    def filter_lines(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "unwanted")
        return F.transform(positions, lambda position: lines[position])

    lines = F.split("row.text", "\n")
    # Wrap in a single-element array so the text is split once rather than once per line.
    retained_lines = F.transform(F.array(lines), filter_lines)[0]
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    joined = keyed_docs.join(removals, "document", "left")
    joined = joined.select(
        "row", F.when(F.col("unwanted").isNotNull(), retained_lines).alias("kept")
    )
    removed_count = F.coalesce(F.array_size(lines) - F.array_size("kept"), F.lit(0))
    cleaned_row = F.col("row").withField(
        "text", F.coalesce(F.array_join("kept", "\n"), "row.text")
    )
    cleaned_row = cleaned_row.withField("lines_removed", removed_count.cast("long"))
    return joined.select(cleaned_row.alias("row")).select("row.*")
