"""Line-level deduplication: a line that appears on many distinct sites is treated as boilerplate.

Uses only DataFrame operations, so no Python code runs on the executors.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    struct,
    xxhash64,
)

from tillworks.llm.lines import explode_hashed_lines, collect_line_numbers, remove_lines
from tillworks.llm.rows import quoted_col, document_key, join_document_results
from tillworks.operators.skew import lookup
from tillworks.sources.frames import materialize


@dataclass(frozen=True)
class BoilerplateThreshold:
    """A line is boilerplate if it appears on at least `min_sites` distinct sites.

    Site counts are first estimated with HyperLogLog sketches of 2 ** `sketch_bits` registers. Lines
    estimated within `standard_errors` of the threshold, or within one site, are counted exactly.
    """

    min_sites: int = 10
    sketch_bits: int = 10
    standard_errors: float = 6.0

    @property
    def doubtful(self) -> tuple[int, int]:
        """The inclusive lower and upper bounds of the estimates that require an exact count."""
        relative_error = 1.04 / math.sqrt(2**self.sketch_bits)
        margin = max(
            1, math.ceil(self.standard_errors * relative_error * self.min_sites)
        )
        return self.min_sites - margin, self.min_sites + margin


def find_boilerplate_lines(
    lines: DataFrame, threshold: BoilerplateThreshold
) -> DataFrame:
    """Return each `line` whose distinct `site` count meets the threshold.

    The `counted` column flags lines that were counted exactly. Each task builds partial sketches
    that the aggregation merges, so a line on millions of sites costs one small sketch per task.
    """
    lower_bound, upper_bound = threshold.doubtful
    estimate = hll_sketch_estimate(hll_sketch_agg("site", threshold.sketch_bits))
    candidates = materialize(
        lines.groupBy("line")
        .agg(estimate.alias("sites"))
        .filter(col("sites") >= lower_bound)
    )
    is_borderline = col("sites") <= upper_bound
    confirmed = (
        lookup(
            lines.select("line", "site"),
            candidates.filter(is_borderline),
            ["line"],
            "left_semi",
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= threshold.min_sites)
        .select("line", lit(True).alias("counted"))
    )
    return confirmed.union(candidates.filter(~is_borderline).select("line", lit(False)))


def _exclude_first_occurrence(occurrences: DataFrame) -> DataFrame:
    position = struct("key", "line_no")
    materialized = materialize(occurrences)
    first_seen = materialize(
        materialized.groupBy("line").agg(F.min(position).alias("first"))
    )
    return lookup(materialized, first_seen, ["line"], "inner").filter(
        position != col("first")
    )


def remove_boilerplate(
    docs: DataFrame,
    threshold: BoilerplateThreshold = BoilerplateThreshold(),
    *,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Add `clean_text` (the text without boilerplate) and `removed_lines` (dropped line numbers).

    Line numbers are zero-based, and matching ignores differences in case, numbers and whitespace.
    With `keep_first`, each boilerplate line keeps its first occurrence in the document with the
    lowest id, so one copy of a widely syndicated article is retained.

    The `min_sites` threshold is inclusive. Duplicates within a site, including duplicate rows, do
    not increase a line's site count, and duplicate rows get the same result. Documents with a null
    site count as one site. Lines with no words are always kept, so null or empty text is unchanged.
    Texts and lines are hashed in full, regardless of length.
    """
    key = document_key(id_column, text_column)
    lines = materialize(
        explode_hashed_lines(
            docs, key, text_column, site=xxhash64(quoted_col(site_column))
        ).drop("bytes")
    )
    boilerplate = materialize(find_boilerplate_lines(lines, threshold).select("line"))
    removed = lookup(lines.drop("site"), boilerplate, ["line"], "left_semi")
    if keep_first:
        removed = _exclude_first_occurrence(removed)

    def build_output_columns(removals: Column) -> dict[str, Column]:
        return {
            "clean_text": remove_lines(quoted_col(text_column), removals["numbers"]),
            "removed_lines": coalesce(removals["numbers"], array().cast("array<int>")),
        }

    removals_by_doc = removed.groupBy("key").agg(
        collect_line_numbers().alias("numbers")
    )
    return join_document_results(docs, key, removals_by_doc, build_output_columns)
