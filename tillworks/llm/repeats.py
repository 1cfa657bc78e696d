"""Exact substring deduplication using a suffix order built from a prefix-free parse.

Texts are parsed into phrases, which are shuffled as hashes. A phrase with a unique core contains no
repeated windows, while a phrase with a duplicated context contains only repeated windows. That
leaves the phrases at repeat boundaries. One representative of each is sorted by the parse that
follows it, which gives the parse's suffix array to a depth of one window. Each block is then
combined with the dictionary's suffix array to get the corpus suffix order, in which identical
windows are adjacent.

As a result, the more repetitive the corpus, the less data is sorted, and no stage collects all
occurrences of a passage in a single task.
"""

import operator
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    inline_outer,
    isnull,
    lag,
    length,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tillworks.llm.phrases import BlockSuffixOrder, ParsingSettings, lcp_with_boundaries
from tillworks.llm.rows import quoted_col, document_key, may_be_skewed
from tillworks.llm.text import let, encode_utf8
from tillworks.llm.workers import split_batches
from tillworks.operators.ordering import top_n_per_group
from tillworks.operators.skew import salted_join
from tillworks.sources.frames import materialize

_POSITION_COLUMNS = ["start", "lead", "windows"]
_PHRASES_PER_BLOCK = 2048
# A core is common if it occurs at least this many times in one batch of texts.
_COMMON_CORE_THRESHOLD = 4


def _parse_phrases(texts: DataFrame, settings: ParsingSettings) -> DataFrame:
    """Parse texts into phrases, flagging those with a common core as `is_common`.

    For each common core, all but one phrase per task are also flagged `set_apart` for salting.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_cores = np.empty(0, np.int64)
        for batch in split_batches(batches):
            parses = [
                np.array(settings.phrases(text.as_py()), np.uint64).reshape(-1, 6)
                for text in batch["text"]
            ]
            core, context, *int_columns = np.concatenate(parses).view(np.int64).T
            unique_cores, first_index, inverse, counts = np.unique_all(core)
            was_common = np.isin(unique_cores, common_cores)[inverse]
            common_cores = np.union1d(
                common_cores, unique_cores[counts >= _COMMON_CORE_THRESHOLD]
            )
            is_common = was_common | (counts >= _COMMON_CORE_THRESHOLD)[inverse]
            doc_indices = np.repeat(
                np.arange(len(parses)), [len(phrases) for phrases in parses]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_indices),
                    "core": core,
                    "context": context,
                    **dict(
                        zip(
                            [*_POSITION_COLUMNS, "copies"],
                            np.array(int_columns, np.int32),
                        )
                    ),
                    "is_common": is_common,
                    "set_apart": was_common
                    | is_common & (first_index[inverse] != np.arange(len(core))),
                }
            )

    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, core bigint, context bigint, "
        "start int, lead int, windows int, copies int, is_common boolean, set_apart boolean"
    )
    return texts.mapInArrow(parse, schema)


def _find_candidate_phrases(phrases: DataFrame) -> DataFrame:
    """Return phrases with a duplicated context (`is_repeated`), and one representative of each
    context that may share its core with another (`is_contested`).

    Phrases are grouped by core, and `set_apart` phrases are salted by partition id to bound the
    group size. Any matches missed due to salting are found later, since common cores are always
    flagged `is_contested`.
    """
    context = col("context")
    window_spec = Window.partitionBy("core", "task").orderBy(context, "key", "start")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    equals_previous = lag(context).over(window_spec).eqNullSafe(context)
    equals_next = F.lead(context).over(window_spec).eqNullSafe(context)
    contexts_differ = F.min(context).over(full_frame) != F.max(context).over(full_frame)
    return (
        phrases.withColumn("task", when(col("set_apart"), spark_partition_id()))
        .select(
            "key",
            *_POSITION_COLUMNS,
            "copies",
            (equals_previous | equals_next | (col("copies") > 1)).alias("is_repeated"),
            (
                ~equals_previous
                & (contexts_differ | bool_or("is_common").over(full_frame))
            ).alias("is_contested"),
        )
        .filter(col("is_repeated") | col("is_contested"))
    )


def _with_context_bytes(
    phrases: DataFrame, texts: DataFrame, settings: ParsingSettings
) -> DataFrame:
    """Return each phrase with its context bytes, split at the trigger into `head` and `tail`."""

    def extract_context(text: Column, phrase: Column) -> Column:
        start, lead, n_windows = (phrase[name] for name in _POSITION_COLUMNS)
        tail_bytes = n_windows + settings.window - 1 - lead
        return struct(
            start.alias("start"),
            n_windows.alias("windows"),
            substring(text, start + 1, lead).alias("head"),
            substring(text, start + lead + 1, tail_bytes).alias("tail"),
        )

    positions = phrases.groupBy("key").agg(
        collect_set(struct(*_POSITION_COLUMNS)).alias("phrases")
    )
    contexts = let(
        col("text"),
        lambda text: transform("phrases", lambda phrase: extract_context(text, phrase)),
    )
    return texts.join(positions.hint("merge"), "key").select("key", inline(contexts))


def _compare_windows(
    phrases: DataFrame,
    window_size: int,
    covered: Callable[[np.ndarray], np.ndarray],
    next_order: Callable[[bytes, bytes], bytes],
) -> DataFrame:
    """Sort phrases by the binary sort key `order` and compare their windows within each block.

    Repeated windows are emitted as resolved, with a null `order`; already resolved rows pass
    through. A window starting `lead` bytes before its trigger covers the first `covered(lead)`
    bytes of the sort key. If it shares that prefix with a block boundary, it may have duplicates in
    another block. Such windows are re-emitted as phrases with sort key `next_order(head, tail)`.
    """

    def compare_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        heads, tails = block["head"].to_pylist(), block["tail"].to_pylist()
        order = BlockSuffixOrder(heads, tails, block["windows"].to_numpy(), window_size)
        at_boundary = (
            covered(order.lead)
            <= lcp_with_boundaries(block["order"].to_pylist())[order.phrase]
        )

        def build_batch(
            run_starts: np.ndarray, run_lengths: np.ndarray, *byte_columns: list
        ) -> pa.RecordBatch:
            phrase_indices = order.phrase[run_starts]
            starts = (
                block["start"].to_numpy()[phrase_indices] + order.offset[run_starts]
            )
            columns = [
                block["key"].take(phrase_indices),
                starts,
                run_lengths,
                *byte_columns,
            ]
            return pa.record_batch(columns, schema=block.schema)

        run_starts, run_lengths = order.runs(order.repeated)
        nulls = [None] * len(run_starts)
        yield build_batch(run_starts, run_lengths, nulls, nulls, nulls)
        run_starts, run_lengths = order.runs(order.first & at_boundary)
        heads = [
            heads[i][offset:]
            for i, offset in zip(order.phrase[run_starts], order.offset[run_starts])
        ]
        tails = [tails[i] for i in order.phrase[run_starts]]
        yield build_batch(
            run_starts, run_lengths, heads, tails, list(map(next_order, heads, tails))
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PHRASES_PER_BLOCK):
            yield batch.filter(batch["order"].is_null())
            if block := batch.filter(batch["order"].is_valid()):
                yield from compare_block(block)

    sort_columns = ["order", "key", "start"]
    sorted_phrases = phrases.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_phrases.mapInArrow(compare_partition, phrases.schema.simpleString())


def _find_partial_repeats(phrases: DataFrame, settings: ParsingSettings) -> DataFrame:
    """Return the `[start, stop)` ranges of windows that have a duplicate in another phrase."""
    window_size = settings.window
    core_bytes = settings.core_bytes
    forward_pass = _compare_windows(
        phrases.withColumn("order", col("tail")),
        window_size,
        covered=lambda lead: window_size - lead,
        next_order=lambda head, tail: tail[:core_bytes] + head[::-1],
    )
    # At the start of a common passage, entire blocks share a tail and differ only in their heads.
    backward_pass = _compare_windows(
        forward_pass,
        window_size,
        lambda lead: core_bytes + lead,
        next_order=operator.add,
    )

    # The few windows at a block boundary in both passes are grouped by content, one copy per block.
    def extract_window(offset: Column) -> Column:
        text = substring("order", offset + 1, window_size)
        return struct(offset.alias("offset"), lit(1).alias("count"), text.alias("text"))

    is_resolved = isnull("order")
    unresolved = when(
        ~is_resolved, transform(sequence(lit(0), col("windows") - 1), extract_window)
    )
    start = col("start") + zeroifnull("offset")
    stop = start + coalesce("count", "windows")
    window_spec = Window.partitionBy("text", when(isnull("text"), col("key")))
    return (
        backward_pass.select("*", inline_outer(unresolved))
        .select("key", start.alias("start"), stop.alias("stop"), "text")
        .withColumn("met", count("*").over(window_spec))
        .filter(isnull("text") | (col("met") > 1))
        .select("key", "start", "stop")
    )


def _merge_windows_into_spans(windows: DataFrame, window_size: int) -> DataFrame:
    """Merge overlapping or adjacent repeated windows into sorted byte spans for each `key`."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.select("key", "start", (col("stop") + window_size - 1).alias("end"))
        .distinct()
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _find_repeated_spans(
    candidates: DataFrame, texts: DataFrame, settings: ParsingSettings
) -> DataFrame:
    """Return repeated `spans` per `key`. `texts` must retain at least two copies of duplicate rows."""
    stop = (col("start") + col("windows") * col("copies")).alias("stop")
    full_repeats = candidates.filter("is_repeated").select("key", "start", stop)
    unresolved = _with_context_bytes(candidates.filter("is_contested"), texts, settings)
    return _merge_windows_into_spans(
        full_repeats.union(_find_partial_repeats(unresolved, settings)), settings.window
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. The string cast is only for joining and never decodes."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")


def remove_repeats(
    docs: DataFrame,
    settings: ParsingSettings = ParsingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of `settings.window` bytes that occurs more than once in the corpus.

    Returns one row per input row, with `doc_id`, `n_bytes`, the removed `spans` as `[start, end)`
    ranges, and the `kept` bytes, which may not be valid UTF-8. Other columns are dropped.

    Substrings never cross document boundaries. Occurrences may overlap or be in the same document.
    They are matched against the original input, and all of them are removed. Duplicate rows
    therefore lose all their text unless it is shorter than a window; any number of duplicates is
    distributed across tasks. Null text is treated as empty, and long texts are not truncated.
    `docs` is read more than once, so pass a materialized DataFrame.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(
        key.alias("key"), encode_utf8(quoted_col(text_column)).alias("text")
    )
    candidates = materialize(_find_candidate_phrases(_parse_phrases(texts, settings)))
    if may_be_skewed(docs, key):
        # Two copies of a row suffice to mark all its windows as repeated. Join back to every copy.
        capped_texts = top_n_per_group(texts, ["key"], ["key"], 2)
        joined = salted_join(
            texts,
            _find_repeated_spans(candidates, capped_texts, settings),
            ["key"],
            "left",
        )
    else:
        # Both joins with `texts` are in the same query plan, so they reuse one shuffle.
        joined = texts.join(
            _find_repeated_spans(candidates, texts, settings).hint("merge"),
            "key",
            "left",
        )
    spans = coalesce("spans", array().cast("array<struct<start: int, end: int>>"))
    return joined.select(
        col("key.id").alias("doc_id"),
        length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        let(col("text"), lambda text: _remove_spans(text, spans)).alias("kept"),
    )
