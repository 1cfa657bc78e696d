"""Test the corpus queries on the full sample tables against Python references."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import get_physical_plan, parametrize_query_results
from tests.llm import plain
from tests.llm.corpus import to_multiset, words
from tillworks.llm import queries, settings
from tillworks.llm.tokens import resolve_tokenizer_path
from tillworks.sources.frames import Step


def parametrize_on_sample(query):
    return parametrize_query_results(query, on=["sample"])


def read_input_rows(
    result, table: str = "documents", columns=("doc_id", "text", "source")
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{result.data_dir}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_schema_starts_with(result, schema: str) -> None:
    assert ", ".join(map(" ".join, result.columns)).startswith(schema)


@parametrize_on_sample(queries.document_quality)
def test_document_quality(result):
    expected = [
        (doc_id, *plain.text_counts(text))
        for doc_id, text, _ in read_input_rows(result)
    ]
    assert to_multiset(row[:7] for row in result.rows) == to_multiset(expected)
    high_quality_ids = {
        doc_id
        for doc_id, label in read_input_rows(result, "labels", ("doc_id", "quality"))
        if label
    }
    assert all(
        row.kept != row.base_failed
        for row in result.rows
        if row.doc_id in high_quality_ids
    )
    assert any(row.n_removed_lines for row in result.rows)


@parametrize_on_sample(queries.sequence_packing)
def test_sequence_packing(result):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(settings.TOKENIZER_FILENAME))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text, _ in read_input_rows(result)
    }
    packed_counts = Counter()
    for row in sorted(result.rows, key=lambda row: (row.sequence_id, row.offset)):
        assert (row.sequence_id, row.offset) == divmod(packed_counts.total(), 4096)
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert set(dict(result.columns).values()) == {"bigint"}


@parametrize_on_sample(queries.simhash_components)
def test_simhash_components(result):
    fingerprints = {
        doc_id: plain.fingerprint(text) for doc_id, text, _ in read_input_rows(result)
    }
    components = plain.all_pairs_components(set(fingerprints.values()), 2)
    min_doc_ids = {}
    assert to_multiset(result.rows) == to_multiset(
        (doc_id, f"{fp % 2**64:016x}", min_doc_ids.setdefault(components[fp], doc_id))
        for doc_id, fp in sorted(fingerprints.items())
    )


@parametrize_on_sample(queries.source_mix)
def test_source_mix(result):
    assert_schema_starts_with(
        result, "doc_id bigint, size bigint, source_size bigint, target double"
    )
    sizes = plain.source_sizes(read_input_rows(result))
    targets = plain.compute_capped_targets(
        sizes, dict(zip(sizes, cycle([5, 2, 1]))), 1.5, 2
    )
    for source, target in targets.items():
        source_rows = [row for row in result.rows if row.source == source]
        assert sum(row.size for row in source_rows) == sizes[source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.01)


@parametrize_on_sample(queries.boilerplate_removal)
def test_boilerplate_removal(result):
    sources_by_line = defaultdict(set)
    for _, text, source in read_input_rows(result):
        for line in filter(words, text.split("\n")):
            sources_by_line[plain.normalise_line(line)].add(source)

    def is_content_line(line: str) -> bool:
        return len(sources_by_line[plain.normalise_line(line)]) < 10

    expected = {
        n: "\n".join(filter(is_content_line, text.split("\n")))
        for n, text, _ in read_input_rows(result)
    }
    assert {row.doc_id: row.text for row in result.rows} == expected
    assert any(row.n_removed_lines for row in result.rows)


@parametrize_on_sample(queries.url_verdicts)
def test_url_verdicts(result):
    assert_schema_starts_with(
        result, "page_id bigint, host string, path string, rule string, verdict"
    )
    urls = dict(read_input_rows(result, "pages", ("page_id", "url")))
    rule_verdicts = {rule.name: rule.verdict for rule in settings.URL_RULES}
    for row in result.rows:
        assert f"://{row.host}{row.path}" in urls.pop(row.page_id)
        model_verdict = "block" if row.score < row.threshold else "allow"
        assert row.verdict == rule_verdicts.get(row.rule, model_verdict)
    assert not urls
    model_agreement = [
        (row.score < row.threshold) == (row.verdict == "block") for row in result.rows
    ]
    assert (
        np.mean(
            [agrees for agrees, row in zip(model_agreement, result.rows) if row.rule]
        )
        > 0.9
    )


@parametrize_on_sample(queries.nearest_embeddings)
def test_nearest_embeddings(result):
    assert_schema_starts_with(
        result, "query_id bigint, rank int, vec_id bigint, score double"
    )
    rows = read_input_rows(result, "embeddings", ("vec_id", "embedding"))
    expected = plain.brute_force_neighbours(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    assert to_multiset(row[:2] for row in result.rows) == to_multiset(
        row[:2] for row in expected
    )
    actual = {(row.query_id, row.vec_id, row.score) for row in result.rows}
    assert (
        np.mean(
            [
                (query_id, vec_id, score) in actual
                for query_id, _, vec_id, score in expected
            ]
        )
        >= 0.95
    )


@parametrize_on_sample(queries.repeat_removal)
def test_repeat_removal(result):
    assert_schema_starts_with(
        result, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint"
    )
    assert to_multiset(result.rows) == to_multiset(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in plain.remove_repeated_spans(
            read_input_rows(result), 200
        )
    )


@parametrize_on_sample(queries.document_shards)
def test_document_shards(result):
    texts = [(doc_id, text.encode()) for doc_id, text, _ in read_input_rows(result)]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert to_multiset(row[:4] for row in result.rows) == to_multiset(expected)
    assert result.columns[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    assert all(row.grown_shard in (row.shard, 8) for row in result.rows)
    shard_sizes = Counter(row.shard for row in result.rows)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in result.rows) == expected_slots


@parametrize_on_sample(queries.secret_spans)
def test_secret_spans(result):
    expected_spans = {
        doc_id: plain.find_secrets_by_pattern(text)
        for doc_id, text, _ in read_input_rows(result)
    }
    for row in result.rows:
        spans = expected_spans.pop(row.doc_id)
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(span_strings)
    assert not expected_spans and any("credential" in row.spans for row in result.rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.source_mix,
        queries.boilerplate_removal,
        queries.url_verdicts,
        queries.document_shards,
    ],
)
def test_plans_avoid_python_workers_and_cross_joins(
    spark, data_dirs, monkeypatch, query
):
    plans, original_init = [], Step.__init__

    def capture_plan(step, df, *args):
        plans.append(get_physical_plan(df))
        original_init(step, df, *args)

    monkeypatch.setattr(Step, "__init__", capture_plan)
    plans.append(get_physical_plan(query(spark, data_dirs["sample"])))
    assert len(plans) > 1
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", " ".join(plans)
    )
