"""Test the standard corpus queries on the sample corpus, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetwatt.llm import queries, statements
from fleetwatt.llm.corpus import read_table
from fleetwatt.llm.decontamination import drop_contaminated
from fleetwatt.llm.line_dedup import remove_repeated_lines
from fleetwatt.llm.mixing import mix_documents
from fleetwatt.llm.near_duplicates import drop_near_duplicates
from fleetwatt.llm.quality_classifier import drop_low_quality, train_quality_model
from fleetwatt.session import using_settings
from tests.event_log import recording
from tests.llm.support import prose
from tests.support import assert_same_rows

QUERIES = [
    queries.texts_without_repeats,
    queries.duplicate_classes,
    queries.language_model_scores,
    queries.source_mix,
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.rule_verdicts,
    queries.document_languages,
    queries.pseudonymised_documents,
]

NULL_TEXT, EMPTY, BLANK, LONG, REPEATED, COPY, LEAK = range(1, 8)
LONG_TEXT = "\n".join(prose(f"long {n}", 50) for n in range(3000))
EDGE_CASE_DOCUMENTS = [
    (NULL_TEXT, None, "en", "a"),
    (EMPTY, "", None, None),
    (BLANK, " \n\t\n", "en", "a"),
    (LONG, f"{LONG_TEXT}\n{prose('item', 20)} 192.0.2.17", "en", "b"),
    *[(REPEATED, prose("repeated"), "en", "a")] * 2,
    (COPY, prose("repeated"), "en", None),
    (LEAK, f"{prose('leak')} {prose('item', 20)}", None, "a"),
    (None, prose("no id"), "en", "a"),
    (None, None, None, None),
    *((-(2**63) + n, prose(n), "en", "a") for n in range(20)),
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "cut",
    "size",
    "origin",
    "copies",
    "n_rows",
    "score",
    "kept",
    "held_out",
    "lot",
    "a.b",
]


def write_corpus(output_dir, n_rows: int | None = None) -> str:
    docs = pa.table(
        list(zip(*EDGE_CASE_DOCUMENTS)), ["doc_id", "text", "lang", "source"]
    )
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(
            name, pa.array([{name: 1}] * len(docs), pa.map_(pa.string(), pa.int8()))
        )
    labels = pa.table(
        {
            "doc_id": [REPEATED, REPEATED, None, 99],
            "quality": [1, None, 0, 0],
            "toxic": [None, 0, 1, 1],
        }
    )
    benchmark = pa.table(
        {
            "item_id": [1, 1, None, 2],
            "text": [prose("item", 20)] * 2 + ["", None],
            "hash": [0] * 4,
        }
    )
    for name, table in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(table[:n_rows], output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="module")
def results(spark, sample_dir, odd_dir, tmp_path_factory):
    """Collect dtypes and rows for each query and corpus. Small queries mostly wait, so run them concurrently."""
    corpus_dirs = {
        "sample": sample_dir,
        "odd": odd_dir,
        "empty": write_corpus(tmp_path_factory.mktemp("no_corpus"), 0),
    }

    def run_query(case: tuple) -> tuple:
        result_df = case[0](spark, corpus_dirs[case[1]])
        return case, (result_df.dtypes, result_df.collect())

    with using_settings(
        spark, {queries.SECRET_CONFIG_KEY: "made up for the tests"}
    ), ThreadPoolExecutor(5) as pool:
        return dict(
            pool.map(
                run_query,
                [(query, corpus) for query in QUERIES for corpus in corpus_dirs],
            )
        )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row_and_handles_empty_input(results, query):
    assert sorted(str(row.doc_id) for row in results[query, "odd"][1]) == sorted(
        str(row[0]) for row in EDGE_CASE_DOCUMENTS
    )
    assert results[query, "empty"] == (results[query, "sample"][0], [])
    first, second = (
        tuple(row) for row in results[query, "odd"][1] if row.doc_id == REPEATED
    )
    assert first == tuple(
        pytest.approx(value) if isinstance(value, float) else value for value in second
    )


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (
            queries.language_model_scores,
            "n_tokens",
            {NULL_TEXT: 1, EMPTY: 1, BLANK: 1, LONG: 150_022},
        ),
        (queries.source_mix, "taken", {NULL_TEXT: 0, EMPTY: 0, BLANK: 0, COPY: 300}),
        (
            queries.benchmark_leaks,
            "item_ids",
            {NULL_TEXT: [], EMPTY: [], LONG: [1], LEAK: [1], COPY: []},
        ),
        (
            queries.pseudonymised_documents,
            "text",
            {NULL_TEXT: None, EMPTY: "", BLANK: " \n\t\n"},
        ),
        (queries.pseudonymised_documents, "n_replaced", {NULL_TEXT: 0, LONG: 1}),
        (
            queries.rule_verdicts,
            "kept",
            {NULL_TEXT: False, EMPTY: False, BLANK: False, LONG: True, COPY: True},
        ),
        (
            queries.duplicate_classes,
            "class_id",
            {NULL_TEXT: NULL_TEXT, EMPTY: EMPTY, BLANK: BLANK, COPY: REPEATED},
        ),
        (
            queries.document_languages,
            "lang_pred",
            {NULL_TEXT: "und", EMPTY: "und", BLANK: "und", LEAK: "en"},
        ),
        (
            queries.quality_scores,
            "kept",
            {NULL_TEXT: False, EMPTY: False, BLANK: False, LONG: True, COPY: True},
        ),
        (
            queries.texts_without_repeats,
            "text",
            {NULL_TEXT: None, BLANK: " \n\t\n", EMPTY: ""},
        ),
        (
            queries.texts_without_repeats,
            "text",
            {REPEATED: prose("repeated"), COPY: ""},
        ),
    ],
)
def test_edge_case_rows_return_expected_values(results, query, column, expected):
    assert {
        row.doc_id: row[column]
        for row in results[query, "odd"][1]
        if row.doc_id in expected
    } == expected


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.language_model_scores, "UNIGRAM_SCORES"),
        (queries.source_mix, "SOURCE_SIZES"),
        (queries.rule_verdicts, "TEXT_STATISTICS"),
    ],
)
def test_counts_match_duckdb(results, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(statements, statement))
        actual = [
            tuple(row[name] for name in expected.columns)
            for row in results[query, "sample"][1]
        ]
        assert_same_rows(actual, expected.fetchall())


def test_language_detection_is_accurate_on_held_out_sample(results, sample_dir):
    expected_languages = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    _, rows = results[queries.document_languages, "sample"]
    is_correct = [
        row.lang_pred == expected_languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


@pytest.mark.parametrize("query", [queries.source_mix, queries.rule_verdicts])
def test_mixing_and_rules_run_no_python_on_executors(spark, odd_dir, query):
    with recording(spark) as event_log:
        query(spark, odd_dir).collect()
    assert not [
        node
        for node in event_log.nodes("")
        if any(name in node for name in ("Python", "Arrow", "Pandas", "RDD"))
    ]


def test_chained_filters_preserve_extra_columns(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    filtered_df = drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, odd_dir, "labels"))
    )
    filtered_df = drop_contaminated(
        drop_near_duplicates(remove_repeated_lines(filtered_df)),
        read_table(spark, odd_dir, "benchmark"),
    )
    clean_rows = docs.where(
        "doc_id < 0 OR doc_id IS NULL AND text IS NOT NULL"
    ).collect()
    assert_same_rows(
        mix_documents(filtered_df, [1]),
        [*map(tuple, clean_rows), tuple(docs.where(f"doc_id = {REPEATED}").first())],
    )
