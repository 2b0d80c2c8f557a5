"""Compare the exact corpus jobs with their reference SQL on sample data and edge cases."""

import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries, queries_sql
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import arrow_table, assert_same_rows, run_duckdb_query

REFERENCE_SQL = {
    queries.quality_ledger: queries_sql.QUALITY_METRICS_SQL,
    queries.shared_line_removal: queries_sql.LINE_DEDUP_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.near_copy_components: queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    line = generate_text(10, 12)
    question = generate_text(11, 20)
    texts = [text for _, text in edge_case_rows()]
    texts += [
        f"{generate_text(20 + n, 60)}\n{' ' * n}{line.upper()}\r\n\n{line}"
        for n in range(5)
    ]
    texts += [
        line,
        f"{generate_text(12, 200)} end",
        generate_text(12, 200),
        "# a b " * 40,
        "ÉÉ\n" * 60,
    ]
    texts += [
        question.title().replace(" ", ", "),
        f"{generate_text(13, 300)} {question}",
        "x Yes-or-no",
    ]
    items = [(10, question), (9, question), (2, "yes or no?"), (3, None), (4, "...")]

    data_dir = tmp_path_factory.mktemp("odd_corpus")
    docs = arrow_table("doc_id bigint, text string", enumerate(texts))
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(
        arrow_table("item_id bigint, text string", items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("folder", ["larger_sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(REFERENCE_SQL[job], data_dir)
    )
