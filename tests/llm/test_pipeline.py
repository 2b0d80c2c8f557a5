import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.packing import assemble_sequences
from shelfcast.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_NAME, read_table
from shelfcast.sources.scratch import materialize
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import arrow_table, to_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, n_chars bigint, row string, key string, length string"
)
FOOTER = "This footer stands under very many pages of one site"
QUESTION = generate_text(50, 30)


def write_data_dir(path, rows):
    full_rows = [
        (doc_id, text, text and len(text) or 0, "r", None, "l") for doc_id, text in rows
    ]
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, full_rows), path / "documents.parquet")
    benchmark = arrow_table("item_id bigint, text string", [(1, QUESTION)])
    pq.write_table(benchmark, path / "benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [(n, f"{generate_text(100 + n, 300)}\n{FOOTER}") for n in range(6)]
    rows += [
        (10, "too short"),
        (11, f"{generate_text(100, 300)} end"),
        (12, f"{generate_text(60, 99)} {QUESTION}"),
    ]
    data_dir = write_data_dir(tmp_path, rows + edge_case_rows())
    docs = read_table(spark, data_dir, "documents")
    dropped_ids_by_stage = [[10, 9000, 9001, 9002, 9003, 9005], [], [11, 9010], [12]]

    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        assert to_sorted_tuples(
            docs.select("doc_id").exceptAll(result.select("doc_id"))
        ) == [(n,) for n in dropped_ids]
        docs = result
    assert to_sorted_tuples(docs.filter(F.col("text").contains(FOOTER)), "doc_id") == [
        (5,)
    ]
    assert docs.filter("n_chars != length(text)").isEmpty()

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert to_sorted_tuples(packed.filter("piece = 0"), "doc_id") == to_sorted_tuples(
        docs, "doc_id"
    )


def test_training_sequences_can_be_assembled_from_output_alone(spark, tmp_path):
    rows = [(1, generate_text(1, 60)), (2, generate_text(2, 3000))]
    packed = corpus_pipeline.run(spark, write_data_dir(tmp_path, rows))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    actual = {}
    for chunk in packed.orderBy("piece").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual.setdefault(chunk.doc_id, []).extend(ids.tolist())

    encode = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    ).encode
    assert len(sequences) > 1
    assert actual == {
        n: [*encode(t, add_special_tokens=False).ids, END_OF_DOCUMENT_ID]
        for n, t in rows
    }


@pytest.mark.parametrize(
    "rows, kept",
    [([], []), ([(1, generate_text(1, 60)), (2, generate_text(1, 60))], [(1,)])],
)
def test_pipeline_end_to_end(spark, tmp_path, rows, kept):
    assert (
        to_sorted_tuples(
            corpus_pipeline.run(spark, write_data_dir(tmp_path, rows)), "doc_id"
        )
        == kept
    )
