import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from accesslens.llm.packing import assemble_sequences
from accesslens.llm.queries import END_ID, SCHEMAS, TOKENIZER_FILE
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import get_shared_root
from tests.llm.support import edge_case_texts, prose, table, words
from tests.support import to_multiset, column

# The card number, the token and the corrupted text are synthetic test data.
CARD_NUMBER = "4111111111111111"
TEXTS = [
    *(prose(n, 150) for n in range(40)),
    f"{prose(40)} {CARD_NUMBER},token=abcdefgh",
    prose(0, 150),
]
TEXTS += ["$$$ ".join(words(prose(41, 150))), None]
SOURCES = ["a", "b", None]
EXTRA_COLUMNS_SCHEMA = f"{SCHEMAS['documents']}, kept string, size string, n_card string, `a.length` string"


def write_tables(spark, data_dir, rows, trusted_ids) -> str:
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = table(spark, [(n, 1, 0) for n in trusted_ids], SCHEMAS["labels"])
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    rows = [
        (n, text, "xx", SOURCES[n % 3], len(text or "")) for n, text in enumerate(TEXTS)
    ]
    data_dir = write_tables(spark, tmp_path, rows, range(30))
    inputs = []

    def spy_on(stage):
        return lambda spark, docs, path: inputs.append(docs.collect()) or stage(
            spark, docs, path
        )

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    scratch_root = Location(spark, get_shared_root(spark))
    entries_before = set(scratch_root.names())
    packed = corpus_pipeline.run(spark, data_dir)

    _, filtered, deduped, redacted, mixed = inputs
    assert to_multiset(filtered) == to_multiset(rows[:42]) and to_multiset(
        deduped
    ) == to_multiset(rows[:41])
    ((doc_id, text, *_),) = to_multiset(redacted) - to_multiset(deduped)
    assert (doc_id, len(text)) == (40, len(TEXTS[40])) and CARD_NUMBER not in text
    assert text.endswith(",token=[SECRET]")
    word_counts = [
        sum(len(words(row.text)) for row in mixed if row.source == s) for s in SOURCES
    ]
    assert word_counts == [round((40 * 150 + 61) * weight / 8) for weight in (5, 2, 1)]
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert column(packed.filter("piece = 0"), "doc_id") == sorted(
        row.doc_id for row in mixed
    )
    assert len(set(scratch_root.names()) - entries_before) == 1

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    sequences = (
        np.frombuffer(row.ids, "<u4") for row in assemble_sequences(packed).collect()
    )
    pieces = (
        p for ids in sequences for p in np.split(ids, np.flatnonzero(ids == END_ID) + 1)
    )
    decoded = [tokenizer.decode(piece[:-1].tolist()) for piece in pieces if len(piece)]
    assert sorted(decoded) == sorted(row.text for row in mixed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    texts = [
        *enumerate(edge_case_texts()),
        (None, prose(3)),
        (20, prose(4)),
        (20, prose(4)),
    ]
    rows = [(n, text, None, None, None, *"mine") for n, text in texts]
    docs = table(spark, rows, EXTRA_COLUMNS_SCHEMA)
    result = stage(spark, docs, write_tables(spark, tmp_path, [], []))
    actual = result.collect()
    dropped_ids = {
        "quality": {*range(6), 7},
        "near_duplicates": {1, 2, 9},
        "mixing": {0, 1, 2},
    }
    assert {row.doc_id for row in actual} == {n for n, _ in texts} - dropped_ids.get(
        name, set()
    )
    if name != "packing":
        assert result.columns == docs.columns and {row[5:] for row in actual} == {
            tuple("mine")
        }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
