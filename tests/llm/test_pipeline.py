from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerspark.llm.frames import stored
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    sample,
    table,
    with_conflicting_columns,
    words,
)


def run_stages(spark, docs_df):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := stored(stage(spark, docs_df, None)))
    return results


def test_each_stage_processes_previous_stage_output(spark, small_data):
    sample_docs = sample(small_data)
    article = max(
        (doc["text"] for doc in sample_docs if doc["lang"] == "en"),
        key=lambda text: len(set(words(text))),
    )
    footer = " ".join(reversed(words(article)[:8]))
    rows = [
        (doc["doc_id"], f"{doc['text']}\n{footer}", doc["lang"], doc["source"], 0)
        for doc in sample_docs
    ]
    edge_cases = {
        900: None,
        901: "",
        902: "12 34",
        903: "совсем другое письмо " * 30,
        904: article + " the",
        905: footer,
    }
    rows += [
        *((doc_id, text, None, None, None) for doc_id, text in edge_cases.items()),
        rows[0],
    ]
    rows += [(None, " ".join(reversed(words(article))) * 30, None, None, None)]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows)
    ).withColumns({"score": lit("own"), "size": lit("own")})

    *filtered_dfs, packed_df = run_stages(spark, docs_df)
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    known_language, stripped, deduplicated, mixed = (
        df.collect() for df in filtered_dfs
    )
    id_counts = [
        Counter(row.doc_id for row in result)
        for result in (known_language, stripped, deduplicated, mixed)
    ]
    assert id_counts[0].keys() & edge_cases.keys() == {904, 905} and len(
        id_counts[0]
    ) > 0.98 * len(sample_docs)
    assert id_counts[0] - id_counts[1] == {905: 1}
    assert {row.doc_id for row in stripped if footer in row.text.splitlines()} == {0}
    assert (
        904 not in id_counts[2]
        and set(id_counts[2].values()) == {1}
        and len(id_counts[2]) > 0.8 * len(sample_docs)
    )
    assert set(mixed) < set(deduplicated) and set(id_counts[3].values()) <= {1, 2, 3}
    word_counts = [
        sum(len(words(row.text)) for row in result) for result in (mixed, deduplicated)
    ]
    assert word_counts[0] == pytest.approx(word_counts[1], rel=0.15)
    assert (
        Counter(row.doc_id for row in packed_df.where("piece = 0").collect())
        == id_counts[3]
    )
    assert {(row.score, row.size) for row in mixed} == {("own", "own")}
    assert_conflicting_columns_preserved(mixed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
