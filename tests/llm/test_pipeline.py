"""Test that the pipeline removes bad documents injected into the sample corpus and leaves clean ones unchanged."""

import random

import pytest

import corpus_pipeline
from panelcast.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.made_up import make_df, collect_sorted_rows, split_words


def test_each_stage_removes_expected_documents(spark, medium_dir, tmp_path):
    documents, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    non_toxic_df = documents.join(labels.filter("toxic = 0"), "doc_id").filter(
        "lang = 'en'"
    )
    words = [
        word
        for (text,) in collect_sorted_rows(non_toxic_df, "text")
        for word in split_words(text)
    ]
    rng = random.Random(0)

    def generate_text(num_words: int) -> str:
        return " ".join(rng.choices(words, k=num_words))

    # These documents, including the insults, are synthetic test data.
    original = generate_text(300)
    passage = generate_text(60)
    prefix = generate_text(100)
    suffix = generate_text(100)
    injected = {
        "clean": generate_text(80) + "\n\n" + generate_text(80),
        "no letters": "123 456 !!!",
        "null": None,
        "toxic": f"{generate_text(40)} you stupid idiot {generate_text(40)} worthless moron",
        "original": original,
        "exact copy": original,
        "near copy": original + " one more",
        "passage first": f"{passage} {suffix}",
        "passage last": f"{prefix}\n{passage}",
    }
    names_by_id = dict(enumerate(injected, 10**6))
    rows = [
        (doc_id, injected[name], None, None, len(injected[name] or ""))
        for doc_id, name in names_by_id.items()
    ]
    documents.union(make_df(spark, rows, SCHEMAS["documents"], False)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    retained = [
        set(injected),
        *(
            {
                names_by_id[doc_id]
                for (doc_id,) in collect_sorted_rows(df, "doc_id")
                if doc_id in names_by_id
            }
            for df in stage_dfs
        ),
    ]
    dropped = [before - after for before, after in zip(retained, retained[1:])]
    assert dropped == [
        {"no letters", "null"},
        {"toxic"},
        {"exact copy", "near copy"},
        set(),
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    assert stage_dfs[0].count() >= documents.count()

    final_rows = {
        names_by_id[row.doc_id]: row
        for row in stage_dfs[-1].filter("doc_id >= 1e6").collect()
    }
    expected_texts = {
        "clean": injected["clean"],
        "original": original,
        "passage first": suffix,
        "passage last": prefix + "\n",
    }
    assert {name: row.text for name, row in final_rows.items()} == expected_texts
    assert all(row.n_chars == len(row.text) for row in final_rows.values())
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(stage_dfs[-1], "doc_id")
    assert packed_df.filter("size(ids) != length OR offset + length > 2048").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, stage):
    texts = [
        *enumerate([None, "", "12 !? 34"]),
        *[(3, "The and of the.")] * 2,
        (None, "It is to that."),
    ]
    edge_case_df = make_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in texts],
        SCHEMAS["documents"],
    )
    all_ids = [0, 1, 2, 3, 3, None]
    distinct_ids = [0, 1, 2, 3]
    expected = {
        "language_id": [3, 3, None],
        "near_duplicates": distinct_ids,
        "packing": distinct_ids,
    }.get(name, all_ids)
    result = stage(spark, edge_case_df, small_dir)
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == expected
    assert name == "packing" or result.dtypes == edge_case_df.dtypes
    assert stage(spark, edge_case_df.limit(0), small_dir).count() == 0
