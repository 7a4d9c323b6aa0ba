import random
from collections import Counter

import corpus_pipeline
from quayside.llm import byte_bpe, queries
from quayside.sources.scratch import materialize
from tests.helpers import rows
from tests.llm.corpus import documents, apply_random_edits, generate_prose


def write_data_folder(spark, data_dir, docs_df, labels):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(19)
    clean = {doc_id: generate_prose(rng, 300) for doc_id in range(30)}
    # Synthetic low-quality documents.
    low_quality = {
        doc_id: generate_prose(rng, 300).upper().replace(" ", "!! ")
        for doc_id in range(100, 110)
    }
    exact_duplicates = {
        200 + doc_id: clean[doc_id].replace(" ", "  ", 3) for doc_id in range(5)
    }
    near_duplicates = {
        300 + doc_id: apply_random_edits(rng, clean[doc_id], 2) + " more"
        for doc_id in range(3, 9)
    }
    texts = clean | low_quality | exact_duplicates | near_duplicates
    records = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in texts.items()
    ]
    docs_df = documents(
        spark,
        [
            *records,
            records[0],
            (None, clean[1], "a"),
            (400, None, "a"),
            (401, "", None),
        ],
        True,
    )
    labels = [
        *((doc_id, 1) for doc_id in range(15)),
        *((doc_id, 0) for doc_id in range(100, 106)),
    ]
    data_dir = write_data_folder(spark, tmp_path, docs_df, labels)
    columns = docs_df.columns
    stage_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_counts.append(
            Counter(
                doc_id
                for (doc_id,) in rows(docs_df, "doc_id")
                if doc_id not in (400, 401)
            )
        )

    assert stage_counts[0] == Counter(
        [*clean, *exact_duplicates, *near_duplicates, 0, None]
    )
    assert stage_counts[1] == Counter([*clean, *near_duplicates])
    assert stage_counts[2] == Counter(clean.keys())
    assert (
        set(stage_counts[3]) <= set(clean)
        and max(stage_counts[3].values()) == 2
        and 44 <= stage_counts[3].total() <= 46
    )
    assert stage_counts[4] == stage_counts[3]
    decoded_df = byte_bpe.decode(
        docs_df, queries.get_vocabulary_path(queries.BYTE_BPE_RANKS)
    )
    assert all(
        text == clean[doc_id] for doc_id, text in rows(decoded_df, "doc_id", "text")
    )


def test_materializing_token_ids_preserves_training_order(
    spark, like_a_cluster, tmp_path
):
    rng = random.Random(23)
    docs_df = documents(
        spark,
        [
            (doc_id, generate_prose(rng, rng.randrange(1, 30)), "ab"[doc_id % 2])
            for doc_id in range(200)
        ],
    )
    plan = rows(queries.plan_standard_curriculum(docs_df), "doc_id", "positions")
    expected_order = sorted(
        (position, doc_id) for doc_id, positions in plan for position in positions
    )
    for name, stage in corpus_pipeline.STAGES[-2:]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
    assert rows(docs_df, "sequence", "doc_id") == [
        (sequence, doc_id) for sequence, (_, doc_id) in enumerate(expected_order)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, documents(spark, []), [])
    )
    assert (result_df.columns, rows(result_df)) == (["doc_id", "sequence", "ids"], [])
