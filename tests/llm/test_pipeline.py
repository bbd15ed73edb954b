import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from planledger.llm.corpus import SCHEMAS
from planledger.sources.scratch import materialize
from tests.support.tables import to_multiset, to_records


def test_each_stage_removes_expected_documents_and_lines(spark, tmp_path):
    # All texts are synthetic.
    rng = random.Random(15)

    def random_line(n_words=60):
        syllables = ["th", "e", "an", "in", "er", "on", "st", "ou"]
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))

    footer = random_line()
    original = random_line()
    question = random_line(15)
    duplicate_text = random_line()
    texts = {
        1: random_line(20_000),
        2: None,
        3: "1234 !!",
        4: "совсем другой язык",
        5: f"{random_line()}\n{footer}",
        6: footer,
        7: f"{footer}\n{random_line()}",
        8: original,
        9: f"{original} then",
        10: f"{random_line()} {question} {random_line()}",
        11: duplicate_text,
        None: random_line(),
    }
    rows = [
        (doc_id, text, "en" if doc_id != 4 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[-2]], SCHEMAS["documents"])
    conflicting_columns = [
        "score",
        "lang_pred",
        "keep",
        "n_lines",
        "component_id",
        "term",
        "piece_ids",
    ]
    docs = docs.withColumns({name: F.lit("extra") for name in conflicting_columns})
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output = materialize(stage(spark, docs, str(tmp_path)))
        assert output.dtypes == docs.dtypes
        removed_ids[name] = sorted(
            doc_id
            for (doc_id,) in to_multiset(docs, "doc_id") - to_multiset(output, "doc_id")
        )
        docs = output
    assert removed_ids == {
        "language_id": [2, 3, 4],
        "line_dedup": [],
        "near_duplicates": [9, 11],
        "decontamination": [10],
    }
    remaining = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in to_records(docs)
    }
    expected = texts | {5: texts[5].partition("\n")[0], 6: ""}
    assert remaining == {
        doc_id: (expected[doc_id], len(expected[doc_id]))
        for doc_id in (1, 5, 6, 7, 8, 11, None)
    }
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert to_multiset(encoded, "doc_id", "round_trip") == {
        (doc_id, True): 1 for doc_id in remaining
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name in ("documents", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "piece_ids",
        "n_pieces",
        "round_trip",
    ]
