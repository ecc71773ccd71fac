"""Test the pipeline from raw documents to token IDs. The low-quality texts and the credential are synthetic."""

from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from careloom.llm.byte_bpe import ByteBpe
from careloom.llm.queries import BYTE_VOCABULARY
from careloom.llm.vocabularies import vocabulary_path
from careloom.sources.storage import stored
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, prose, write_corpus

CLEAN = prose(1, 200)
ITEM = prose(2, 30)
LONG = prose(3, 12_000)
TEXT_WITH_SECRET = f"{prose(4, 80)} password = hunter22 ok."
TEXTS = [
    CLEAN.upper(),
    CLEAN,
    " ".join(CLEAN.split()[:161]),
    f"{prose(5, 90)} {ITEM}",
    TEXT_WITH_SECRET,
    LONG,
    None,
    "too short",
]


def test_each_stage_processes_the_previous_stage_output(spark, tmp_path):
    encoded = corpus_pipeline.run(spark, write_corpus(tmp_path, TEXTS, [ITEM]))
    decoded = (
        ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY)).decode("ids").cast("string")
    )
    assert collect_sorted_rows(encoded, "doc_id", decoded) == [
        (1, CLEAN),
        (4, TEXT_WITH_SECRET.replace("hunter22", "[SECRET]")),
        (5, LONG),
    ]


def test_stages_preserve_schema_and_handle_null_empty_and_duplicate_rows(
    spark, tmp_path
):
    corpus_dir = write_corpus(tmp_path, [], [ITEM, None])
    rows = [
        (1, CLEAN),
        (1, CLEAN),
        (None, TEXT_WITH_SECRET),
        (2, None),
        (3, ""),
        (4, ITEM),
    ]
    extra_columns = dict.fromkeys(
        ["lang", "key_id", "kept", "row", "spans", "a.b"], lit(None).cast("string")
    )
    docs = stored(
        documents(spark, rows).withColumns(
            {"n_chars": length("text").cast("long"), **extra_columns}
        )
    )
    expected_ids = {
        "quality_rules": [None, 1, 1],
        "near_dedup": [None, 1, 2, 3, 4],
        "decontamination": [None, 1, 1, 2, 3],
        "secret_scan": [None, 1, 1, 2, 3, 4],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, corpus_dir))
        assert result.dtypes == docs.dtypes
        length_matches = col("n_chars").eqNullSafe(length("text"))
        assert collect_sorted_rows(result, "doc_id", length_matches) == [
            (doc_id, True) for doc_id in expected_ids[name]
        ]
    encoded = corpus_pipeline.encode(spark, docs, corpus_dir)
    assert collect_sorted_rows(encoded.filter("n_tokens = 0"), "doc_id") == [(2,), (3,)]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
