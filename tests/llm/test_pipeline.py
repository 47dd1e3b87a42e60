"""End-to-end test that each pipeline stage drops only the expected documents."""

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    encode_text,
    unpack_token_ids,
)
from trailmood.scratch import materialize


def test_stages_drop_expected_documents_and_pipeline_packs_remainder(spark, tmp_path):
    languages = list(SYLLABLES) * 40
    valid_rows = [
        (n, generate_text(n, 200, lang), lang, f"s{n % 4 // 3}")
        for n, lang in enumerate(languages)
    ]
    non_alphabetic = (200, "12 34 !!", "en", "s0")
    duplicate = (201, valid_rows[0][1].replace(" ", "", 3), "en", "s0")
    near_duplicate = (202, valid_rows[1][1] + " with five more words here", "de", "s1")
    docs = documents(spark, [*valid_rows, non_alphabetic, duplicate, near_duplicate])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        ids_by_stage.append(set(collect_by_id(docs, "text")))
    assert [ids ^ set(range(120)) for ids in ids_by_stage[:3]] == [
        {201, 202},
        {202},
        set(),
    ]
    assert ids_by_stage[3] < ids_by_stage[2] and 55 < len(ids_by_stage[3]) < 90

    chunks = (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    expected = [
        token
        for doc_id in sorted(ids_by_stage[3])
        for token in encode_text(valid_rows[doc_id][1], 0)
    ]
    assert [
        token for chunk in chunks for token in unpack_token_ids(chunk.ids)
    ] == expected
