"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tabstat.frames import create_local_dataframe
from tabstat.llm.jobs import PACKING_VOCABULARY, get_vocabulary_path
from tabstat.llm.tables import SCHEMAS
from tabstat.llm.tokens import ID_TYPE
from tabstat.scratch import materialize
from tests.llm.made_up import (
    make_documents_df,
    preserves_extra_columns,
    prose,
    make_spam,
)


def write_corpus(spark, output_dir, rows, labels):
    docs = make_documents_df(
        spark, [(*row, None, -1) for row in rows], SCHEMAS["documents"]
    )
    docs = docs.selectExpr(
        "*",
        "'own' AS score",
        "'own' AS rejected",
        "'own' AS spans",
        "'own' AS fingerprint",
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_local_dataframe(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {
        doc_id: prose(doc_id, {1: 1500, 9: 150_000}.get(doc_id, 120))
        for doc_id in range(200)
    }
    texts = clean_texts | {doc_id: make_spam(doc_id) for doc_id in range(200, 260)}
    texts |= {
        301: clean_texts[0],
        302: f"{clean_texts[1]} and",
        303: f"{prose(303)}\n{clean_texts[2][50:300]}\nend",
    }
    rows = [(doc_id, text, "en") for doc_id, text in texts.items()]
    rows += [
        rows[5],
        (300, prose(300, 120, "ru"), None),
        (None, clean_texts[6], None),
        (304, None, "en"),
        (305, "", None),
    ]
    docs = write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id < 200), 0) for doc_id in range(260)]
    )

    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    quality_filtered, language_filtered, deduplicated, passage_deduplicated, packed = (
        results
    )

    assert {row.doc_id for row in quality_filtered} - {304, 305} == {
        *clean_texts,
        None,
        300,
        301,
        302,
        303,
    }
    assert {row.doc_id for row in language_filtered} == {
        *clean_texts,
        None,
        301,
        302,
        303,
    }
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 303]
    expected = clean_texts | {303: f"{prose(303)}\n\nend"}
    assert {row.doc_id: (row.text, row.n_chars) for row in passage_deduplicated} == {
        doc_id: (t, len(t)) for doc_id, t in expected.items()
    }
    assert preserves_extra_columns(passage_deduplicated) and {
        row[-4:] for row in passage_deduplicated
    } == {("own",) * 4}
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    for doc_id, text in expected.items():
        ids = b"".join(row.ids for row in sorted(packed) if row.doc_id == doc_id)
        assert np.frombuffer(ids, ID_TYPE).tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
