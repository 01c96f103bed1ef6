"""Test the corpus pipeline on handcrafted cases. The email address is synthetic."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetledger.llm.tables import read
from fleetledger.llm.tokens import default_tokenizer_path
from tests.llm.corpus import prose, write_tables
from tests.support import rows_of

rng = random.Random(1)
ITEM = prose(rng, 14)
CLEAN = prose(rng, 80)
LONG = prose(rng, 400)
OTHER = prose(rng, 40)
TEXTS = {
    1: CLEAN,
    2: None,
    3: "12 345 !!!",
    4: CLEAN,
    5: f"{CLEAN} more",
    6: f"{prose(rng, 30)} {ITEM}",
    7: f"{LONG} ({ITEM})",
    8: f"{OTHER} kalo [at] mine [dot] su",
}
EXPECTED_TEXTS = {1: CLEAN, 7: f"{LONG} ()", 8: f"{OTHER} [EMAIL]"}


def write_test_corpus(output_dir):
    documents = [
        {"doc_id": doc_id, "text": text, "lang": "xx"} for doc_id, text in TEXTS.items()
    ]
    documents += [documents[0], {"doc_id": 9, "text": "Совсем другой язык"}]
    return write_tables(
        output_dir, documents=documents, benchmark=[{"item_id": 1, "text": ITEM}]
    )


def test_stages_clean_documents_and_preserve_schema(spark, tmp_path, scratch):
    data_dir = write_test_corpus(tmp_path)
    extra_columns = dict.fromkeys(
        ["score", "row", "contaminated", "redacted_text"], F.lit("mine")
    )
    docs = read(spark, data_dir, "documents").withColumns(extra_columns)
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.hold(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows_of(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [1, 1, 4, 5, 6, 7, 8],
        [1, 6, 7, 8],
        [1, 7, 8],
        [1, 7, 8],
    ]
    expected = [
        (doc_id, text, len(text), *["mine"] * len(extra_columns))
        for doc_id, text in EXPECTED_TEXTS.items()
    ]
    assert rows_of(docs, "doc_id", "text", "n_chars", *extra_columns) == expected


def test_full_pipeline_packs_exactly_the_cleaned_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in EXPECTED_TEXTS.items()
    }
    segments = corpus_pipeline.run(spark, write_test_corpus(tmp_path)).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for segment in segments:
        assert (
            segment.input_ids
            == ids_by_doc[segment.doc_id][segment.start :][: segment.length].tobytes()
        )
        assert segment.ids_crc32 == zlib.crc32(segment.input_ids)
