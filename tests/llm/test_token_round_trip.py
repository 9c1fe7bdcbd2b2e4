"""Token ids and decoded texts of the query against the tokenizers library."""

import hashlib

import pytest
from tokenizers import Tokenizer

from freightlens.llm import queries


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_library(spark, data_root, folder):
    known = Tokenizer.from_file(queries.tokenizer_path())
    known.no_truncation()
    known.no_padding()
    found = queries.token_round_trip(spark, f"{data_root}/{folder}")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in rows:
        ids = known.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(known.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
