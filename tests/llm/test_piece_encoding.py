"""Encoding through the table of marked words against the library on whole texts."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.llm import piece_encoding

ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b ", "▁", "a▁b", "</s> <s>", "\n a\t b", "\x00", "ﬁ é é 日本 🤖🤖", " " * 50_000 + "x",
    "x" * 50_000, "the cat sat " * 20_000,
]


@pytest.fixture(scope="module")
def whole():
    model = sentencepiece.SentencePieceProcessor(model_file=piece_encoding.model_file())
    return lambda text: (model.encode(text, add_eos=True), model.decode(model.encode(text, add_eos=True)))


@pytest.mark.parametrize("table_chars", [piece_encoding.TABLE_CHARS, 5])
def test_odd_texts(whole, table_chars):
    codec = piece_encoding.PieceCodec(piece_encoding.model_file(), table_chars)
    for text in ODD * 2:
        ids = codec.encode(text)
        assert (ids.tolist(), codec.decode(ids)) == whole(text)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" ▁a\nthe1,<"), st.characters(exclude_categories=["Cs"]))))
def test_any_text(whole, text):
    codec = piece_encoding.codec(piece_encoding.model_file())
    assert codec.encode(text).tolist() == whole(text)[0]


def test_columns(spark, whole, docs):
    table = docs([None, *ODD[:12]])
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = piece_encoding.encode(F.col("text"), model)
    got = table.select("text", ids.alias("ids"), piece_encoding.decode(ids, model).alias("back"))
    for row in got.collect():
        assert (row.ids, row.back) == whole(row.text or "")
    digests = table.select(piece_encoding.digests(F.col("text"), model).alias("d")).select("d.*").collect()
    assert [d.n_tokens for d in digests] == [len(whole(t or "")[0]) for t in [None, *ODD[:12]]]
    assert table.limit(0).select(ids).collect() == []
