"""Lattice segmentation against the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from linkrank.llm import pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(library):
    rng = random.Random(6)
    whole = lambda: library.id_to_piece(rng.randrange(300, 32000)).replace("\u2581", rng.choice(["", " "]))
    glued = ["".join(whole() + rng.choice(["", "", " ", "\n"]) for _ in range(rng.randrange(80))) for _ in range(200)]
    odd = [None, "", " ", " " * 50, "\n\n \n x", "a\u2581b", "日本語 \U0001f600 é e\u0301\t\x00", "aaaaaaaaaaaaaaaaa " * 400, "the the  the   the"]
    return glued + odd + ["the"] * 3


@pytest.mark.parametrize("share", [1e-9, 1e-3, 2])
def test_ids_equal_the_library_and_decode_back(spark, model, share):
    library = SentencePieceProcessor(model_file=model)
    texts = made_up_texts(library)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = pieces.encode(docs, model, share=share)
    back = {r.doc_id: r for r in pieces.decode(found, model, text_col="again").collect()}
    for i, text in enumerate(texts):
        assert back[i].ids == (None if text is None else library.encode(text)), text
        assert back[i].again == (None if text is None else text.replace("\u2581", " "))


def test_odd_ids_are_spelled_out(spark, model):
    """Control ids, ids outside the model, nulls and half a character, made up for the test."""
    library = SentencePieceProcessor(model_file=model)
    word, byte = library.encode("the"), library.piece_to_id("<0xE6>")
    lists = [[1, *word, -5, 10**6, None], [], None, [byte], [*word, byte, *word], word]
    rows = spark.createDataFrame(list(enumerate(lists)), "n int, ids array<int>").coalesce(1)
    assert [r.text for r in pieces.decode(rows, model).orderBy("n").collect()] == ["the", "", None, "\ufffd", "the\ufffd the", "the"]


def test_empty_table(spark, model):
    none = spark.createDataFrame([], "text string")
    assert pieces.decode(pieces.encode(none, model), model).count() == 0
