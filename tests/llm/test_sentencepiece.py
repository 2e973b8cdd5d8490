"""Piece ids against the library's n-best search, and exact round trips."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from tests.llm.conftest import ODD_TEXTS, prose
from trialmart.llm.sentencepiece import PieceModel, decode, encode, encode_documents, segment


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_segmentation_is_the_best_scored_one(model):
    """The library searches the same pieces for the best path once its model is marked as a unigram one."""
    proto = model_format.ModelProto()
    proto.ParseFromString(model.content)
    proto.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(1)
    score = lambda ids: sum(model.processor.get_score(int(i)) for i in ids)
    for text in ["the thing", "naïve Übung", "日本語の文章", "abc" * 300, *(prose(rng, 20, "aeinorst") for _ in range(50))]:
        ids, _ = encode(pa.array([text]), model, {})
        assert score(ids) == score(library.nbest_encode(text, nbest_size=3)[0])


def test_a_long_text_is_committed_piece_by_piece_without_loss(model):
    text = " " + "ontheinter" * 2_000
    short = " " + "ontheinter" * 8
    assert segment(text, model)[:20] == segment(short, model)[:20]
    assert "".join(model.processor.id_to_piece(i) for i in segment(text, model)).replace("▁", " ") == text


def test_round_trip(model):
    texts = [*ODD_TEXTS, "  two  spaces ", "\n\n", " "]
    ids, offsets = encode(pa.array(texts), model, {})
    assert decode(ids, offsets, model).to_pylist() == [t or "" for t in texts]


def test_odd_rows_and_empty_tables(odd_docs, no_docs, model):
    rows = encode_documents(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(r.restored for r in rows)
    assert encode_documents(no_docs, model).count() == 0
