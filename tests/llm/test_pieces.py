import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from coverbook.llm import pieces, words
from coverbook.llm.jobs import PIECE_MODEL, document_pieces
from coverbook.llm.vocabularies import read_vocabulary
from tests.llm.corpus import DOCUMENTS, sort_rows
from tests.support.compare import collect_column, values


def random_strings(count):
    rng = random.Random(0)
    alphabet = "    \n\r\tabeinst.1é▁梦☃😀"
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(count)]


def to_unigram_model(model_bytes, byte_fallback):
    """Convert a serialized SentencePiece model to a unigram model with random scores."""
    model = ModelProto.FromString(model_bytes)
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces[259:]:
        piece.score = -rng.uniform(2, 14)
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model.SerializeToString()


def test_edge_case_token_ids_match_sentencepiece(spark, odd_corpus):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
    encoded = [(doc_id, reference.encode(text or "")) for doc_id, text, *_ in DOCUMENTS]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert values(document_pieces(spark, odd_corpus)) == sort_rows(expected)


def test_bpe_encoding_matches_sentencepiece_and_round_trips(small_sample, monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_BYTES", 200_000)
    model_bytes = read_vocabulary(PIECE_MODEL)
    model = pieces.PieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    sample_texts = pq.read_table(f"{small_sample}/documents.parquet")[
        "text"
    ].to_pylist()
    char_runs = [char * length + "a" for char in " =-." for length in range(70)]
    for texts in (random_strings(3_000), sample_texts, char_runs, sample_texts[:5]):
        ids = model.encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts)
        assert model.decode(ids).to_pylist() == [
            text.replace("▁", " ") for text in texts
        ]


def test_long_unsegmented_text_encoding_matches_sentencepiece():
    model_bytes = read_vocabulary(PIECE_MODEL)
    rng = random.Random(0)
    alphabets = ["的一是不了龘。", "のにはをテスト", "กานเร้", "остаенир", "éèe—…"]
    texts = ["".join(rng.choices(alphabet, k=50_000)) for alphabet in alphabets]
    actual = pieces.PieceModel(model_bytes).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_proto=model_bytes).encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_finds_optimal_segmentation(byte_fallback):
    model_bytes = to_unigram_model(read_vocabulary(PIECE_MODEL), byte_fallback)
    texts = random_strings(2_000)
    actual = pieces.PieceModel(model_bytes).encode(pa.array(texts)).to_pylist()
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    # Ignore order: segmentations with the same pieces have the same score.
    assert list(map(sorted, actual)) == list(map(sorted, expected))


def test_decode_handles_null_special_and_invalid_ids(spark):
    rows = [(None,), ([],), ([1, 264, 2],), ([264, None, 99_999],), ([258],)]
    decoded_df = pieces.decode(
        spark.createDataFrame(rows, "piece_ids array<long>"), PIECE_MODEL
    )
    assert collect_column(decoded_df, "text") == ["", "", "a", "a ⁇  ⁇ ", "�"]
