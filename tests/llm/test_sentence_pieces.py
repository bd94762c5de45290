"""Pieces against the sentencepiece library itself, with and without a character map."""

import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lakehold.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces

TEXTS = ["", " ", "   ", "one", " Two  words ", "ﬁne １２① café café", "a\tb\nc\r\n", "▁mark ▁", "\x00zero\x01",
         "パパ \U0001f600 ก", "</s> <s> <unk> <0x0A>", "x" * 5000, "wide　space   ", "\x01", "­", "naïve " * 300]


def plain_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module", params=["as it is", "mapped", "mapped without byte pieces"])
def model(request, tmp_path_factory) -> str:
    """The public model, also with a character map and with unknown pieces instead of bytes."""
    if request.param == "as it is":
        return plain_model()
    with open(plain_model(), "rb") as f:
        proto = ModelProto.FromString(f.read())
    rules = ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    if "without" in request.param:
        proto.trainer_spec.byte_fallback = False
        for p in proto.pieces:
            if p.type == ModelProto.SentencePiece.BYTE:
                p.type = ModelProto.SentencePiece.NORMAL
    path = tmp_path_factory.mktemp("models") / "changed.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def random_texts() -> list[str]:
    rng = random.Random(7)
    letters = "ab c  ééﬁＡ①　▁\t\n\U0001f600ßİẞパ​."
    return ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(3000)]


def test_ids_and_normalized_texts_equal_the_library(model):
    library, own = SentencePieceProcessor(model_file=model), PieceModel(model)
    for text in TEXTS + random_texts():
        assert own.normalized(text.encode())[0].decode() == library.normalize(text), ascii(text)
        ids, places = own.encode(text.encode())
        assert ids.tolist() == library.encode(text), ascii(text)
        assert len(places) == len(ids) + 1 and (places[1:] >= places[:-1]).all() and places[-1] <= len(text.encode())


def test_places_cut_the_source_into_the_pieces():
    """Without a character map, each piece's bytes are its text."""
    own, library = PieceModel(plain_model()), SentencePieceProcessor(model_file=plain_model())
    for text in TEXTS + random_texts():
        raw = text.encode()
        ids, places = own.encode(raw)
        assert b"".join(raw[a:b] for a, b in zip(places, places[1:])) == raw
        for k, (a, b) in enumerate(zip(places, places[1:])):
            piece = library.id_to_piece(int(ids[k]))
            if not library.is_byte(int(ids[k])):
                piece = piece[1:] if k == 0 else piece
                assert raw[a:b].decode().replace(" ", "▁") == piece


def test_replaced_letters_keep_their_source(tmp_path):
    with open(plain_model(), "rb") as f:
        proto = ModelProto.FromString(f.read())
    rules = ModelProto.FromString(SentencePieceNormalizer(rule_name="nfkc").serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    (tmp_path / "m").write_bytes(proto.SerializeToString())
    text, places = PieceModel(str(tmp_path / "m")).normalized("aﬁx １".encode())
    assert text.decode() == "▁afix▁1"
    assert places.tolist() == [0, 0, 0, 0, 1, 1, 4, 5, 5, 5, 6, 9]


def test_tables_round_trip(spark):
    rows = [(k, t, "clash", "clash") for k, t in enumerate([*TEXTS, None, TEXTS[4]])] + [(None, "no id", None, None), (3, "one", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, doc string")
    library = SentencePieceProcessor(model_file=plain_model())
    found = decode_pieces(encode_pieces(docs, plain_model()), plain_model()).collect()
    expected = [(k, library.encode(t or ""), library.decode(library.encode(t or ""))) for k, t, *_ in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert encode_pieces(docs.limit(0), plain_model()).count() == 0
