"""Test the transducer cascade against the SentencePiece library."""

import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from revload.llm import pieces, queries
from revload.llm.corpus import get_tokenizer_path
from revload.llm.transducers import Piece, read_model
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_texts, table
from tests.results import get_physical_plan, collect_sorted_rows

VARIANTS = [
    "as_published",
    "unigram",
    "squeezing",
    "no_prefix",
    "nfkc",
    "no_bytes",
    "unigram+squeezing+nfkc+no_bytes",
    "user_pieces",
    "user_pieces+nfkc+no_bytes",
]

# Pieces that overlap, prefix one another, start with an out-of-vocabulary character or are not NFKC.
USER_PIECES = ["<Turn>", "<Turn>>", "n><", "\n", "\n\n", "ꙮa", "▁ﬁn▁", "aba"]

# Characters that NFKC composes, expands, removes or maps to spaces, plus some out of vocabulary.
NORMALIZATION_CHARS = (
    "aeAE \t\x01\u0301\u0302\u0323\u1100\u1161\u11a8\u3000\u200bｶﾞﬁ¨㍿ﷺ😀ꙮ"
)


@pytest.fixture(params=VARIANTS)
def model_path(request, tmp_path):
    """Return a path to the published model or a variant with other settings or synthetic weights."""
    model = read_model(get_tokenizer_path("piece_bpe_32k.model"))
    rng = random.Random(2)
    options = request.param.split("+")
    model.normalizer_spec.remove_extra_whitespaces = "squeezing" in options
    model.normalizer_spec.add_dummy_prefix = "no_prefix" not in options
    if "nfkc" in options:
        nfkc_proto = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf"
        ).serialized_model_proto()
        nfkc_spec = ModelProto.FromString(nfkc_proto).normalizer_spec
        model.normalizer_spec.precompiled_charsmap = nfkc_spec.precompiled_charsmap
    if "no_bytes" in options:
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            piece.type = Piece.CONTROL if piece.type == Piece.BYTE else piece.type
    if "user_pieces" in options:
        vocab = {piece.piece: piece for piece in model.pieces}
        for piece_text in USER_PIECES:
            (vocab.get(piece_text) or model.pieces.add(piece=piece_text)).type = (
                Piece.USER_DEFINED
            )
    if "unigram" in options:
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.randrange(4, 12) if piece.type == Piece.NORMAL else 0
    path = tmp_path / "variant.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def make_user_piece_texts(rng, count):
    parts = [*USER_PIECES, "<Tur", "ﬁn", *"n><ꙮab  "]
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(count)]


def test_encode_matches_sentencepiece(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(3)
    piece_texts = [
        processor.id_to_piece(n).replace("▁", " ") for n in range(259, len(processor))
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(14)))
        for parts in (
            piece_texts,
            piece_texts[:400],
            "ab  -=\n▁😀",
            NORMALIZATION_CHARS,
        )
        for _ in range(400)
    ]
    texts += [
        "".join(rng.choices(letters, k=5_000)) for letters in ("aeinrst", "ab", " ")
    ]
    texts += make_user_piece_texts(rng, 400)
    encoded_df = pieces.encode(make_documents_df(spark, texts), model_path).drop("text")
    assert collect_sorted_rows(encoded_df) == list(
        enumerate(processor.encode([text or "" for text in texts]))
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


@pytest.mark.parametrize("model_path", ["user_pieces+unigram"], indirect=True)
def test_unigram_path_score_matches_sentencepiece_with_fractional_weights(
    spark, model_path
):
    processor = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(1)
    texts = [*make_user_piece_texts(rng, 6_000), "".join(rng.choices("ab", k=5_000))]
    user_piece_scores = {
        processor.piece_to_id(piece): 0.1 * (len(piece.encode()) - 1)
        for piece in USER_PIECES
    }

    def score_path(ids):
        return sum(user_piece_scores.get(n, processor.get_score(n)) for n in ids)

    rows = pieces.encode(make_documents_df(spark, texts), model_path).collect()
    paths = [(row.ids, processor.encode(row.text)) for row in rows]
    ties = [(actual, expected) for actual, expected in paths if actual != expected]
    assert len(ties) <= len(texts) / 1_000
    for actual, expected in ties:
        assert score_path(actual) == pytest.approx(score_path(expected), abs=1e-6)
        assert processor.decode(actual) == processor.decode(expected)


def test_decode_matches_sentencepiece(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(5)
    edge_case_ids = processor.piece_to_id(
        ["<unk>", "▁", "▁▁", "▁the", "<0xC3>", "<0xA9>", "<0xF0>", "<0x20>"]
    )
    id_lists = [[], [1, 2]] + [
        [1] * rng.randrange(2) + rng.choices(ids, k=rng.randrange(7)) + [2]
        for ids in (
            range(3, len(processor)),
            edge_case_ids,
            processor.piece_to_id([*USER_PIECES, "▁the"]),
        )
        for _ in range(400)
    ]
    ids_df = table(spark, list(enumerate(id_lists)), "n int, ids array<int>")
    decoded_df = pieces.decode(ids_df, model_path)
    assert collect_sorted_rows(decoded_df.drop("ids")) == list(
        enumerate(map(processor.decode, id_lists))
    )


def test_null_or_out_of_range_ids_decode_as_unknown(spark):
    ids_df = table(
        spark,
        [(0, None), (1, [None]), (2, [-1]), (3, [10**6])],
        "n int, ids array<int>",
    )
    decoded_df = pieces.decode(ids_df, get_tokenizer_path("piece_bpe_32k.model")).drop(
        "ids"
    )
    assert collect_sorted_rows(decoded_df) == [
        (0, ""),
        (1, " ⁇ "),
        (2, " ⁇ "),
        (3, " ⁇ "),
    ]


def test_round_trip_fails_only_for_whitespace_marker(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    encoded_rows = pieces.encode_and_verify(
        docs, get_tokenizer_path("piece_bpe_32k.model")
    ).collect()
    assert [row.round_trip for row in encoded_rows] == [
        "▁" not in (row.text or "") for row in encoded_rows
    ]


def test_rejects_model_with_unused_pieces(spark, tmp_path):
    model = read_model(get_tokenizer_path("piece_bpe_32k.model"))
    model.pieces.add(piece="<turn>", type=Piece.UNUSED)
    (tmp_path / "plain.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="has unused"):
        pieces.encode(make_documents_df(spark, []), str(tmp_path / "plain.model"))


def test_query_encodes_every_document(spark, books):
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    ids_by_doc = {
        doc_id: processor.encode(text)
        for doc_id, text in read_texts(books["small"]).items()
    }
    expected = sorted(
        (doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()
    )
    assert (
        collect_sorted_rows(queries.sentencepiece_round_trip(spark, books["small"]))
        == expected
    )
