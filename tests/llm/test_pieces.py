"""Piece ids against the library that defines them, on texts made up for the test."""
import os
import random

import pytest
import sentencepiece

from stockwright.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def mixtures(encoder, n):
    """Random pieces and characters side by side, so that many could merge across."""
    rand, names = random.Random(2), list(encoder.ids)
    for _ in range(n):
        parts = [rand.choice(names) if rand.random() < 0.5 else rand.choice("aeio rstn \n()=\r▁①🙂") for _ in range(12)]
        yield "".join(parts[:rand.randint(1, 12)]).replace(pieces.SPACE, rand.choice([" ", pieces.SPACE]))


def test_ids_are_those_of_the_library(model):
    encoder, library = pieces.encoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["", " ", "\n", "<s></s><0x0A>", "\x00", "x" * 5000, "ab" * 3000, "é" * 700, *(" " * n for n in range(70))]
    for text in [*texts, *mixtures(encoder, 3000)]:
        assert encoder.encode(text).tolist() == library.encode(text), text


def test_search_steps_back(model):
    encoder = pieces.Encoder(model)
    refused = []
    encoder.compatible = lambda a, b, check=encoder.compatible: check(a, b) or refused.append((a, b))
    for text in mixtures(encoder, 300):
        encoder.encode(text)
    assert refused


def test_a_full_memory_changes_nothing(model, monkeypatch):
    texts = list(mixtures(pieces.encoder(model), 200))
    whole = [pieces.encoder(model).encode(t).tolist() for t in texts]
    monkeypatch.setattr(pieces, "MAX_KNOWN", 3)
    small = pieces.Encoder(model)
    assert [small.encode(t).tolist() for t in texts] == whole
    assert len(small) <= 3 and small.known_pairs <= 3


def test_table_of_texts(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [None, "", "Twice.", "Twice.", "  two  spaces ", "word " * 20_000]
    rows = [(None if i == 5 else i // 2, t, [i], "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, text string, ids array<int>, decoded string")  # the last two clash
    got = pieces.decode(pieces.encode(df, "id", "text", model), "ids", model).collect()
    assert sorted(map(str, pieces.encode(df, "id", "text", model, "decoded").collect())) == sorted(map(str, got))
    assert sorted(((r.id is None, r.id), r.ids, r.decoded) for r in got) == sorted(
        ((r[0] is None, r[0]), library.encode(r[1] or ""), r[1] or "") for r in rows)
    assert pieces.encode(df.limit(0), "id", "text", model).count() == 0


def test_no_model_of_any_size(tmp_path, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_MODEL_BYTES", 3)
    (tmp_path / "model").write_bytes(b"four")
    with pytest.raises(ValueError):
        pieces.read_model(str(tmp_path / "model"))
