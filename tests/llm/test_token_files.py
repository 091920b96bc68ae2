"""Token files against the tokenizer itself, and rank and select against plain lists. Texts are made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from verdant.llm import token_files


def test_matrix_answers_as_a_list_does():
    rng = np.random.default_rng(8)
    for size, top in ((1, 1), (64, 3), (700, 50_000), (700, 5)):
        ids = rng.integers(0, top, size).astype(np.uint32)
        matrix = token_files.WaveletMatrix.of(ids)
        assert (matrix.ids() == ids).all()
        for at in rng.integers(0, size, 20).tolist():
            value = int(ids[at])
            assert matrix.access(at) == value
            assert matrix.count(value, at) == int((ids[:at] == value).sum())
            assert matrix.select(value, matrix.count(value, at)) == at
        assert matrix.count(top + 70_000) == 0
        with pytest.raises(IndexError):
            matrix.select(int(ids[0]), size)
    assert len(token_files.WaveletMatrix.of(np.empty(0, np.uint32)).ids()) == 0


def test_files_hold_what_the_tokenizer_makes(spark, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    own = Tokenizer.from_str(content)
    texts = [
        None, "", " ", "a b", "a  b", " a", "a ", "x \n y", "it's 'sixty' 60 km", "é ü  ß   z", "tab\t \tend", "line\nbreak\n\n x",
        "<|endoftext|> is one id <|endoftext|>", "a <|endoftext|> b", "a<|endoftext|>  b <|endoftext|>c", "a\u0085b \u0085 c", "x \x1c y 　", "word " * 3000, "q" * 3000, "​ ​", "don 't",
    ]
    docs = spark.createDataFrame([(7 * i % 23, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    token_files.write_tokens(docs, content, 2, str(tmp_path / "t"))
    rows = sorted(token_files.token_summary(spark.read.parquet(str(tmp_path / "t"))).collect())
    start = 0
    for row, (doc_id, text) in zip(rows, sorted((7 * i % 23, t) for i, t in enumerate(texts)), strict=True):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids)), repr(text)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()), repr(text)
        start += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, "", 2, str(tmp_path / "e"))
    assert token_files.token_summary(spark.read.schema(token_files.FILE_SCHEMA).parquet(str(tmp_path / "e"))).count() == 0


def test_parts_encode_like_whole_texts():
    """White space and symbols of all kinds, made up for this test, where a cut could change the ids."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    texts = ["", " ", " lead", "two  spaces", "a \vb \v\vc", "x \n y", "a\n b\n\n c", "z 　q", "x \x85 y", "Ġa Ġ Ġb",
             "it's 12 34\n\n next", "<|endoftext|> hi", "a <|endoftext|> b", "a<|endoftext|><|endoftext|> b", "word word Word", "é 🙂 🙂x"]
    plain = Tokenizer.from_str(model)
    encode = token_files._encoder(model)
    for _ in range(2):  # new parts, then remembered ones
        ids, sizes = encode(pa.array([*texts, None]))
        wanted = [plain.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]
        assert sizes.tolist() == [len(w) for w in wanted]
        assert ids.tolist() == [i for w in wanted for i in w]
    assert encode(pa.array(["a <|endoftext|> b"]))[0].tolist().count(50256) == 1


def test_forgotten_parts_are_encoded_again(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    monkeypatch.setattr(token_files, "REMEMBERED", 40)
    token_files._encoder.cache_clear()
    plain, encode, rng = Tokenizer.from_str(model), token_files._encoder(model), np.random.default_rng(3)
    for size in (5, 30, 5, 90, 5, 5, 30):
        texts = [" ".join(["often", *(f"word{n}" for n in rng.integers(0, 200, size)), "seen"]) for _ in range(3)]
        ids, sizes = encode(pa.array(texts))
        wanted = [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(wanted, []) and sizes.tolist() == [len(w) for w in wanted]


def test_words_are_encoded_once_whatever_follows_them(monkeypatch):
    """The same words before many marks and line breaks, made up for this test."""
    import pyarrow as pa
    import tokenizers

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    plain, given = tokenizers.Tokenizer.from_str(model), []

    class Recorded:
        from_str = staticmethod(lambda content: Recorded())

        def __getattr__(self, name):
            return getattr(plain, name)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    texts = [f"so marmalade{mark} and tangerine{mark}\nSo it{mark}" for mark in (",", ".", "!", ";", "?!", "'s", "...", ")", "%%%", "")]
    monkeypatch.setattr(tokenizers, "Tokenizer", Recorded)
    token_files._encoder.cache_clear()
    try:
        ids, _ = token_files._encoder(model)(pa.array(texts))
    finally:
        token_files._encoder.cache_clear()
    assert ids.tolist() == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids]
    assert "".join(given).count("marmalade") == "".join(given).count("tangerine") == 1


@pytest.mark.parametrize("prefix", [False, True])
def test_cuts_never_change_ids(prefix):
    """Random mixtures, made up for this test, of characters that tokenizers treat differently."""
    import json

    import pyarrow as pa
    from tokenizers import AddedToken, Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = json.load(file)
    content["pre_tokenizer"]["add_prefix_space"] = prefix
    plain = Tokenizer.from_str(json.dumps(content))
    plain.add_tokens([AddedToken("<l>", lstrip=True), AddedToken("<r>", rstrip=True), AddedToken("cat", single_word=True)])
    signs = [*"abs'é .,-(1²\n\t\r\v\x00\x1c\x7f\x85\xa0  　​中䀀́Ġ", " ", " ", "  ", "'s", "'ll", "cat", "<l>", "<r>", "<|endoftext|>"]
    rng, encode = np.random.default_rng(6), token_files._encoder(plain.to_str())
    for _ in range(5):
        texts = ["".join(rng.choice(signs, rng.integers(0, 14))) for _ in range(600)]
        ids, sizes = encode(pa.array(texts))
        for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
            assert found.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
