"""Token counts and token files against the tokenizers library."""

import os
import tempfile
import zlib

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from tabscope.llm.token_counts import token_counts, vocabulary
from tabscope.llm.token_files import pack, read_tokens, unpack, write_tokens

# Made up for the test: white space, marks and scripts that tokenizers treat in their own way.
TEXTS = [None, "", " ", "a  b", " lead and trail ", "it's John's  'S", "x <|endoftext|> y", "日本語 123abc\n\n new", "tab\t\tx \n y",
         "▁mark ▁ ", "éa\x1cb\x85c", "plain words " * 50, "unbroken" * 3000]


def _docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (3, "again", 1)], "doc_id long, text string, n_tokens int")


def test_counts_equal_the_unigram_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # The library wants pieces for unknown characters and bytes. They would match in texts, which here have none.
    marks = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    same = Tokenizer(models.Unigram(marks + vocabulary(path), unk_id=0, byte_fallback=True))
    same.pre_tokenizer = pre_tokenizers.Metaspace()
    found = token_counts(_docs(spark).where("doc_id is not null and text <> 'again' or text is null"), path).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(same.encode(t or "").ids) for i, t in enumerate(TEXTS)}
    assert token_counts(_docs(spark).limit(0), path).count() == 0


def test_control_pieces_in_texts_are_spelled_out(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = Tokenizer(models.Unigram([("", 0.0), *vocabulary(path)], unk_id=0))
    plain.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = ["<s>old price</s> new", "<0x41> and <unk>"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts(docs, path).collect()}
    assert found == {i: len(plain.encode(text).ids) for i, text in enumerate(texts)} and found[0] > 8


def test_files_round_trip(spark):
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), tempfile.mkdtemp()
    tokenizer = Tokenizer.from_file(path)
    write_tokens(_docs(spark), path, f"{folder}/all")
    rows = sorted(read_tokens(spark, f"{folder}/all").collect(), key=lambda r: r.start)
    expected = [(None, "no id"), *sorted([*enumerate(TEXTS), (3, "again")], key=lambda row: (row[0], row[1] or ""))]
    at = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, at, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    some = read_tokens(spark, f"{folder}/all", rows[4].start, rows[9].start).collect()
    assert sorted(r.start for r in some) == [r.start for r in rows[4:9]]
    write_tokens(_docs(spark).limit(0), path, f"{folder}/none")
    assert read_tokens(spark, f"{folder}/none").count() == 0


def test_packing_any_width():
    for width in (1, 7, 13, 16, 17, 32):
        ids = np.random.default_rng(width).integers(0, 2**width, 1001, dtype=np.uint64).astype("<u4")
        assert (unpack(pack(ids, width), width, 13, 997) == ids[13:997]).all()
