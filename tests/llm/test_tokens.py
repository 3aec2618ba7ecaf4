import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spark_pnl.llm import encoding
from spark_pnl.llm.packing import first_fit_decreasing, pack_documents
from spark_pnl.llm.token_counts import count_tokens
from spark_pnl.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from spark_pnl.session import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
# odd texts made up for the test
TEXTS = [
    None, "", " ", "a  b", "  lead", "trail \n", "x <|endoftext|> y", "A<|ENDOFTEXT|>b", "e\u0301\xa0 \u3000z", "\u0130\u03a3 \u0391\u03a3 x",
    "it's we'll 's", "tab\tx\r\n\r\ny", "12 345", "Foo, bar. Foo's", "word " * 3000, "w" * 500, "a\x1cb \x00 c", "same", "same",
]


def rows(spark):
    return spark.createDataFrame(
        [(i // 2 if i else None, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int, ids string"
    )


def library_ids(name):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, name))
        return model.encode
    model = Tokenizer.from_file(os.path.join(FOLDER, name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("segment", [40, encoding.SEGMENT_CHARS])
def test_words_give_the_tokens_of_the_whole_text(name, segment, monkeypatch):
    monkeypatch.setattr(encoding, "SEGMENT_CHARS", segment)
    draw, ids = random.Random(3), library_ids(name)
    letters = [*"ab \xc9'.,1\n\t \xa0e\u0301\u03a3\u3000-", "'s", "<|endoftext|>"]
    texts = [t or "" for t in TEXTS] + ["".join(draw.choices(letters, k=draw.randrange(80))) for _ in range(500)]
    found, sizes = encoding.WordEncoder(os.path.join(FOLDER, name), max_words=300).ids(texts)
    assert [a.tolist() for a in np.split(found, np.cumsum(sizes)[:-1])] == [ids(t) for t in texts]


def test_counts_match_the_library(spark):
    ids = library_ids("byte_bpe_50k.json")
    found = count_tokens(rows(spark), os.path.join(FOLDER, "byte_bpe_50k.json")).collect()
    want = [(i // 2 if i else None, len((t or "").encode()), len(ids(t or ""))) for i, t in enumerate(TEXTS)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("n", [1, 1024, 1025, 5000])
@pytest.mark.parametrize("high", [0, 3, 49_407, 2**32 - 1])
def test_blocks_round_trip(n, high):
    ids = np.random.default_rng(n).integers(0, 300, n).astype("<u4")
    ids[::17] = high
    blocks, index = encode_blocks(ids, start=8)
    assert decode_blocks(b"".join(blocks), index, 8)[:n].tolist() == ids.tolist()


def test_files_give_back_every_document_in_order(spark):
    folder, tokenizer = new_run_dir(spark, "token-test"), "word_bpe_49k.json"
    write_token_files(rows(spark), folder, os.path.join(FOLDER, tokenizer), file_tokens=500)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, *(i // 2 for i in range(1, len(TEXTS)))]
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    ids = library_ids(tokenizer)
    want = sorted(zlib.crc32(np.array([*ids(t or ""), 1], "<u4").tobytes()) for t in TEXTS)
    assert sorted(zlib.crc32(r["ids"]) for r in found) == want


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = random.Random(5).choices(range(1, 101), k=400)
    room, want = [100] * 400, {}
    for i in sorted(range(400), key=lambda i: (-sizes[i], i)):
        at = next(b for b, r in enumerate(room) if r >= sizes[i])
        want[i] = (at, 100 - room[at])
        room[at] -= sizes[i]
    assert first_fit_decreasing(sizes, 100) == [want[i] for i in range(400)]


def test_packing_places_each_token_once(spark):
    found = pack_documents(rows(spark), os.path.join(FOLDER, "word_bpe_49k.json"), length=64, group_tokens=2000).collect()
    ids = library_ids("word_bpe_49k.json")
    assert sum(r["length"] for r in found) == sum(len(ids(t or "")) + 1 for t in TEXTS)
    ends = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    whole = {tuple([*ids(t or ""), 1]) for t in TEXTS}
    for r in found:
        part = np.frombuffer(r["ids"], "<u4").tolist()
        assert any(len(w) == r["doc_tokens"] and list(w[r["start"] : r["start"] + r["length"]]) == part for w in whole)
