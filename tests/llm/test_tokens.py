"""Byte-level BPE and packing against the tokenizers' own libraries."""

import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from kettlebell.llm import bpe_tree, packing
from kettlebell.llm.queries import BYTE_BPE_PATTERN, tokenizer_file

SCHEMA = "doc_id long, text string, ids string, length int"
TEXTS = [None, "", " ", "Hello world, it's 2024!", "a" * 5000, "\n\n  x \t y z  ", "naïve 日本語 🙂🙂", "<|endoftext|> [UNK]", "word\x1cword\x85end", "ab " * 3000, "ﬁ Ǆ ß İ"]


def frame(spark, texts):
    return spark.createDataFrame([(i % 9, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def test_encoding_equals_the_library_and_decodes_back(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe_tree.encode(frame(spark, TEXTS), path, BYTE_BPE_PATTERN)
    got = bpe_tree.decode(encoded, path, BYTE_BPE_PATTERN).collect()
    expected = sorted((i % 9, library.encode(t or "", disallowed_special=()), (t or "").encode()) for i, t in enumerate(TEXTS))
    assert sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in got) == expected
    assert bpe_tree.encode(frame(spark, []), path, BYTE_BPE_PATTERN).count() == 0


def test_joining_at_any_border_gives_the_whole_encoding():
    codec = bpe_tree.codec(tokenizer_file("byte_bpe_50k.tiktoken"), BYTE_BPE_PATTERN)
    random = np.random.default_rng(2)
    for letters in ("ab", "etaoin", "=-", "日本"):
        data = "".join(random.choice(list(letters), 120)).encode()
        for cut in range(0, len(data), 7):
            assert codec.join(codec._leaf(data[:cut]) if cut else [], codec._leaf(data[cut:])) == codec._leaf(data)


def test_each_id_is_packed_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*TEXTS, *(f"row {i} " + "some words here " * (i * 7 % 400) for i in range(200))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(5), path, 1).collect()
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True  # their strings in a text are ordinary text
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids, at = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for held in by_sequence.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 2048 or at < 2048 and at & (at - 1) == 0
    assert packing.pack(frame(spark, []), path, 1).count() == 0
