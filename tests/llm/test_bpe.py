"""Made-up texts, compared with the public tokenizer library."""

import base64
import hashlib
import os
import random

import numpy as np
import tiktoken

from ticketlake.llm.bpe import SPLIT_PATTERN, encode_texts

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_same_ids_as_the_library_and_exact_round_trip(spark):
    rng = random.Random(1)
    some = "abcdeé ßñ'stre 012\n\t 漢字🙂!?-́"
    texts = ["".join(rng.choice(some) for _ in range(rng.randrange(200))) for _ in range(300)]
    texts += [None, "", " ", "<|endoftext|> it's", "a" * 30_000, "ab" * 9_999 + "c", "aaabaaa" * 500, " " * 5_000 + "x", "!" * 9_001, "internationalization of the 1234567890"]
    with open(RANK_FILE, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in encode_texts(docs, RANK_FILE).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[k].ids == ids and got[k].n_tokens == len(ids)
        assert got[k].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), RANK_FILE).count() == 0
