"""Test that BPE encoding and decoding match the tokenizers library."""

import base64
import hashlib
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer
from stockloom.llm.kernels.byte_bpe import ByteBpe
from stockloom.llm.queries import TOKENIZER_FILE, token_digests

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
REFERENCE_TOKENIZER = Tokenizer.from_file(f"{TOKENIZER_DIR}/{TOKENIZER_FILE}")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0'sSa1é🙂",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
    "aaa",
]


def reference_token_ids(texts):
    return [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]


def test_token_unreachable_by_merges_matches_only_whole_pretoken():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    )
    encoded = ByteBpe.from_ranks("\n".join(lines)).encode(pa.array(["abc", "abcd"]))
    assert encoded.to_pylist() == [[256], list(b"abcd")]
