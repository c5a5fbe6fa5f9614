"""A byte-level BPE tokenizer that encodes and decodes Arrow columns."""

from __future__ import annotations

import base64
import json
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, pre_tokenizers

from stockloom.llm.kernels.arrays import to_byte_buffer, sizes_to_offsets
from stockloom.llm.kernels.merge_trees import GAP, MergeTable

# The byte-level pre-tokenization pattern. Merges never cross the pieces it produces.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabulary files store these bytes as themselves and map the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u036f]")


@dataclass
class ByteBpe:
    """A BPE tokenizer. ``spellings`` maps token ids to bytes, and ``byte_ids`` bytes to token ids.

    A piece that exactly matches one of ``whole_tokens`` encodes to that token regardless of merges.
    """

    spellings: list[bytes]
    byte_ids: np.ndarray
    merges: MergeTable
    added_tokens: dict[str, int]
    whole_tokens: list[int]

    @classmethod
    def from_json(cls, tokenizer_json: str) -> ByteBpe:
        """Parse the ``tokenizers`` JSON format. Raises ``ValueError`` for unsupported tokenizers."""
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(code_point): byte
            for code_point, byte in enumerate(non_printable, 0x100)
        }
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in added_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], rank)
            for rank, (left, right) in enumerate(pairs)
        ]
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            MergeTable(merges, [vocab[left + right] for left, right in pairs]),
            added_tokens,
            list(added_tokens.values()),
        )

    @classmethod
    def from_ranks(cls, ranks_text: str) -> ByteBpe:
        """Parse the ``tiktoken`` format, assuming pre-tokenization by :data:`PRETOKENIZE_PATTERN`.

        Each line holds a base64-encoded token and its id. Any two tokens that concatenate to a
        third merge into it, with its id as the merge rank. There are no special tokens.
        """
        lines = (line.split(" ") for line in ranks_text.splitlines() if line)
        vocab = {base64.b64decode(token): int(token_id) for token, token_id in lines}
        id_to_bytes = {token_id: token for token, token_id in vocab.items()}
        merges = [
            (vocab[token[:split]], vocab[token[split:]], token_id)
            for token, token_id in vocab.items()
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        ]
        token_ids = range(max(id_to_bytes) + 1)
        return cls(
            [id_to_bytes.get(token_id, b"") for token_id in token_ids],
            np.array([vocab[bytes([byte])] for byte in range(256)], np.int32),
            MergeTable(merges, token_ids),
            {},
            list(id_to_bytes),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, which must be non-null, to token ids. Each distinct piece is merged once."""
        pieces = self._pieces(texts)
        dict_array = pieces.flatten().dictionary_encode()
        data, offsets = to_byte_buffer(dict_array.dictionary)
        symbols = self.merges.merge(self.byte_ids[data], offsets)
        whole_token_bytes = pa.array(
            [self.spellings[token_id] for token_id in self.whole_tokens], pa.binary()
        )
        piece_indices = pc.index_in(
            whole_token_bytes, dict_array.dictionary.cast(pa.binary())
        ).to_pylist()
        for piece_index, token_id in zip(piece_indices, self.whole_tokens, strict=True):
            if piece_index is not None:
                symbols[offsets[piece_index] : offsets[piece_index + 1]] = GAP
                symbols[offsets[piece_index]] = token_id
        is_token = symbols != GAP
        tokens = pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[offsets], symbols[is_token]
        )
        piece_tokens = tokens.take(dict_array.indices)
        return pa.ListArray.from_arrays(
            piece_tokens.offsets.take(pieces.offsets), piece_tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.spellings)), ids, len(self.spellings)
        )
        data, offsets = to_byte_buffer(
            pa.array([*self.spellings, b""], pa.large_binary()).take(ids)
        )
        text_offsets = offsets[
            sizes_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        return [
            part.tobytes().decode(errors="replace")
            for part in np.split(data, text_offsets[1:-1])
        ]

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Split texts on added tokens, longest match first, and pre-tokenize the remaining parts."""
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def split_text(text: str) -> list[str]:
            pieces = []
            for index, part in enumerate(added_token_pattern.split(text)):
                pieces += [part] if index % 2 else _pretokenize(part)
            return pieces

        return pa.array(map(split_text, texts.to_pylist()), pa.list_(pa.string()))


def _pretokenize(text: str) -> list[str]:
    """Split text into pieces with :data:`PRETOKENIZE_PATTERN`.

    Regex engines disagree on whether the newest Unicode characters are letters, so the rare text
    that contains one falls back to the slower engine that the tokenizer was built with.
    """
    non_latin_chars = () if text.isascii() else set(_NON_LATIN_PATTERN.findall(text))
    if "Cn" not in map(unicodedata.category, non_latin_chars):
        return regex.findall(PRETOKENIZE_PATTERN, text, concurrent=False)
    pre_tokenizer = pre_tokenizers.Split(Regex(PRETOKENIZE_PATTERN), "isolated")
    return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers, without a normalizer, are supported"
        )
