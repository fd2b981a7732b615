"""Byte-pair encoding (BPE) and decoding with end-of-word suffixes, matching the ``tokenizers`` library exactly.

Each chunk of texts is deduplicated into distinct words, then distinct pre-tokens (pieces), which ``merges`` encodes.
"""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storecast.llm.batches import CHUNK_SIZE, map_chunks_to_column
from storecast.llm.frames import clean_text_column
from storecast.llm.merges import Merges
from storecast.llm.ragged import as_lists, as_structs, lengths_to_offsets, row_sums
from storecast.llm.words import TokenizedTexts, text_bytes

# Supported preprocessing: NFC and whitespace normalization, lowercasing, regex splitting and byte-level encoding.
PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character. Visible bytes map to themselves, the rest to U+0100 and up."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    supported = (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (spec["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == PRETOKENIZERS
        and spec["decoder"] is None
        and all(
            len(token["content"].split()) == 1
            and not token["normalized"]
            and not token["single_word"]
            for token in spec["added_tokens"]
        )
    )
    if not supported:
        raise ValueError(
            "Only lower-casing byte-level BPE files that mark word ends are supported"
        )


def _concat_parts(
    parts: pa.ListArray, indices: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Gather ``parts`` at ``indices`` and concatenate them into rows, with ``counts[i]`` parts in row ``i``."""
    gathered = parts.take(indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(lengths_to_offsets(counts)), gathered.values
    )


class Vocabulary:
    """A tokenizer file loaded on the driver and serialized to executors with their tasks."""

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        self.word_end: str = spec["model"]["end_of_word_suffix"]
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        empty_vocab_spec = spec | {
            "added_tokens": [],
            "model": spec["model"] | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer[0]


class Encoder:
    """Encodes chunks of texts as token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        alphabet = _bytes_to_unicode()
        tokens = [
            *alphabet,
            *(char + vocabulary.word_end for char in alphabet),
            *map("".join, vocabulary.merges),
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        pairs = [(ranks[left], ranks[right]) for left, right in vocabulary.merges]
        if len(ranks) < len(tokens) or any(
            max(pair) >= rank for rank, pair in enumerate(pairs, 2 * len(alphabet))
        ):
            raise ValueError("Each merge must make a new token from earlier ones")
        self._merges = Merges(pairs)
        self._ids = np.array([vocabulary.ids[token] for token in tokens], np.int32)
        self._normalizer = vocabulary.normalizer
        self._pre_tokenizer = vocabulary.pre_tokenizer
        special_patterns = [
            regex.escape(token)
            for token in sorted(vocabulary.special_ids, key=len, reverse=True)
        ]
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._needs_care = "|".join([r"[^\x00-\x{2FF}]", *special_patterns])
        # Regular pieces never contain a space, so a leading space marks a special token.
        self._special_pieces = pa.array(
            [f" {token}" for token in vocabulary.special_ids], pa.string()
        )
        self._special_ids = pa.array(
            [[token_id] for token_id in vocabulary.special_ids.values()],
            pa.list_(pa.int32()),
        )

    def _careful_pieces(self, word: str) -> list[str]:
        """Pre-tokenize any word via ``tokenizers`` (slow path), since non-Latin results depend on Unicode tables."""
        pieces = []
        for index, part in enumerate(self._special.split(word)):
            if index % 2:
                pieces.append(f" {part}")
            else:
                split = self._pre_tokenizer.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                pieces += [piece for piece, _ in split]
        return pieces

    def _pieces(self, words: pa.Array) -> list[list[str]]:
        split = regex.compile(PRETOKENIZER_PATTERN).findall
        texts = words.to_numpy(zero_copy_only=False)
        pieces = [
            (word,) if word.isalpha() else split(word) for word in map(str.lower, texts)
        ]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(words, self._needs_care)
        ).to_pylist():
            pieces[row] = self._careful_pieces(texts[row])
        return pieces

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        words = TokenizedTexts.of(texts)
        word_pieces = self._pieces(words.vocabulary)
        pieces = pa.concat_arrays(
            [
                self._special_pieces,
                pa.array(list(chain.from_iterable(word_pieces)), pa.string()),
            ]
        )
        pieces = pieces.dictionary_encode()
        n_special = len(self._special_pieces)

        data, offsets = text_bytes(pieces.dictionary[n_special:])
        symbols = data.astype(np.int64)
        symbols[offsets[1:] - 1] += 256
        tokens, counts = self._merges.encode(symbols, offsets)

        piece_ids = pa.concat_arrays(
            [self._special_ids, as_lists(self._ids[tokens], counts)]
        )
        word_ids = _concat_parts(
            piece_ids,
            pieces.indices[n_special:],
            np.fromiter(map(len, word_pieces), int, len(word_pieces)),
        )
        return _concat_parts(word_ids, words.codes, words.counts)


class Decoder:
    """Decodes chunks of token id lists into byte strings."""

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())} | {
            " ": 0x20
        }
        id_to_bytes = {
            token_id: (token + " " * readable).encode()
            for token, token_id in vocabulary.special_ids.items()
        }
        for token, token_id in vocabulary.ids.items():
            raw_bytes = (
                char_to_byte[char] for char in token.replace(vocabulary.word_end, " ")
            )
            id_to_bytes.setdefault(
                token_id, bytes(raw_bytes) if readable else token.encode()
            )
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if readable else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into a byte string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            counts = row_sums(
                tokens.is_valid().to_numpy(zero_copy_only=False),
                lengths_to_offsets(counts),
            )
        return pc.binary_join(
            as_lists(tokens.drop_null(), counts), pa.scalar(self._separator)
        )


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Add an ``ids`` column of token ids. Special tokens in the text are recognized, but none are inserted.

    Texts that are null or have no words yield an empty array. Texts and words are never truncated. Rows are encoded
    independently, so duplicate rows get identical ids and empty input yields empty output.
    """
    return docs.withColumn(
        "ids",
        map_chunks_to_column(
            Encoder(vocabulary).encode, "array<int>", clean_text_column(text)
        ),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, readable: bool = False, *, ids: str = "ids"
) -> DataFrame:
    """Decode each list of token ids, including special tokens, into a ``decoded`` column.

    The tokenizer file defines no decoder, so the default output is the raw vocabulary tokens joined by spaces. With
    ``readable``, the output is the original text, lowercased and with a space after each piece.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoded = map_chunks_to_column(
        Decoder(vocabulary, readable).decode, "binary", F.col(ids), size=CHUNK_SIZE // 4
    )
    return df.withColumn("decoded", _decode_utf8(decoded))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Apply the equivalent of ``encode`` followed by ``decode`` in a single Python UDF pass."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_decode_chunk(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode(texts)
        return as_structs(ids=ids, decoded=decoder.decode(ids))

    result = map_chunks_to_column(
        encode_decode_chunk, "ids array<int>, decoded binary", clean_text_column(text)
    )
    return docs.withColumns(
        {"ids": result.ids, "decoded": _decode_utf8(result.decoded)}
    )
