"""Byte-pair encoding and decoding of whole texts with a compiled automaton."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.batches import make_arrow_udf, list_array
from rxledger.llm.bpe_automaton import Automaton
from rxledger.llm.bpe_words import WordSplitter
from rxledger.llm.frames import with_fields

# In a byte-level vocabulary, printable bytes map to their own code points. The remaining bytes map
# to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def encode(docs: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Tokenize `text` into `token_ids`, replacing any existing column of that name.

    The ids match the tokenizers library without added special tokens, truncation or padding.
    Special tokens that appear in a text get their own id. Null and empty texts have no tokens. Rows
    are encoded independently with no shuffle, so other columns and duplicate rows are preserved and
    empty input is supported.
    """
    return docs.withColumn(
        "token_ids", make_arrow_udf(tokenizer.encode, "array<int>")("text")
    )


def decode(df: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` text column.

    Any existing column of that name is replaced. Null and unknown ids are skipped; a null list is
    treated as empty.
    """
    ids = F.col("token_ids").cast("array<int>")
    return df.withColumn("decoded", make_arrow_udf(tokenizer.decode, "string")(ids))


def encode_and_decode(docs: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Encode and decode in one pass, adding `n_tokens`, `packed_ids` and `decoded`.

    The ids are packed as little-endian unsigned 32-bit integers, the format trainers memory-map.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        offsets = ids.offsets.to_numpy()
        buffers = [
            None,
            pa.py_buffer(offsets * 4),
            pa.py_buffer(np.asarray(ids.values, "<u4")),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
        return pa.StructArray.from_arrays(
            [np.diff(offsets).astype(np.int64), packed_ids, tokenizer.decode(ids)],
            ["n_tokens", "packed_ids", "decoded"],
        )

    round_trip_udf = make_arrow_udf(
        round_trip, "n_tokens long, packed_ids binary, decoded string"
    )
    return with_fields(docs, round_trip_udf("text"))


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, compiled once and serialized to tasks (a few megabytes).

    An input symbol is `2 * byte`, plus one if it ends a word and the vocabulary marks word ends.
    """

    splitter: WordSplitter
    automaton: Automaton
    marks_word_ends: bool
    special_ids: dict[str, int]
    # The bytes each token decodes to, indexed by id. Without a decoder, tokens are space-separated.
    arc_labels: pa.Array
    has_decoder: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Compile a JSON file from the tokenizers library. Raise ValueError if unsupported."""
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        decoder = config["decoder"]
        unsupported_options = "dropout", "continuing_subword_prefix", "ignore_merges"
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError("only plain BPE models are supported")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {decoder}")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        symbol_to_id = {
            2 * byte + is_word_end: vocabulary.get(character + suffix * is_word_end)
            for character, byte in _CHAR_TO_BYTE.items()
            for is_word_end in range(1 + bool(suffix))
        }
        if None in symbol_to_id.values():
            raise ValueError("the vocabulary must have a token for every byte")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        token_bytes = [None] * (max({**vocabulary, **special_ids}.values()) + 1)
        for token, token_id in {**vocabulary, **special_ids}.items():
            is_byte_level = decoder and all(
                character in _CHAR_TO_BYTE for character in token
            )
            token_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
        return cls(
            WordSplitter.of(config),
            Automaton.compile(symbol_to_id, merges, len(token_bytes)),
            bool(suffix),
            special_ids,
            pa.array(token_bytes, pa.binary()),
            bool(decoder),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Repeated chunks and words are encoded only once."""
        if not self.splitter.drops_space:
            return self._encode_texts(texts)
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        indexed_chunks = chunks.flatten().dictionary_encode()
        encoded = self._encode_texts(indexed_chunks.dictionary)
        return _concat_list_groups(
            encoded.take(indexed_chunks.indices), chunks.value_lengths().to_numpy()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text by joining the bytes of its tokens."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_out_of_range = (flat_ids < 0) | (flat_ids >= len(self.arc_labels))
        token_bytes = self.arc_labels.take(pa.array(flat_ids, mask=is_out_of_range))
        end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        end_offsets -= np.flatnonzero(
            token_bytes.is_null().to_numpy(zero_copy_only=False)
        ).searchsorted(end_offsets)
        bytes_by_text = list_array(
            token_bytes.drop_null(), np.diff(end_offsets, prepend=0)
        )
        if not self.has_decoder:
            return pc.binary_join(bytes_by_text, b" ").view(pa.string())
        texts = pc.binary_join(bytes_by_text, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        words, special_tokens, word_counts = self.splitter.split(texts)
        words = words.dictionary_encode()
        encoded = self._encode_words(words.dictionary)
        special_ids = pa.array(
            [[self.special_ids[token]] for token in special_tokens], encoded.type
        )
        indices = words.indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(encoded) + np.arange(len(special_tokens))
        return _concat_list_groups(
            pa.concat_arrays([encoded, special_ids]).take(indices), word_counts
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_offsets = np.append(
            0, np.cumsum(pc.binary_length(words).to_numpy())
        ).astype(np.int32)
        symbols = 2 * np.frombuffer(
            words.buffers()[2], np.uint8, word_offsets[-1]
        ).astype(np.int16)
        symbols[word_offsets[1:] - 1] += self.marks_word_ends
        tokens, token_offsets = self.automaton.encode(symbols, word_offsets)
        return list_array(tokens, np.diff(token_offsets))


def _concat_list_groups(
    lists: pa.ListArray, group_sizes: Sequence[int]
) -> pa.ListArray:
    """Concatenate `lists` in consecutive groups of the given sizes."""
    end_offsets = lists.offsets.to_numpy()[np.cumsum(group_sizes, dtype=np.int64)]
    return list_array(lists.values, np.diff(end_offsets, prepend=0))
