"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statmill.llm.batches import (
    split_batches,
    configure_arrow_batch_size,
    release_memory,
)

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Limits for tiktoken: longer words are slow, and more whitespace can overflow its regex stack.
LONG_WORD, MUCH_SPACE = 2_000, 100_000
WORDS_PER_CALL = 256
# Lookup table of the bytes that can start a UTF-8 whitespace character.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def resolve_tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    unsigned 32-bit integers. Only a document's first piece can be partial. A null or empty text
    yields a single one-token piece, and duplicate rows yield duplicate pieces. The ``tokenizers``
    file is read on the driver and broadcast to the executors.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_bc.value)
        for batch in split_batches(batches):
            encoded = encoder.encode(batch["text"].fill_null(""))
            rows = [
                (doc_id, *piece)
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded)
                for piece in _split_into_pieces(
                    np.append(ids, ID_TYPE.type(eos_id)), max_tokens
                )
            ]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch(
                [*map(pa.array, zip(*rows), types)],
                names=["doc_id", "piece", "start", "length", "ids"],
            )
        del encoder
        release_memory()

    return docs_df.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, PIECE_SCHEMA
    )


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= BUNDLE_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _split_into_pieces(
    ids: np.ndarray, max_tokens: int
) -> Iterator[tuple[int, int, int, bytes]]:
    ends = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
    for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
        yield piece_index, start, end - start, ids[start:end].tobytes()


class Encoder:
    """A faster way to get the token IDs of ``Tokenizer.encode`` with ``add_special_tokens=False``.

    A plain byte-level BPE never merges across a space that precedes a word. Texts are split there,
    and each distinct word is encoded once by ``tiktoken`` with the same vocabulary. Added tokens,
    non-printable characters and very long runs, on which the two libraries might differ, fall back
    to ``tokenizers``. Any other type of tokenizer uses that fallback for the whole text.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.merger = (
            _build_tiktoken_encoding(config["model"]["vocab"])
            if _is_plain_byte_bpe(config)
            else None
        )
        if self.merger:
            added_vocabulary = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            vocabulary = config["model"]["vocab"] | added_vocabulary
            self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self.token_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The lazily loaded fallback tokenizer."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text, in input order."""
        if not self.merger:
            yield from (np.array(self._ids(text.as_py()), ID_TYPE) for text in texts)
            return
        words, word_offsets = _split_words(texts.cast(pa.string()))
        ids_by_word = self._encode_words(words.dictionary)
        for start, end in pairwise(word_offsets.tolist()):
            yield ids_by_word.take(words.indices[start:end]).values.to_numpy()

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize concatenated words, then map the tokens back to words by byte offset."""
        offsets, data = _string_buffers(words)
        starts = offsets[:-1]
        can_concat = _is_word_start(data, starts) & (np.diff(offsets) > 1)
        can_concat[::WORDS_PER_CALL] = False
        spans = pairwise([*starts[~can_concat].tolist(), offsets[-1]])
        texts = (str(data[start:end], "utf-8") for start, end in spans)
        ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), ID_TYPE)
        token_ends = self.token_bytes[ids].cumsum(dtype=np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def _ids(self, text: str) -> list[int]:
        if self.merger and self._is_ordinary(text):
            return self.merger.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _is_ordinary(self, text: str) -> bool:
        words = text.split()
        non_whitespace = "".join(words)
        return (
            non_whitespace.isprintable()
            and len(text) - len(non_whitespace) < MUCH_SPACE
            and (len(non_whitespace) < LONG_WORD or max(map(len, words)) < LONG_WORD)
            and not any(token in text for token in self.added_tokens)
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE: the 256 byte tokens first, then the rest in merge order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    merged_tokens = (
        "".join(merge).replace(" ", "") for merge in model.get("merges", ())
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            model["vocab"].get(token) == rank
            for rank, token in enumerate(merged_tokens, 256)
        )
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _build_tiktoken_encoding(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in VISIBLE_BYTES), 256)
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): n
        for token, n in vocabulary.items()
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _is_word_start(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (data[offsets] == ord(" ")) & ~IS_WHITESPACE_LEAD_BYTE[
        data.take(offsets + 1, mode="clip")
    ]


def _split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with leading spaces, and each text's word offset."""
    offsets, data = _string_buffers(texts)
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[:-2] &= ~IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(starts, offsets)
