"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import cycle
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderwake.llm.batches import split_batches
from orderwake.llm.frames import text_or_empty

ID_BYTES = 4

_SLICE_BYTES = 4 << 20
_WORD_CACHE_SIZE = 650_000
_MAX_CACHED_WORD_LENGTH = 64
_ENCODE_BATCH_SIZE = 256

# A plain word consists of Latin-1 letters followed by optional punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_TRAILING_PUNCTUATION = ".,;:!?#$%&*)"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]*)")


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `end_id`, and split every `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (packed little-endian uint32). `tokenizer_file` is a `tokenizers` JSON file
    that only needs to exist on the driver. `by_word` encodes each distinct word once per task. It
    is much faster, but only correct for tokenizers that split on whitespace and discard it.

    Null or empty text yields only `end_id`. Null ids pass through, duplicate rows are tokenized
    independently, and other columns are dropped. Task memory scales only with the longest text.
    """
    tokenize_partition = partial(
        _tokenize_batches,
        definition=Path(tokenizer_file).read_text(encoding="utf-8"),
        max_length=max_length,
        end_id=end_id,
        by_word=by_word,
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


class _Encoder:
    def __init__(self, definition: str):
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}

        # Byte-level models represent non-ASCII letters with different characters.
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._spelling = {
            ord(letter): "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
            for letter in (_LETTERS if pre_tokenizer else "")
        }
        self._splits_plainly = True
        samples = [
            f"{letter}n{letter}{suffix}"
            for letter, suffix in zip(
                _LETTERS, cycle(["", _TRAILING_PUNCTUATION, *_TRAILING_PUNCTUATION])
            )
        ]
        samples += [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if list(map(self._learned, samples)) != self.whole(samples):
            self._splits_plainly, self._known = False, {}

    def whole(self, texts: list[str]) -> list[bytes]:
        encoded = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded += [
                pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
            ]
        return encoded

    def by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        get_cached = self._known.get
        ids = [get_cached(word) or self._learned(word) for word in words]

        ids_per_word = pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
        ids_per_text = pa.ListArray.from_arrays(word_lists.offsets, ids_per_word)
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _learned(self, word: str) -> bytes:
        """Encode a word on a cache miss. Normalization and pre-tokenization dominate the runtime,
        so plain words take a fast path directly to the tokenizer's model, provided that path
        matched the full tokenizer on the samples checked at initialization."""
        plain_match = self._splits_plainly and _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            ids = self.whole([word])[0]
        elif (stem := plain_match[1].lower()) == word:
            tokens = self._tokenize(
                word if word.isascii() else word.translate(self._spelling)
            )
            ids = pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        else:
            get_cached = self._known.get
            suffix = plain_match[2]
            ids = get_cached(stem) or self._learned(stem)
            if suffix:
                ids += get_cached(suffix) or self._learned(suffix)
        if len(self._known) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    definition: str,
    max_length: int,
    end_id: int,
    by_word: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches, _SLICE_BYTES):
        encoder = encoder or _Encoder(definition)
        texts = batch["text"]
        encoded = (
            encoder.by_word(texts) if by_word else encoder.whole(texts.to_pylist())
        )

        row_indices, chunk_indices, chunks = [], [], []
        for row_index, ids in enumerate(encoded):
            ids += pack("<I", end_id)
            for chunk_index, start in enumerate(
                range(0, len(ids), ID_BYTES * max_length)
            ):
                row_indices.append(row_index)
                chunk_indices.append(chunk_index)
                chunks.append(ids[start : start + ID_BYTES * max_length])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": pa.array(chunk_indices, pa.int32()),
                "start": [chunk_index * max_length for chunk_index in chunk_indices],
                "length": [len(chunk) // ID_BYTES for chunk in chunks],
                "ids": chunks,
            }
        )
