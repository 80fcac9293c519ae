"""Tokenise documents and split them into chunks that fit a training sequence."""

import string
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillcast.llm.texts import limit_batch_bytes

ID_BYTES = 4
PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
PIECE_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)

# These limits bound the word cache's memory use. Uncached words are re-encoded in every batch.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 24

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_SPACING_PROBE = (
    " It's one\tof the  New York\n\ntimes , 1 2 !\r\n\x0b\x0c cafe \u0301x "
)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordCache(dict):
    """Bounded cache of the ``encode`` result for each word."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def ids_of(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_ids = map(
            self.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return pa.array(list(distinct_ids), pa.binary()).take(dict_encoded.indices)


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, matching the wrapped tokenizer but several times faster.

    There are two fast paths, each enabled only if its output matches the tokenizer's on a probe string:

    - ``by_word``: if the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids,
      so each distinct word only needs to be encoded once.
    - ``by_stem``: if it is also case-insensitive and splits off trailing punctuation, words of Latin letters go
      directly to the model, bypassing the normaliser and pre-tokenizer, which account for most of the runtime.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {
            ord(letter): self._respell(letter) for letter in _LATIN_LETTERS
        }
        self._stems, self._others = _WordCache(self._by_model), _WordCache(
            self._by_tokenizer
        )
        self.by_word, self.by_stem = True, False
        self.by_word = self.by_stem = self._agrees_on(_SPACING_PROBE)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        stem_probes = [
            _LATIN_LETTERS,
            *added_tokens,
            *(f"Thing{mark} it{mark}{mark}." for mark in string.punctuation),
        ]
        self.by_stem &= self._agrees_on(" ".join(stem_probes))

    def _respell(self, letter: str) -> str:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            " ".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _agrees_on(self, probe: str) -> bool:
        return self.encode(pa.array([probe])) == [self._by_tokenizer(probe)]

    def _by_tokenizer(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_model(self, stem: str) -> bytes:
        pre_tokenized = stem if stem.isascii() else stem.translate(self._spelling)
        return _pack_ids([token.id for token in self._model.tokenize(pre_tokenized)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if not self.by_stem:
            return self._others.ids_of(words)
        is_latin = pc.match_substring_regex(words, f"^[{_LATIN_LETTERS}]+[[:punct:]]*$")
        stems = pc.if_else(
            is_latin, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), ""
        )
        remainders = pc.if_else(is_latin, pc.utf8_ltrim(words, _LATIN_LETTERS), words)
        return pc.binary_join_element_wise(
            self._stems.ids_of(stems), self._others.ids_of(remainders), b""
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, without truncating or adding special tokens."""
        if not self.by_word:
            return list(map(self._by_tokenizer, texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the result into chunks of at most ``max_length`` tokens.

    A null or empty text yields one chunk containing only ``end_id``, and invalid UTF-8 is replaced with U+FFFD.
    Every row is encoded, including rows with a null or duplicate id. An empty corpus yields no rows. For a very
    long text, a task holds a few copies of the text and all of its token ids in memory.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_path: Path to a ``tokenizers`` library file. It only needs to exist on the driver.
        max_length: Number of tokens in every chunk of a document except the last.
        end_id: End-of-document token id.

    Returns:
        One row per chunk with ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the
        document), ``length``, and ``ids`` packed as little-endian unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    limit_batch_bytes(spark)
    broadcast_state = spark.sparkContext.broadcast(
        {"tokenizer": Tokenizer.from_file(tokenizer_path)}
    )
    packed_end_id = _pack_ids([end_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Broadcast values persist in the Python worker, so the encoder's word cache is reused across tasks.
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = Encoder(
                    broadcast_state.value["tokenizer"]
                )
            row_indices, chunks = [], []
            for row_index, ids in enumerate(
                broadcast_state.value["encoder"].encode(batch["text"])
            ):
                ids += packed_end_id
                for chunk_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_length)
                ):
                    chunk_ids = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                    row_indices.append(row_index)
                    chunks.append(
                        (chunk_index, start, len(chunk_ids) // ID_BYTES, chunk_ids)
                    )
            doc_ids = batch["doc_id"].take(pa.array(row_indices, pa.int32()))
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunks, PIECE_TYPE)
            ).add_column(0, "doc_id", doc_ids)

    texts = documents.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(PIECE_SCHEMA)]),
    )
