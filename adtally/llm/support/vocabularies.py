"""A common interface to three public tokenizer file formats, loaded once per Python worker."""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from adtally.errors import SettingError
from adtally.llm.support.arrays import bounded_slices, lengths_to_offsets
from adtally.llm.support.files import open_file
from adtally.llm.support.words import PRESERVE_CASE, EncodedWords, split_words

# Pre-tokenization regex for tiktoken rank files, applied before BPE merges.
_RANK_FILE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_LISTS = pa.list_(pa.uint32())
_WORD_CACHE_SIZE = 1_000_000
_BYTES_PER_CALL = 1 << 16


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return f"{folder.rstrip('/')}/{name}"


class Vocabulary:
    """A tokenizer wrapper. `is_fallback[id]` is true for byte-fallback tokens.

    Encoding returns flat token ids and per-text offsets. Most words in a corpus are repeats, so the
    ids of roughly `most_words` words are cached to avoid recomputing their merges.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        is_fallback: list[bool],
        word_prefix: str = "",
    ) -> None:
        self._encode = encode
        self.is_fallback = np.array(is_fallback)
        self.size = len(is_fallback)
        self.most_words = _WORD_CACHE_SIZE
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LISTS)
        sample = " It's 12  words,\n\tor\r\x0b\x0cfewer: é ."
        text_ids, *word_ids = encode(
            [sample, *(word_prefix + word for word in sample.split())]
        )
        self._ignores_spacing = text_ids == list(itertools.chain(*word_ids))
        self._word_prefix = "" if self._ignores_spacing else word_prefix

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts, using the word cache if the tokenizer ignores whitespace."""
        if self._ignores_spacing:
            return self.encode_words(split_words(texts, PRESERVE_CASE))
        return _flatten_ids(self._encode_all(texts, ""))

    def encode_words(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text word by word, as if every word were preceded by a single space."""
        ids, offsets = _flatten_ids(self._look_up(words.distinct).take(words.codes))
        return ids, offsets[words.bounds]

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self.most_words:
            # Frequent words tend to be cached first, so evict the newest entries.
            n_retained = self.most_words // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_all(new_words, self._word_prefix)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        # Arrow's pool would otherwise retain the memory of the two replaced arrays.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _encode_all(self, texts: pa.Array, prefix: str) -> pa.Array:
        encoded = [pa.array([], _ID_LISTS)]
        for chunk in bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            decoded = [
                prefix + text.decode(errors="replace")
                for text in texts[chunk].to_pylist()
            ]
            encoded.append(pa.array(self._encode(decoded), _ID_LISTS))
        return pa.concat_arrays(encoded)


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().to_numpy(), lengths_to_offsets(
        id_lists.value_lengths().to_numpy()
    )


@functools.lru_cache(maxsize=1)
def load_vocabularies(
    *paths: str, match_special_tokens: bool = False
) -> list[Vocabulary]:
    """Load Hugging Face Tokenizers `.json`, SentencePiece `.model` or `.tiktoken` rank files.

    Each worker caches only its most recently loaded set of tokenizers for reuse across tasks.
    The word cache capacity is split evenly among them.

    Special token strings are encoded as plain text, so a document cannot inject control ids. With
    `match_special_tokens`, a `.json` tokenizer maps them to their ids (the library's default).
    """
    from_json = functools.partial(_from_json, match_special_tokens)
    loaders = {
        ".json": from_json,
        ".model": _from_sentencepiece,
        ".tiktoken": _from_tiktoken,
    }

    def load(path: str) -> Vocabulary:
        loader = loaders.get(os.path.splitext(path)[1])
        if loader is None:
            raise SettingError(
                f"{path} is none of these kinds of file: {', '.join(loaders)}"
            )
        with open_file(path) as file:
            vocabulary = loader(file.read())
        vocabulary.most_words //= len(paths)
        return vocabulary

    return list(map(load, paths))


def _from_json(match_special_tokens: bool, content: bytes) -> Vocabulary:
    # Spark allocates one core per task, so stop the library from starting a thread per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = not match_special_tokens
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    decoded = tokenizer.decode_batch(
        [[token] for token in range(tokenizer.get_vocab_size())]
    )
    return Vocabulary(encode, ["\ufffd" in text for text in decoded], " ")


def _from_sentencepiece(content: bytes) -> Vocabulary:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    encode = functools.partial(processor.encode, num_threads=1)
    return Vocabulary(
        encode, [processor.is_byte(token) for token in range(len(processor))]
    )


def _from_tiktoken(content: bytes) -> Vocabulary:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_RANK_FILE_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = [
        "\ufffd" in token.decode(errors="replace")
        for token in sorted(ranks, key=ranks.get)
    ]
    return Vocabulary(
        lambda texts: list(map(encoding.encode_ordinary, texts)), is_fallback, " "
    )
