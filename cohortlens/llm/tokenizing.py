"""Running a ``tokenizers`` model over Arrow batches without encoding any word twice."""

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortlens.llm.batches import flatten, array_from_buffers, slice_texts, to_bytes

# The more text shares one dictionary of words, the fewer words are encoded.
DICTIONARY_BYTES = 48 << 20


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_WORD_TERMINATOR = _build_byte_mask(b' \n,.!?;:"()#$%&*')
# The first bytes of all white space characters in UTF-8.
_MAY_BE_SPACE = _build_byte_mask(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")
# The Latin and the basic Cyrillic letters, none of which combines with a neighbour under normalization.
_SIMPLE_LETTERS = [
    letter
    for letter in map(chr, (*range(0x250), *range(0x400, 0x460)))
    if letter.isalpha()
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Encodes Arrow arrays of text inside a task, with the tokenizer that the JSON ``definition`` describes.

    With ``by_word`` the texts are cut into words, and each distinct one is encoded once. That gives the
    same ids if the tokenizer splits in the usual way: a run of letters, with or without its leading space,
    is one piece; no piece runs across the start of that space; and no prefix is added to a text.
    """

    def __init__(self, definition: str, by_word: bool = True):
        # A task has one core, on which a pool of threads only adds work and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = by_word
        self.model = self.tokenizer.model
        self.spelling = self._spelling() if by_word else {}
        self.letters = frozenset(map(chr, self.spelling)) - {" "}

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of consecutive runs of the texts, end to end, each with the offsets of its texts."""
        parts, firsts = zip(*map(self._cut, slice_texts(texts)))
        coded = pa.chunked_array(parts).dictionary_encode().chunks or [
            parts[0].dictionary_encode()
        ]
        codes = pa.chunked_array([chunk.indices for chunk in coded])
        encoded = self._encode_words(coded[-1].dictionary)
        for first_words in firsts:
            own = codes[: first_words[-1]]
            codes = codes[first_words[-1] :]
            ids, word_offsets = flatten(encoded.take(own.combine_chunks()))
            yield ids.to_numpy(), word_offsets[first_words]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of the texts, which share their memory, and the place of each text's first word."""
        data, offsets = to_bytes(texts)
        starts = np.zeros(len(data) + 1, bool)
        starts[offsets] = True
        if self.by_word and len(data):
            leading_space = (
                (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]] & ~starts[1:-1]
            )
            starts[1:-1] |= _IS_LETTER[data[:-1]] & _IS_WORD_TERMINATOR[data[1:]]
            starts[:-2] |= leading_space
        cuts = np.flatnonzero(starts)
        return array_from_buffers(data, cuts, pa.string()), np.searchsorted(
            cuts, offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        lists = (
            list(map(self._encode_word, part.to_pylist()))
            for part in slice_texts(words) or [words]
        )
        return pa.concat_arrays([pa.array(ids, pa.list_(pa.int32())) for ids in lists])

    def _encode_word(self, word: str) -> list[int]:
        """A run of simple letters goes straight to the model, which takes a fifth of the time."""
        if (bare := word.removeprefix(" ")) and self.letters.issuperset(bare):
            return [
                token.id for token in self.model.tokenize(word.translate(self.spelling))
            ]
        return self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids

    def _spelling(self) -> dict[int, str]:
        """What the normalizer and the pre-tokenizer make of a leading space, and of each letter that splits no word."""
        added = (
            token.content.strip()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        spaced = self._pieces(" a")
        if (
            any(not content or content.isalpha() for content in added)
            or len(spaced) != 1
            or self._pieces("a") != ["a"]
        ):
            return {}
        spelled = {letter: "".join(self._pieces(letter)) for letter in _SIMPLE_LETTERS}
        table = {
            letter: form
            for letter, form in spelled.items()
            if self._pieces(f"a{letter}a") == [f"a{form}a"]
        }
        return str.maketrans(table | {" ": spaced[0].removesuffix("a")})

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [piece for piece, _ in splitter.pre_tokenize_str(text)]
        )
