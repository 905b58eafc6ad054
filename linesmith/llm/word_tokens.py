"""Token ids of whole texts, with each distinct word of a batch encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linesmith.llm.arrow_text import fold


def token_lists(texts: pa.StringArray, odd: pa.BooleanArray, split_odd: Callable[[str], list[str]], encode: Callable[[pa.StringArray, bool], pa.ListArray]) -> pa.ListArray:
    """Encode texts word by word, where words are what lies between single spaces.

    ``encode(words, first)`` returns the ids of each word; unless ``first``, a
    word stands for itself with a space before it. ``odd`` marks the texts in
    which some tokens run over a space; ``split_odd`` cuts those where it is safe.
    """
    lists = pc.split_pattern(texts, " ")
    if pc.any(odd).as_py():
        rows, mask = np.arange(len(texts)), np.asarray(odd)
        cut = pa.array([split_odd(t) for t in texts.filter(odd).to_pylist()], lists.type)
        lists = pa.concat_arrays([lists.filter(pc.invert(odd)), cut]).take(pa.array(np.argsort(np.concatenate([rows[~mask], rows[mask]]))))
    offsets = np.asarray(lists.offsets).astype(np.int64)
    words = lists.flatten()
    offsets = offsets - offsets[0]
    first = offsets[:-1][np.diff(offsets) > 0]
    coded, leading = words.dictionary_encode(), words.take(pa.array(first)).dictionary_encode()
    at = np.asarray(coded.indices).astype(np.int64)
    at[first] = len(coded.dictionary) + np.asarray(leading.indices)
    ids = pa.concat_arrays([encode(coded.dictionary, False), encode(leading.dictionary, True)])
    taken = ids.take(pa.array(at))
    ends = np.asarray(taken.offsets)
    return pa.ListArray.from_arrays(pa.array(ends[offsets] - ends[0], pa.int32()), taken.flatten())


def strings(texts: pa.StringArray) -> list[str]:
    """The texts as a list; several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def ragged(lists: list[list[int]]) -> pa.ListArray:
    """Lists of ids as an Arrow array."""
    return pa.array(lists, pa.list_(pa.int32()))


#: Words that are given to a library in one call.
SLICE = 8192
#: Words that the library gets joined in one string, which costs less than one by one.
JOINED = 64
#: Words whose ids a worker remembers (about 200 bytes each).
REMEMBERED = 500_000
BLANK = r"[\t-\r\x1c-\x20\x85\p{Z}]"


#: Every byte that a white space character can end or begin with becomes a tab, a space stays, all others become a letter.
WHITE = bytes(
    32 if b == 32 else 9 if b in {*range(9, 14), *range(0x1C, 0x20), *range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF, 0xC2, 0xE1, 0xE2, 0xE3} else 97
    for b in range(256)
)


def spaces_in_white_runs(texts: pa.StringArray) -> tuple[pa.BooleanArray, pa.StringArray]:
    """Mark all texts with a space between white space, or between that and the end; a few others may be marked too.

    Also returns the texts as ``WHITE`` maps them.
    """
    white = fold(texts, WHITE)
    found = [pc.match_substring(white, a + " " + b) for a in " \t" for b in " \t"] + [pc.ends_with(white, a + " ") for a in " \t"]
    return reduce(pc.or_, found), white


class WordStore:
    """Ids of words that were encoded before, up to a number of words; beyond it the store begins anew."""

    def __init__(self, encode: Callable[[pa.StringArray], pa.ListArray], limit: int = REMEMBERED):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.place, self.ids = {}, ragged([])

    def __call__(self, wanted: pa.StringArray) -> pa.ListArray:
        """Ids of distinct words."""
        words = strings(wanted)
        at = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        new = wanted.take(pa.array(missing))
        parts = [self.encode(new[i : i + SLICE]) for i in range(0, len(new), SLICE)]
        at[missing] = len(self.ids) + np.arange(len(missing))
        self.ids = pa.concat_arrays([self.ids, *parts])
        found = self.ids.take(pa.array(at))
        if len(self.ids) > self.limit:
            self.place, self.ids = dict(zip(words, range(len(words)), strict=True)), found
        else:
            self.place.update(zip(strings(new), at[missing].tolist(), strict=True))
        return found


class ByteEncoder:
    """Exact ids of a byte-level BPE tokenizer of the ``tokenizers`` library, several times faster on long texts.

    Its pattern never joins text before a space to what follows, except in
    runs of white space. Where such a run holds a space, the text is cut only
    before spaces that follow something else.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.sizes = self.token_bytes()
        self.spaced = WordStore(self._encode_spaced)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return ragged([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _encode_spaced(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of each word with a space before it. Words without white space are joined and their ids cut by length."""
        single = pc.match_substring_regex(words, f"{BLANK}|^$")
        plain, other = words.filter(pc.invert(single)), words.filter(single)
        texts = strings(plain)
        joined = self._encode_each([" " + " ".join(texts[i : i + JOINED]) for i in range(0, len(texts), JOINED)]).values
        ends = np.cumsum(np.asarray(pc.binary_length(plain)).astype(np.int64) + 1)
        cuts = np.searchsorted(np.cumsum(self.sizes[np.asarray(joined)]), ends) + 1
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), joined)
        if not len(other):
            return ids
        place = np.argsort(np.argsort(np.asarray(single), kind="stable"), kind="stable")
        return pa.concat_arrays([ids, self._encode_each([" " + w for w in strings(other)])]).take(pa.array(place))

    def _encode(self, words: pa.StringArray, first: bool) -> pa.ListArray:
        return self._encode_each(strings(words)) if first else self.spaced(words)

    @staticmethod
    def _split(text: str) -> list[str]:
        head, *rest = re.split(r"(?<=\S)(?= )", text)
        return [head, *(r[1:] for r in rest)]

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        odd, _ = spaces_in_white_runs(texts)
        return token_lists(texts, pc.or_(odd, pc.starts_with(texts, " ")), self._split, self._encode)

    def token_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for."""
        size = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        for token, i in self.tokenizer.get_vocab().items():
            size[i] = len(token.encode()) if token in special else len(token)  # otherwise a character per byte
        return size


@lru_cache(maxsize=2)
def shared_encoder(kind: type, *definition):
    """One encoder per worker process, so that tasks that follow each other share its store of words."""
    return kind(*definition)
