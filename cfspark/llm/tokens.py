"""Token ids of text columns from public tokenizer files.

Some tokenizer files first lower-case a text and cut it into runs of letters,
single digits and runs of other characters, dropping white space.  A word then
has the same ids wherever it stands, so every distinct word is encoded once per
Python worker and all further occurrences are looked up.  Other tokenizers
encode whole texts.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa

from cfspark.llm.word_hash import Texts, WordIndex, split_words, text_chunks

#: Words remembered by one worker before it starts afresh (about 100 MB).
REMEMBERED_WORDS = 1 << 21
_JOINED_WORDS = 256


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: The split pattern of tokenizers that encode word by word.
_WORDWISE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _is_wordwise(spec: dict) -> bool:
    """Whether the file lower-cases, splits by ``_WORDWISE`` and marks the ends of pieces."""
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    before = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    return (
        any(step["type"] == "Lowercase" for step in steps)
        and (before.get("pattern") or {}).get("Regex") == _WORDWISE
        and before["behavior"] == "Removed"
        and bool(spec["model"].get("end_of_word_suffix"))
        and all(t["content"].startswith("<|") and not t["lstrip"] and not t["rstrip"] for t in spec["added_tokens"])
    )


class TokenIds:
    """Encodes string columns with a ``tokenizers`` file, as the library encodes whole texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.wordwise = _is_wordwise(spec)
        if self.wordwise:
            suffix = spec["model"]["end_of_word_suffix"]
            names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
            self.ends_piece = np.array([name is not None and name.endswith(suffix) for name in names])
        self._forget()

    def _forget(self, capacity: int = REMEMBERED_WORDS) -> None:
        """Start with an empty memory for up to ``capacity`` words."""
        self.capacity = max(capacity, REMEMBERED_WORDS)
        self.index = WordIndex(self.capacity)
        self.n_words, self.n_ids = 0, 0
        self.word_bounds = np.zeros(self.capacity + 1, dtype=np.int64)
        self.word_ids = np.zeros(1 << 16, dtype=np.uint32)

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word.  Runs of letters are one piece each, so many can share a call."""
        out: list = [None] * len(words)
        letters = [i for i, word in enumerate(words) if word.isalpha()]
        runs = [letters[i : i + _JOINED_WORDS] for i in range(0, len(letters), _JOINED_WORDS)]
        texts = [" ".join([words[i] for i in run]) for run in runs]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, dtype=np.uint32)
            cuts = (np.flatnonzero(self.ends_piece[ids]) + 1).tolist()
            if len(cuts) == len(run):
                for i, start, end in zip(run, [0, *cuts], cuts):
                    out[i] = ids[start:end]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, found in zip(
            rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)
        ):
            out[i] = np.array(found.ids, dtype=np.uint32)
        return out

    def _remember(self, texts: Texts, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = texts.data.tobytes()
        found = self._encode_words([data[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist())])
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        new = np.concatenate(found)
        if self.n_ids + len(new) > len(self.word_ids):
            grown = np.zeros(max(2 * len(self.word_ids), self.n_ids + len(new)), dtype=np.uint32)
            grown[: self.n_ids] = self.word_ids[: self.n_ids]
            self.word_ids = grown
        self.word_ids[self.n_ids : self.n_ids + len(new)] = new
        places = np.arange(self.n_words, self.n_words + len(found))
        self.word_bounds[places + 1] = self.n_ids + np.cumsum(lengths)
        self.index.add(hashes, places.astype(np.int32))
        self.n_words += len(found)
        self.n_ids += len(new)

    def _places(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """For each word of the texts, its place among the remembered words.

        Case is folded unless the texts may hold a special token's string.
        """
        special = ((texts.data[:-1] == ord("<")) & (texts.data[1:] == ord("|"))).any()
        words = split_words(texts, fold_case=not special, split_punctuation=True)
        places = self.index.find(words.hashes)
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            hashes, first = np.unique(words.hashes[unknown], return_index=True)
            if self.n_words + len(hashes) > self.capacity:
                unknown = np.arange(len(places))
                hashes, first = np.unique(words.hashes, return_index=True)
                self._forget(len(hashes))
            first = unknown[first]
            self._remember(texts, hashes, words.starts[first], words.ends[first])
            places[unknown] = self.index.find(words.hashes[unknown])
        return places, words.bounds

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and each text's bounds in them."""
        if not self.wordwise:
            data, bounds = texts.data.tobytes(), texts.bounds.tolist()
            found = self.tokenizer.encode_batch_fast(
                [data[s:e].decode() for s, e in zip(bounds, bounds[1:])], add_special_tokens=False
            )
            ids = [np.array(e.ids, dtype=np.uint32) for e in found]
            return np.concatenate([*ids, np.zeros(0, np.uint32)]), np.cumsum([0, *map(len, ids)])
        places, word_bounds = self._places(texts)
        starts = self.word_bounds[places]
        lengths = self.word_bounds[places + 1] - starts
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.word_ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        return ids, ends[word_bounds]

    def count(self, texts: Texts) -> np.ndarray:
        """Number of ids of each text."""
        if not self.wordwise:
            return np.diff(self.encode(texts)[1])
        places, word_bounds = self._places(texts)
        ends = np.concatenate(([0], np.cumsum(self.word_bounds[places + 1] - self.word_bounds[places])))
        return np.diff(ends[word_bounds])


@cache
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, shared by all tasks of a Python worker."""
    return TokenIds(path)


@cache
def _sentence_pieces(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_tokens(column: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text; ``path`` is a tokenizers .json or a sentencepiece .model file."""
    if path.endswith(".model"):
        texts = column.fill_null("").to_pylist()
        return np.array([len(ids) for ids in _sentence_pieces(path).encode(texts, num_threads=1)], dtype=np.int64)
    encoder = token_ids(path)
    counts = [encoder.count(texts) for texts in text_chunks(column)]
    return np.concatenate([*counts, np.zeros(0, dtype=np.int64)]).astype(np.int64)
