"""Token ids of whole texts, encoding each distinct word of a batch once."""

from __future__ import annotations

import os
import re
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Where a space does not part words for a tokenizer that joins it to the next word.
_ODD_SPACE = re.compile(r"\s | \s| $")
#: Words encoded at a time; their encodings hold far more than the ids.
_AT_ONCE = 1_000
#: Stands between words that are encoded together.
_BAR = "|"
#: Letters that no normal form takes apart, and the marks that never join a letter before them, as an apostrophe may.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"
_PLAIN = re.compile("[a-z]+")


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, with the ids that encoding each whole text gives.

    Tokenizers never join characters across a space, save that byte-level ones
    put the space before a word into its first token.  So a text's ids are those
    of its words in turn, and frequent words need no second encoding.  Where the
    tokenizer parts letters from the marks behind them, a word with a comma and
    one with a full stop count as one word.  Texts with runs of white space, whose
    split depends on the run, are encoded whole where that matters, and so are
    those with the name of an added token, such as an end mark, which stands for
    that token's id.
    """

    def __init__(self, path: str):
        # Spark runs a task per core; threads of the library's own would only get in their way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(added)
        self.joins_space = self._encode(" a")[0] != self._encode("a")[0]
        self.folds_case = self._encode("A")[0] == self._encode("a")[0]
        self.bar = self._encode("a " + _BAR)[-1]
        self.parts_marks = not self.joins_space and self._parts_marks()

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _parts_marks(self) -> bool:
        """Whether the tokenizer keeps letters together as they are and never joins them with a mark that follows."""
        if self.tokenizer.pre_tokenizer is None:
            return False
        pieces = lambda text: [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        known = [chr(c) for c in range(256)]
        letters = "".join(c for c in known if re.fullmatch(f"[{_LETTERS}]", c))
        return pieces(ascii_lowercase) == [ascii_lowercase] and len(pieces(letters)) == 1 and all(
            len(pieces("a" + c)) == 2 for c in known if re.fullmatch(f"[{_MARKS}]", c))

    def _words(self, words: list[str], lead: str) -> list[np.ndarray]:
        """The ids of each of ``words`` after ``lead``, encoded many at a time."""
        found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(words)
        letters = [i for i, w in enumerate(words) if _PLAIN.fullmatch(w)] if self.parts_marks else []
        model = self.tokenizer.model
        for i in letters:  # nothing to normalise or to part
            found[i] = np.array([token.id for token in model.tokenize(words[i])], np.uint32)
        others = set(range(len(words))).difference(letters)
        plain = [i for i in others if words[i] and _BAR not in words[i]]
        for at in range(0, len(plain), _AT_ONCE):
            some = plain[at:at + _AT_ONCE]
            ids = self._encode(lead + f" {_BAR} ".join([words[i] for i in some]))
            ends = np.append(np.flatnonzero(ids == self.bar), len(ids)).tolist()
            start = 0
            for i, end in zip(some, ends, strict=True):
                found[i], start = ids[start:end], end + 1
        for i in others.difference(plain):
            found[i] = self._encode(lead + words[i])
        return found

    def _whole(self, texts: pa.Array) -> list[int]:
        """Places of the texts whose ids are not those of their words in turn."""
        found = pc.match_substring_regex(texts, self.added, ignore_case=True) if self.added else pa.array([False] * len(texts))
        if self.joins_space:
            found = pc.or_(found, pa.array([bool(_ODD_SPACE.search(text)) for text in texts.to_pylist()]))
        return pc.indices_nonzero(found).to_pylist()

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; NULL is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return []
        whole = {i: texts[i].as_py() for i in self._whole(texts)}
        if not self.joins_space:  # all white space is alike, so lines part into words that recur
            texts = pc.replace_substring(texts, "\n", " ")
        if self.folds_case:
            texts = pc.ascii_lower(texts)
        if self.parts_marks:
            texts = pc.replace_substring_regex(texts, f"([{_LETTERS}])([{_MARKS}])", r"\1 \2")
        pieces = pc.split_pattern(texts, " ")
        ends = pieces.offsets.to_numpy()
        coded = pieces.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        ids = self._words(words, " " if self.joins_space else "")
        if self.joins_space:
            first = ends[:-1]
            opening, at = np.unique(codes[first], return_inverse=True)
            codes = codes.copy()
            codes[first] = len(words) + at
            ids += [self._encode(words[i]) for i in opening]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        table = np.concatenate([*ids, np.zeros(0, np.uint32)])
        starts = np.cumsum(lengths) - lengths
        return [self._encode(whole[i]) if i in whole else _gather(table, starts, lengths, codes[a:b])
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True))]


def _gather(table: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ids of the words ``codes`` in turn."""
    n = lengths[codes]
    ends = np.cumsum(n)
    return table[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[codes] - ends + n, n)]
