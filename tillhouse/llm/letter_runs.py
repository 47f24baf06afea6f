"""A tokenization fast path for the run of letters at the start of a word.

Normalization and pre-tokenization take several times as long as the tokenizer's model, yet for a
run of ordinary letters they reduce to a per-character mapping. The tokenizer is therefore probed
once for each letter's normalized form and for the punctuation that ends a run, and runs are then
passed directly to the model.
"""

import re
from string import punctuation

from tokenizers import Tokenizer

# Latin, Greek and Cyrillic. No two of their letters combine into one under Unicode normalization.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
# Whether an apostrophe ends a run may depend on what follows it.
_PUNCTUATION = punctuation.replace("'", "")
_LONG_RUN_THRESHOLD = 1000


class LetterRuns:
    """Tokenize letter runs that form one pre-token. `split` finds none if the tokenizer has none."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        letters = (
            "".join(filter(self._joins_a_run, _LETTERS))
            if self._keeps_runs_whole()
            else ""
        )
        self._spelling = {ord(letter): self._pieces(letter)[0] for letter in letters}
        delimiters = "".join(filter(self._ends_a_run, _PUNCTUATION))
        self._run = re.compile(
            rf"(?:{_char_class(letters)}++(?=\Z|{_char_class(delimiters)}))?"
        )

    def split(self, word: str) -> tuple[list[int], str]:
        """Return the leading run's token ids and the remainder, which can be tokenized separately."""
        run = self._run.match(word)[0]
        tokens = self._tokenize(run.translate(self._spelling)) if run else ()
        return [token.id for token in tokens], word[len(run) :]

    def _keeps_runs_whole(self) -> bool:
        """Check that neither a length limit nor an added token can split a run."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        all_delimited = all(
            token.content[0] in _PUNCTUATION and not token.single_word
            for token in added_tokens
        )
        return all_delimited and len(self._pieces("a" * _LONG_RUN_THRESHOLD)) == 1

    def _joins_a_run(self, letter: str) -> bool:
        run = f"a{letter}{letter}a"
        normalized = [pre_token for char in run for pre_token in self._pieces(char)]
        return len(normalized) == len(run) and self._pieces(run) == [
            "".join(normalized)
        ]

    def _ends_a_run(self, char: str) -> bool:
        suffixes = (char, f"{char}a", f"{char}1", char * 2)
        return all(
            self._pieces(f"a{s}") == self._pieces("a") + self._pieces(s)
            for s in suffixes
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into the strings that the tokenizer's model receives."""
        if (normalizer := self._tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        if (pre_tokenizer := self._tokenizer.pre_tokenizer) is None:
            return [text]
        return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]


def _char_class(characters: str) -> str:
    return f"[{re.escape(characters)}]" if characters else r"[^\s\S]"
