"""Where tokenizers cut texts into pre-tokens, on arrays of code points."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import pre_tokenizers

OTHER, LETTER, NUMBER, SPACE = range(4)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Each code point's kind as the tokenizers library sees it, which follows its own version of Unicode."""
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    kinds = np.zeros(0x110000, dtype=np.uint8)
    # The planes from 4 on have no letters, numbers or spaces.
    for points in (range(0xD800), range(0xE000, 0x40000)):
        # In a text of all characters, neighbours of one kind stay together; so the first tells them all.
        for _, (start, end) in splitter.pre_tokenize_str("".join(map(chr, points)).replace(" ", "!")):
            first = chr(points[start])
            # Behind an a, a letter goes on, and so does a number before a 1; before a mark, another mark does.
            same = [len(splitter.pre_tokenize_str(text)) == 1 for text in (f"a{first}", f"{first}1", f"!{first}")]
            kinds[points[start]:points[start] + end - start] = (LETTER, NUMBER, OTHER, SPACE)[(same + [True]).index(True)]
    kinds[ord(" ")] = SPACE
    return kinds


def _part_contractions(codes: np.ndarray, bounds: np.ndarray, opens: np.ndarray) -> None:
    """Make 's, 't, 'm, 'd, 're, 've and 'll pre-tokens where an apostrophe alone begins one."""
    n = len(codes)
    mark = np.flatnonzero((codes == 39) & opens[:-1])
    text_end = bounds[np.searchsorted(bounds, mark, "right")]
    after = [np.where(mark + k < text_end, codes[np.minimum(mark + k, n - 1)], 0) for k in (1, 2)]
    size = np.where(np.isin(after[0], [ord(c) for c in "stmd"]), 2, 0)
    for a, b in ("re", "ve", "ll"):
        size[(after[0] == ord(a)) & (after[1] == ord(b))] = 3
    mark, size = mark[size > 0], size[size > 0]
    opens[mark + 1] = False
    opens[mark + size] = True


def spaced_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each pre-token begins in texts given by their code points and bounds, if
    words keep the space before them and white space counts."""
    kinds = character_kinds()[codes]
    n = len(codes)
    begins = np.zeros(n + 1, dtype=bool)  # of a text, and the end of the last
    begins[bounds] = True
    opens = begins.copy()
    opens[1:n] |= kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    # White space before a word gives up its last character, which the word takes if it is a plain space.
    last = np.flatnonzero(space & opens[1:] & ~begins[1:])
    opens[last] = True
    opens[last[codes[last] == 32] + 1] = False
    _part_contractions(codes, bounds, opens)
    return np.flatnonzero(opens[:-1])


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pre-token begins and ends in one text, if white space is dropped and each digit stands alone."""
    kinds = character_kinds()[codes]
    opens = np.ones(len(codes) + 1, dtype=bool)
    opens[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    _part_contractions(codes, np.array([0, len(codes)]), opens)
    starts = np.flatnonzero(opens)
    words = kinds[starts[:-1]] != SPACE
    return starts[:-1][words], starts[1:][words]
