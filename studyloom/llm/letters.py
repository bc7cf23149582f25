"""Convert texts to one array of lower-case code points, mapping non-word characters to spaces."""

import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")

# Unicode major categories: letters (L), combining marks (M) and numbers (N).
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

# Unicode has no letters or digits beyond its first four planes.
_N_CODE_POINTS = 4 << 16


@cache
def _build_folding_table(categories: str) -> np.ndarray:
    characters = map(chr, range(_N_CODE_POINTS))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def fold_texts(texts: list[str], categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points of `texts` and the start offset of each text.

    Texts are joined and surrounded by spaces. Folding maps code points one-to-one, so offsets are
    preserved. An extra final offset marks the end of the array.
    """
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return _build_folding_table(categories).take(code_points, mode="clip"), starts
