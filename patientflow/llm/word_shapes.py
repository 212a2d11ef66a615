"""Extract word-shape features, such as ``Xxxx`` or ``(999)``, for a sequence model."""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, product

import numpy as np

from patientflow.llm.crf import Sequences

# Context cues for neighbouring tokens. These are represented by the word itself instead of its shape.
CUE_WORDS = (
    *("mr", "mrs", "ms", "dr", "prof", "name", "dear"),
    *("street", "road", "avenue", "lane"),
    *("phone", "tel", "mobile", "call", "fax", "[at]", "(at)", "[dot]", "(dot)"),
    *("card", "ssn", "iban", "passport"),
    *("token", "secret", "password", "api_key", "apikey", "bearer"),
    *("commit", "sha1", "sha256", "md5", "version", "isbn", "order", "invoice"),
)
# Punctuation that can follow any word in noisy text and therefore carries no signal.
EMPHASIS_MARKS = b"!?#$%&*"
CUES = {
    f"{word}{suffix}{chr(mark) * repeats}".encode(): f" {word} {suffix}".encode()
    for word, suffix, mark, repeats in product(
        CUE_WORDS, ("", ".", ":", ","), EMPHASIS_MARKS, range(4)
    )
}
# A non-ASCII character counts as one lowercase letter: its UTF-8 lead byte maps to ``x``, continuation bytes to ``c``.
BYTE_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"x" * 26 + b"9" * 10 + b"c" * 64 + b"x" * 64,
)
OPENING_MARKS = b"\"'<[{*"
CLOSING_MARKS = string.punctuation.encode()
SIZE_STEPS = (1, 2, 3, 4, 5, 7, 9, 10, 12, 15, 16, 17, 20, 32)
MAX_FEATURE_LENGTH = 16


@dataclass(frozen=True)
class ShapedTexts:
    """A batch of texts tokenized on ASCII whitespace, with one sequence per line.

    Positions are code point indices into the newline-joined texts. ``offsets`` holds the start of each text.
    """

    sequences: Sequences
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    words: list[bytes]

    def without_marks(self, first: int, last: int) -> tuple[int, int]:
        """Return the span from word ``first`` through word ``last``, excluding surrounding quotes and punctuation."""
        prefix_length = len(self.words[first]) - len(
            self.words[first].lstrip(OPENING_MARKS)
        )
        suffix_length = len(self.words[last]) - len(
            self.words[last].rstrip(CLOSING_MARKS)
        )
        return (
            int(self.starts[first]) + prefix_length,
            int(self.ends[last]) - suffix_length,
        )


def extract_word_shapes(
    texts: Sequence[str], get_feature_id: Callable[[bytes], int]
) -> ShapedTexts:
    data = "\n".join(texts).encode()
    words = data.lower().split()
    vocab = defaultdict(count(1).__next__)
    word_shapes = map(CUES.get, words, data.translate(BYTE_SHAPES).split())
    shape_ids = np.fromiter(map(vocab.__getitem__, word_shapes), np.int64, len(words))
    features = np.array(
        [
            [get_feature_id(feature) for feature in _extract_features(shape)]
            for shape in (b" edge ", *vocab)
        ]
    )

    byte_values = np.frombuffer(data, np.uint8)
    in_word = (byte_values != ord(" ")) & (
        (byte_values < ord("\t")) | (byte_values > ord("\r"))
    )
    bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    lengths = np.diff(
        np.searchsorted(bounds[::2], np.flatnonzero(byte_values == ord("\n"))),
        prepend=0,
        append=len(words),
    )
    bounds -= np.searchsorted(np.flatnonzero(byte_values >> 6 == 0b10), bounds)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return ShapedTexts(
        Sequences(shape_ids, features, lengths[lengths > 0]),
        bounds[::2],
        bounds[1::2],
        offsets,
        words,
    )


def _extract_features(shape: bytes) -> list[bytes]:
    if shape.startswith(b" "):
        _, cue, suffix = shape.split(b" ")
        values = (cue, cue + suffix, b"cue", b"cue", b"", suffix)
    else:
        left_stripped = shape.replace(b"c", b"").lstrip(OPENING_MARKS)
        core = left_stripped.rstrip(CLOSING_MARKS) or left_stripped
        short_shape = re.sub(rb"(.)\1++", rb"\1", core)
        shape_with_digit_runs = re.sub(rb"([Xx])\1++", rb"\1", core)
        charset = bytes(sorted(set(core)))
        length_bucket = bytes([sum(len(core) >= threshold for threshold in SIZE_STEPS)])
        prefix = shape[:1] if shape[0] in OPENING_MARKS else b""
        suffix = left_stripped[len(core) :][:1].translate(None, EMPHASIS_MARKS)
        values = (
            short_shape[:8],
            shape_with_digit_runs,
            charset,
            length_bucket + charset,
            prefix,
            suffix,
        )
    return [
        bytes([index]) + value[:MAX_FEATURE_LENGTH]
        for index, value in enumerate(values)
    ]
