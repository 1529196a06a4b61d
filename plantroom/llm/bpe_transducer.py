"""Streaming byte-level BPE encoding and decoding with bounded input buffers.

Appending text to a word can change its last tokens, and the change can propagate to earlier ones.
Each step requires a later merge than the previous step, so the merge list bounds how far back a
change can propagate (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Tokens
that end at least that far from the end of the input are final.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from plantroom.llm.support.arrays import run_starts
from plantroom.llm.support.words import MAX_CACHED_WORD_LENGTH, evict_newest

# The pattern byte-level tokenizers use to split text into independently merged pretokens:
# contractions, letters, digits, other symbols, and whitespace.
_PRETOKEN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_CHAR_CLASSES = {"letter": r"\p{L}", "digit": r"\p{N}", "space": r"\s"}
# Any pretoken longer than a contraction is a run of one character class, so its last two
# characters are enough context to resume matching.
_LONGEST_CONTRACTION, _RUN_CONTEXT = 3, 2
_NO_MERGE = sys.maxsize


@dataclass(frozen=True)
class BpeVocabulary:
    """A byte-level BPE vocabulary and the lookahead its merges need (see `compute_lookahead`)."""

    byte_ids: list[int]
    # Merge rank by pair of token ids, and the resulting token id by rank.
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    token_bytes: list[bytes]
    added_ids: dict[str, int]
    piece_pattern: str
    lookahead: int

    @classmethod
    def from_definition(cls, definition: bytes) -> BpeVocabulary:
        """Parse a tokenizer definition in the ``tokenizers`` library's JSON format."""
        config = json.loads(definition)
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        token_bytes = [b""] * (max((vocabulary | added_ids).values()) + 1)
        for token, token_id in (vocabulary | added_ids).items():
            in_alphabet = char_to_byte.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
            )
        return cls(
            byte_ids=[
                vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)
            ],
            ranks={
                (vocabulary[a], vocabulary[b]): rank
                for rank, (a, b) in enumerate(pairs)
            },
            merged_ids=[vocabulary[a + b] for a, b in pairs],
            token_bytes=token_bytes,
            added_ids=added_ids,
            piece_pattern=_build_pretoken_pattern(),
            lookahead=compute_lookahead(pairs),
        )

    def merge(self, data: bytes) -> list[int]:
        """Tokenize a short byte string, merging the lowest rank first and the leftmost on ties."""
        get_rank = self.ranks.get
        merged_ids = self.merged_ids
        ids = [self.byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            token = ids[pos] = merged_ids[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], token), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((token, ids[pos + 1]), _NO_MERGE)
        return ids


def compute_lookahead(merges: Iterable[Sequence[str]]) -> int:
    """Return an upper bound on how many trailing symbols appended text can retokenize.

    Tracks the boundary of the stable token prefix. A merge moves the boundary back over its left
    token only if its right token can directly follow the boundary. ``max_shift`` is the farthest
    that the merges so far can have moved the boundary when a given token directly follows it.
    """
    max_shift: dict[str, int] = defaultdict(int)
    for left, right in merges:
        has_undefined_part = any(
            len(part) > 1 and part not in max_shift for part in (left, right)
        )
        if has_undefined_part or left + right in max_shift:
            raise ValueError(
                "each token must be made by one merge, before any merge uses it"
            )
        max_shift[left] = max_shift[left + right] = max(
            max_shift[left], max_shift[right] + len(left)
        )
    return max(max_shift.values(), default=0)


class StreamingEncoder:
    """Incrementally encodes text to token ids, packed as C unsigned ints. Reusable across texts.

    Between calls it buffers a few characters not yet assigned to a pretoken, and less than one
    window of the current pretoken. It also keeps a bounded cache of ids for short pretokens.
    """

    def __init__(self, vocab: BpeVocabulary) -> None:
        self._merges = vocab
        self._window = 2 * vocab.lookahead + max(map(len, vocab.token_bytes))
        self._split = re.compile(vocab.piece_pattern).findall
        added_tokens = sorted(vocab.added_ids, key=len, reverse=True)
        self._find_added = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        ).finditer
        self._added_reach = max(map(len, added_tokens), default=1) - 1
        self._known = _PretokenCache(self)
        self._undecided = ""
        self._unstable = b""
        self._is_inside_piece = False

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes not yet encoded."""
        return len(self._undecided) + len(self._unstable)

    def feed(self, text: str, is_last: bool = False) -> bytes:
        """Consume a chunk of text and return the ids that further input cannot change."""
        text, pos, ids = self._undecided + text, 0, []
        # Any added token that starts before this offset is fully contained in the buffer.
        safe_end = len(text) if is_last else max(len(text) - self._added_reach, 0)
        for match in self._find_added(text):
            if match.start() < safe_end:
                ids.append(self._close(self._split(text[pos : match.start()])))
                ids.append(_pack_ids([self._merges.added_ids[match[0]]]))
                pos = match.end()
        safe_end = max(safe_end, pos)
        pretokens = self._split(text[pos:safe_end])
        pending = ""
        if is_last:
            ids.append(self._close(pretokens))
        elif pretokens and len(run := pretokens[-1]) > _LONGEST_CONTRACTION:
            ids += self._close(pretokens[:-1]), self.extend_piece(
                run[:-_RUN_CONTEXT], ends=False
            )
            pending = run[-_RUN_CONTEXT:]
        else:
            ids.append(self._close(pretokens[:-2]))
            pending = "".join(pretokens[-2:])
        self._undecided = pending + text[safe_end:]
        evict_newest(self._known)
        return b"".join(ids)

    def extend_piece(self, text: str, ends: bool) -> bytes:
        """Encode more of the current pretoken with a sliding window and return the stable ids."""
        vocab = self._merges
        data = self._unstable + text.encode()
        ids = []
        pos = 0
        while len(data) - pos >= self._window:
            stable_end = pos + self._window - vocab.lookahead
            for token in vocab.merge(data[pos : pos + self._window]):
                if pos + len(vocab.token_bytes[token]) > stable_end:
                    break
                ids.append(token)
                pos += len(vocab.token_bytes[token])
        self._unstable, self._is_inside_piece = b"" if ends else data[pos:], not ends
        return _pack_ids(ids + vocab.merge(data[pos:]) if ends else ids)

    def _close(self, pretokens: list[str]) -> bytes:
        """Encode complete pretokens. The first may continue one from an earlier call."""
        if pretokens and self._is_inside_piece:
            return self.extend_piece(pretokens[0], ends=True) + self._close(
                pretokens[1:]
            )
        return b"".join(map(self._known.__getitem__, pretokens))


class _PretokenCache(dict):
    """Maps complete pretokens to packed ids, calling the encoder on a cache miss."""

    def __init__(self, encoder: StreamingEncoder) -> None:
        self._encode = encoder.extend_piece

    def __missing__(self, pretoken: str) -> bytes:
        ids = self._encode(pretoken, True)
        if len(pretoken) <= MAX_CACHED_WORD_LENGTH:
            self[pretoken] = ids
        return ids


class StreamingDecoder:
    """Incrementally decodes token ids, buffering up to three bytes of an incomplete character.

    Invalid UTF-8 bytes are replaced with U+FFFD. Null and unknown ids are skipped.
    """

    def __init__(self, vocab: BpeVocabulary) -> None:
        self._token_bytes = pa.array(vocab.token_bytes, pa.binary())
        self._unfinished = b""

    def feed(self, ids: np.ndarray, is_last: bool = False) -> str:
        """Consume a chunk of ids and return the newly completed characters."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._token_bytes))].astype(np.int64)
        data = self._unfinished + bytes(
            self._token_bytes.take(valid_ids).buffers()[2] or b""
        )
        text, n_consumed = codecs.utf_8_decode(data, "replace", is_last)
        self._unfinished = data[n_consumed:]
        return text


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _byte_alphabet() -> dict[str, int]:
    """Map each byte-level alphabet character to its byte. Printable bytes map to themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(unprintable)
    }


@cache
def _build_pretoken_pattern() -> str:
    """Fill `_PRETOKEN_TEMPLATE` with character classes from the ``tokenizers`` Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))

    def build_ranges(char_class: str) -> str:
        matched_chars = normalizers.Replace(
            Regex(f"[^{char_class}]+"), ""
        ).normalize_str(all_chars)
        code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<i4")
        runs = np.split(
            code_points, run_starts(code_points - np.arange(len(code_points)))[1:]
        )
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    return _PRETOKEN_TEMPLATE.format(
        **{name: build_ranges(char_class) for name, char_class in _CHAR_CLASSES.items()}
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE without a normalizer can be streamed"
        )
