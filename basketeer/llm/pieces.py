"""Subword pieces with log scores, in a double-array trie that is walked for many words at once.

Blanks are written as the marker U+2581 in front of a word. Some pieces stand for
runs of blanks, but none holds a marker behind another character. A text therefore
falls apart into segments, each beginning at the first marker of a run, that can be
encoded on their own; equal segments are encoded once per batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

MARKER = "▁"
MARK = MARKER.encode()
ROOT = 1
# how much worse than the worst piece a character outside the vocabulary scores
UNKNOWN_PENALTY = 10.0


class DoubleArrayTrie:
    """``base[state] + byte`` is the next state if ``check`` of it names the state it comes from."""

    def __init__(self, keys: list[bytes]):
        self.longest = max(map(len, keys), default=0)
        children: list[dict[int, int]] = [{}]
        terminal = [-1]
        for number, key in enumerate(keys):
            node = 0
            for byte in key:
                following = children[node].get(byte)
                if following is None:
                    following = children[node][byte] = len(children)
                    children.append({})
                    terminal.append(-1)
                node = following
            terminal[node] = number
        size = 2 * len(children) + 1024
        self.base = np.zeros(size, dtype=np.int32)
        self.check = np.zeros(size, dtype=np.int32)
        self.value = np.full(size, -1, dtype=np.int32)
        used = bytearray(size)
        used[0] = used[ROOT] = 1
        waiting, free, front = [(0, ROOT)], 257, 257
        for node, state in waiting:
            self.value[state] = terminal[node]
            labels = sorted(children[node])
            if not labels:
                continue
            while used[free]:
                free += 1
            # one child fills the first hole; several look on from where the last several went
            slot = free if len(labels) == 1 else max(free, front)
            while True:
                base = slot - labels[0]
                if base > 0 and base + 256 >= len(used):
                    grown = len(used)
                    used += bytearray(grown)
                    self.base, self.check = (np.r_[x, np.zeros(grown, np.int32)] for x in (self.base, self.check))
                    self.value = np.r_[self.value, np.full(grown, -1, np.int32)]
                if base > 0 and not any(used[base + x] for x in labels):
                    break
                slot += 1
            if len(labels) > 1:
                front = slot
            self.base[state] = base
            for x in labels:
                used[base + x] = 1
                self.check[base + x] = state
                waiting.append((children[node][x], base + x))

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The states after one more byte each; 0 where the trie ends."""
        following = self.base[states] + codes
        return np.where((self.check[following] == states) & (self.base[states] > 0), following, 0)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces, their log scores, and the ids of the 256 byte pieces."""

    pieces: tuple[str, ...]
    scores: np.ndarray
    bytes_at: tuple[int, ...]

    @staticmethod
    def read(path: str, blank_runs: bool = True) -> "Vocabulary":
        """The vocabulary of a SentencePiece model file.

        Single words need no pieces with several blanks; without ``blank_runs`` these are left out.

        Unigram models store log probabilities. Merge-based models store the
        negative rank of each piece; Zipf's law turns a rank into one.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        raw = np.array([model.get_score(i) for i in range(len(model))])
        usable = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                or MARKER in (pieces[i].lstrip(MARKER) if blank_runs else pieces[i][1:]))
                           for i in range(len(model))])
        ranks = -raw[usable]
        if len(ranks) and ranks.max() > 100:
            raw = -np.log(np.maximum(-raw, 0) + 2.7) - np.log(np.log(max(len(ranks), 3)))
        scores = np.where(usable, raw, -np.inf)
        return Vocabulary(tuple(pieces), scores,
                          tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)))

    @cached_property
    def trie(self) -> DoubleArrayTrie:
        return DoubleArrayTrie([p.encode() if s > -np.inf else b"" for p, s in zip(self.pieces, self.scores)])

    @cached_property
    def surface(self) -> list[bytes]:
        """The bytes each piece stands for, with blanks instead of markers."""
        out = [p.replace(MARKER, " ").encode() if s > -np.inf else b"" for p, s in zip(self.pieces, self.scores)]
        for byte, at in enumerate(self.bytes_at):
            out[at] = bytes([byte])
        return out

    @cached_property
    def unknown_score(self) -> float:
        return float(self.scores[self.scores > -np.inf].min() - UNKNOWN_PENALTY)


def arcs(vocabulary: Vocabulary, codes: np.ndarray):
    """All pieces in segments of equal length: ``(start, end, rows, piece ids)``, by ascending start.

    ``codes`` has one segment per row. A character that is no piece of its own
    gives an arc of the piece id -1.
    """
    trie, (rows, length) = vocabulary.trie, codes.shape
    padded = np.zeros((rows, 4), np.uint8)
    lead = codes
    width = np.where(lead < 0x80, 1, np.where(lead < 0xC0, 0, np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4))))
    for start in range(length):
        alive = np.flatnonzero(width[:, start])
        if not len(alive):
            continue
        state = np.full(len(alive), ROOT, dtype=np.int32)
        need = width[alive, start]
        known = np.zeros(len(alive), dtype=bool)
        here, at = alive, np.arange(len(alive))
        for end in range(start + 1, min(length, start + trie.longest) + 1):
            state = trie.step(state, codes[here, end - 1])
            going = state > 0
            state, here, at = state[going], here[going], at[going]
            if not len(here):
                break
            piece = trie.value[state]
            full = piece >= 0
            if full.any():
                known[at[full & (need[at] == end - start)]] = True
                yield start, end, here[full], piece[full]
        for size in range(1, 5):
            unknown = alive[~known & (need == size)]
            if len(unknown):
                yield start, min(start + size, length), unknown, np.full(len(unknown), -1)


def by_length(segments: list[bytes]):
    """Group segments of equal length: ``(positions, matrix of their bytes)``, in bounded portions."""
    sizes = np.array([len(s) for s in segments])
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(sizes[order])) + 1
    for same in np.split(order, cuts) if len(order) else []:
        length = int(sizes[same[0]])
        portion = max(1, (1 << 22) // max(1, length))
        for k in range(0, len(same), portion):
            part = same[k:k + portion]
            yield part, np.frombuffer(b"".join(segments[i] for i in part), np.uint8).reshape(len(part), length)
