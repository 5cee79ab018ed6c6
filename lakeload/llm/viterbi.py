"""Segment words with Viterbi search, reusing the computation for common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The forward score and last
piece of a prefix depend only on that prefix, so they are kept on a stack, and each word only adds
the lattice columns beyond its common prefix with the previous word.

For a unigram model, a path's score is the sum of its pieces' scores. A BPE model's scores are merge
ranks, so their sum is meaningless. However, BPE produces a sequence of pieces if and only if every
adjacent pair, encoded in isolation, yields the same two pieces (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). A BPE step therefore scores zero for such a pair and negative
infinity otherwise, and the only remaining path is the BPE segmentation.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

from lakeload.llm.piece_model import SentencePieceModel

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 400_000

# One step in a piece's BPE merge history: (first symbol, last symbol, next merge's score).
_SearchState = tuple[str, str, float]


class Segmenter:
    """A Viterbi segmenter for one model, with cached vocabulary lookups."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._model = model
        self._prefixes = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._moves: dict[str, tuple[str, list[str]]] = {}
        self._histories: dict[str, list[_SearchState]] = {}
        self._pairs: dict[str, bool] = {}
        self._spelled = {piece: [piece_id] for piece, piece_id in model.ids.items()}

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Any order gives the same ids, but sorted is fastest."""
        step = self._merged_step if self._model.is_bpe else self._likeliest_step
        transitions = self._moves
        piece_ids = self._spelled
        # For each prefix of the current word: forward score, last piece, ids and matcher state.
        lattice, previous_word = [(0.0, "", [], "")], ""
        for word in words:
            prefix_length = 0
            for current_char, previous_char in zip(word, previous_word, strict=False):
                if current_char != previous_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            state = lattice[-1][3]
            for char in word[prefix_length:]:
                state += char
                state, candidates = transitions.get(state) or self._move(state)
                score, piece = step(lattice, candidates)
                lattice.append(
                    (
                        score,
                        piece,
                        piece_ids.get(piece) or self._fall_back(piece),
                        state,
                    )
                )
            token_ids, end = [], len(word)
            while end:
                _, piece, ids, _ = lattice[end]
                token_ids += ids
                end -= len(piece)
            token_ids.reverse()
            yield token_ids
            previous_word = word

    def _move(self, text: str) -> tuple[str, list[str]]:
        """Compute and cache the next matcher state and the candidate pieces for ``text``.

        The state is the longest suffix that is a prefix of some piece. The candidates are the
        suffixes in the vocabulary, longest first. The last character is included even if unknown.
        """
        suffixes = [text[start:] for start in range(len(text))]
        state = next((suffix for suffix in suffixes if suffix in self._prefixes), "")
        self._moves[text] = (
            state,
            [suffix for suffix in suffixes[:-1] if suffix in self._model.ids]
            + suffixes[-1:],
        )
        return self._moves[text]

    def _fall_back(self, char: str) -> list[int]:
        """Return the fallback ids for an out-of-vocabulary character, in reverse order."""
        model = self._model
        if not model.byte_ids:
            return [model.unknown_id]
        return [model.byte_ids[byte] for byte in reversed(char.encode())]

    def _likeliest_step(
        self, lattice: list[tuple], candidates: list[str]
    ) -> tuple[float, str]:
        best_score, best_piece = -math.inf, ""
        for piece in candidates:
            score = lattice[-len(piece)][0] + self._model.scores.get(
                piece, self._unknown_score
            )
            if score > best_score:
                best_score, best_piece = score, piece
        return best_score, best_piece

    def _merged_step(
        self, lattice: list[tuple], candidates: list[str]
    ) -> tuple[float, str]:
        pair_cache = self._pairs
        for piece in candidates[:-1]:
            previous_piece = lattice[-len(piece)][1]
            pair = f"{previous_piece} {piece}"
            is_allowed = pair_cache.get(pair)
            if is_allowed is None:
                if len(pair_cache) >= _MAX_CACHED_PAIRS:
                    pair_cache.clear()
                is_allowed = pair_cache[pair] = self._stay_apart(previous_piece, piece)
            if is_allowed:
                return 0.0, piece
        return 0.0, candidates[-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these two pieces.

        If ``left`` is empty, return whether ``right`` encodes as a single piece.
        """
        right_history = self._histories.get(right) or self._history(right)
        if not left or right_history[-1][0] != right:
            return right_history[-1][0] == right
        left_history = self._histories.get(left) or self._history(left)
        scores = self._model.scores
        i = j = 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                j += 1
            elif left_score > -math.inf:
                i += 1
            else:
                return True

    def _history(self, piece: str) -> list[_SearchState]:
        """Compute and cache the merge history of ``piece``: best pair first, leftmost on ties."""
        symbols = list(piece)
        scores = self._model.scores
        history = []
        while True:
            pair_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(pair_scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                self._histories[piece] = history
                return history
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
