"""Compile a SentencePiece model into a weighted finite-state transducer.

The transducer is the composition of four components:

- the *normalizer* rewrites characters and whitespace;
- the *lexicon*, a trie, maps the characters of a piece to its id;
- the *fallback* maps an out-of-vocabulary character to the ids of its bytes;
- the *grammar* assigns each piece a weight given the previous piece.

Composing it with an input produces a lattice, whose shortest path in the tropical semiring (minimum
sum of weights) is the encoding. A unigram model weights each piece by its negated score. A BPE
model's scores are merge priorities, so summing them would produce the wrong ids. Instead, a BPE
encoding is the unique sequence in which every adjacent pair is the BPE encoding of its own
concatenated text (Berglund and van der Merwe, 2023), so the BPE grammar gives such pairs weight 0
and all others infinity.
"""

import itertools
import re
from typing import NamedTuple

import numpy as np
import pandas as pd

from barmart.llm.batches import WordCache, find_key_runs, spaces_begin
from barmart.llm.piece_model import PieceModel

ID_TYPE = np.dtype("<i4")

_SYMBOL_BITS = 21


class Transducer:
    """Encodes texts to token ids. Words are encoded independently if no piece spans two words."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normaliser = _Normalizer(model)
        self._fallback = len(model.surfaces)
        self._lexicon = _VocabularyTrie(model.pieces, self._fallback)
        self._grammar = _BpeGrammar(model) if model.is_bpe else _UnigramGrammar(model)
        self._symbols = {
            text.encode(): np.array(piece_id, ID_TYPE).tobytes()
            for text, piece_id in model.user_symbols.items()
        }
        longest_first = sorted(self._symbols, key=len, reverse=True)
        self._symbol = re.compile(b"(%b)" % b"|".join(map(re.escape, longest_first)))
        split_by_word = not any(" " in piece.lstrip(" ") for piece in model.pieces)
        self._words = WordCache(
            self._encode_words, spaces_begin if split_by_word else lambda *_: False
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as :data:`ID_TYPE`."""
        texts = self._normaliser.apply(texts)
        if not self._symbols:
            return self._words.encode(texts)
        # User-defined symbols are at odd indices; only the text between them needs segmenting.
        splits = [self._symbol.split(text) for text in texts]
        encoded_parts = iter(
            self._words.encode([part for parts in splits for part in parts[::2]])
        )
        return [
            b"".join(
                self._symbols[p] if i % 2 else next(encoded_parts)
                for i, p in enumerate(parts)
            )
            for parts in splits
        ]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        decoded = [word.decode(errors="replace") for word in words]
        text = "".join(decoded)
        lengths = np.fromiter(map(len, decoded), np.intp)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        word_ends = np.cumsum(lengths)
        lattice = self._lexicon.compose(code_points, np.repeat(word_ends, lengths))
        pieces, counts = self._shortest_paths(lattice, len(code_points))

        is_unknown = (pieces == self._fallback) & (counts > 0)
        if self._model.byte_ids:
            utf8_widths = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], code_points, side="right"
            )
            counts[is_unknown] = utf8_widths[is_unknown]
            unknown_bytes = np.frombuffer(text.encode(), np.uint8)[
                np.repeat(is_unknown, utf8_widths)
            ]
            fallback_ids = np.take(self._model.byte_ids, unknown_bytes)
        else:
            is_continuation = is_unknown & np.roll(is_unknown, 1)
            is_continuation[word_ends - lengths] = False
            counts[is_continuation], fallback_ids = 0, self._model.unknown_id
        ids = np.repeat(pieces.astype(ID_TYPE), counts)
        ids[ids == self._fallback] = fallback_ids

        packed = ids.tobytes()
        ends = np.cumsum(counts)[word_ends - 1] * ID_TYPE.itemsize
        return [
            packed[start:end] for start, end in itertools.pairwise([0, *ends.tolist()])
        ]

    def _shortest_paths(
        self, lattice: "_Arcs", num_chars: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best piece ending at each character, and a 0/1 flag for being on the best path.

        The lattice splits into independent parts at positions that no arc crosses. All parts are
        relaxed together, one column at a time, from a shared initial state. One state per position
        is enough: the unigram grammar ignores the previous piece, and the BPE grammar allows only
        one path to each position.
        """
        max_stops = np.zeros(num_chars, np.intp)
        np.maximum.at(max_stops, lattice.starts, lattice.stops)
        final_states = np.flatnonzero(
            np.maximum.accumulate(max_stops) == np.arange(1, num_chars + 1)
        )
        part_starts = np.repeat(
            np.append(0, final_states[:-1] + 1), np.diff(final_states, prepend=-1)
        )
        columns = lattice.stops - part_starts[lattice.starts]
        order = np.argsort(
            columns.astype(np.min_scalar_type(columns.max())), kind="stable"
        )
        starts, stops, pieces = (values[order] for values in lattice)
        initial_state, targets = num_chars, stops - 1
        sources = np.where(part_starts[starts] == starts, initial_state, starts - 1)

        distance = np.append(np.full(num_chars, np.inf), 0)
        last_piece = np.full(num_chars + 1, self._fallback)
        backpointers = np.empty(num_chars, np.intp)
        for arcs in find_key_runs(columns[order]):
            source = sources[arcs]
            target = targets[arcs]
            piece = pieces[arcs]
            weight = distance[source] + self._grammar.weights(last_piece[source], piece)
            np.minimum.at(distance, target, weight)
            best = np.flatnonzero(weight == distance[target])
            last_piece[target[best]], backpointers[target[best]] = (
                piece[best],
                source[best],
            )

        on_path = np.zeros(num_chars, np.intp)
        states = final_states
        while len(states):
            on_path[states] = 1
            states = backpointers[states]
            states = states[states != initial_state]
        return last_piece[:num_chars], on_path


class _Normalizer:
    """Applies the model's rewrite rules, longest match first, and then its whitespace handling."""

    def __init__(self, model: PieceModel):
        self._model = model
        # The rules are serialized as a double-array trie: its size, its units, then the replacements.
        trie_end = 4 + int.from_bytes(model.rewrite_rules[:4], "little")
        self._units = np.frombuffer(model.rewrite_rules[4:trie_end], "<u4").tolist()
        self._replacements = model.rewrite_rules[trie_end:]
        self._rewritten = WordCache(
            lambda words: map(self._rewrite, words), spaces_begin
        )

    def apply(self, texts: list[bytes]) -> list[bytes]:
        """Normalize each text, using plain spaces in place of the model's whitespace marker."""
        rewritten = self._rewritten.encode(texts) if self._units else texts
        return [
            original and self._spaced(text) for original, text in zip(texts, rewritten)
        ]

    def _spaced(self, text: bytes) -> bytes:
        if self._model.collapses_spaces:
            text = b" ".join(filter(None, text.split(b" ")))
        text = (b" " * self._model.adds_space + text).replace("▁".encode(), b" ")
        return text.rstrip(b" ") if self._model.collapses_spaces else text

    def _rewrite(self, word: bytes) -> bytes:
        output, start = [], 0
        while start < len(word):
            replacement, start = self._longest_rule(word, start)
            output.append(replacement)
        return b"".join(output)

    def _longest_rule(self, word: bytes, start: int) -> tuple[bytes, int]:
        match = (word[start : start + 1], start + 1)
        state = self._children(0)
        for position in range(start, len(word)):
            state ^= word[position]
            unit = self._units[state]
            if unit & 0x800000FF != word[position]:
                break
            state = self._children(state)
            if unit & 0x100:
                offset = self._units[state] & 0x7FFFFFFF
                match = (
                    self._replacements[offset : self._replacements.index(0, offset)],
                    position + 1,
                )
        return match

    def _children(self, state: int) -> int:
        unit = self._units[state]
        return state ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class _Arcs(NamedTuple):
    starts: np.ndarray
    stops: np.ndarray
    pieces: np.ndarray


class _VocabularyTrie:
    """A trie of the vocabulary pieces, in which transition ``i`` leads to state ``i + 1``."""

    def __init__(self, pieces: dict[str, int], fallback_id: int):
        transitions: dict[int, int] = {}
        outputs = {}
        for text, piece_id in pieces.items():
            state = 0
            for character in text:
                state = transitions.setdefault(
                    state << _SYMBOL_BITS | ord(character), len(transitions) + 1
                )
            outputs[state] = piece_id
        self._transitions = pd.Index(list(transitions))
        self._outputs = np.array(
            [outputs.get(n, fallback_id) for n in range(len(transitions) + 1)]
        )
        self._fallback = fallback_id

    def compose(self, code_points: np.ndarray, limits: np.ndarray) -> _Arcs:
        """Return an arc for every piece match that ends within its limit, shortest first.

        Every character gets a single-character arc, using the fallback id if it is out of vocabulary.
        """
        starts = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        arcs = []
        for length in itertools.count(1):
            transition_keys = (
                states << _SYMBOL_BITS | code_points[starts + (length - 1)]
            )
            states = self._transitions.get_indexer(transition_keys) + 1
            pieces = self._outputs[states]
            matched = np.flatnonzero((pieces != self._fallback) | (length == 1))
            arcs.append((starts[matched], starts[matched] + length, pieces[matched]))
            active = np.flatnonzero((states > 0) & (starts + length < limits[starts]))
            if not len(active):
                break
            starts, states = starts[active], states[active]
        return _Arcs(*map(np.concatenate, zip(*arcs)))


class _UnigramGrammar:
    _FALLBACK_PENALTY = 10

    def __init__(self, model: PieceModel):
        min_score = min(model.scores[piece_id] for piece_id in model.pieces.values())
        self._weights = -np.append(model.scores, min_score - self._FALLBACK_PENALTY)

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each piece, ignoring the previous piece."""
        return self._weights[pieces]


class _BpeGrammar:
    """Allows piece pairs whose boundary no merge would cross. Pairs are checked lazily and cached.

    For each piece, it stores the sequence of merges that builds it from characters: the priority of
    each merge, and the piece's first and last symbols before that merge.
    """

    _REMEMBERED_PAIRS = 2**21 - 9

    def __init__(self, model: PieceModel):
        self._size = len(model.surfaces) + 1
        shape = (self._size, max(map(len, model.pieces)))
        self._priorities = np.full(shape, -np.inf, np.float32)
        self._heads, self._tails = np.full((2, *shape), self._size - 1, np.int32)
        self._buildable = np.arange(self._size) == self._size - 1
        merges = {}
        priorities = {
            text: model.scores[piece_id] for text, piece_id in model.pieces.items()
        }
        for text, piece_id in model.pieces.items():
            self._trace(text, model.pieces, priorities)
            for left, right in ((text[:i], text[i:]) for i in range(1, len(text))):
                if left in priorities and right in priorities:
                    pair_key = model.pieces[left] * self._size + model.pieces[right]
                    merges[pair_key] = model.scores[piece_id]
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_priorities = np.float32([*merges.values(), -np.inf])
        self._pairs = np.full(self._REMEMBERED_PAIRS, -1)
        self._verdicts = np.zeros(self._REMEMBERED_PAIRS, bool)

    def _trace(
        self, text: str, pieces: dict[str, int], priorities: dict[str, float]
    ) -> None:
        piece_id, parts = pieces[text], list(text)
        for step in range(len(text)):
            self._heads[piece_id, step], self._tails[piece_id, step] = (
                pieces[parts[0]],
                pieces[parts[-1]],
            )
            pair_priorities = [
                priorities.get(a + b, -np.inf) for a, b in itertools.pairwise(parts)
            ]
            max_priority = self._priorities[piece_id, step] = max(
                pair_priorities, default=-np.inf
            )
            if max_priority == -np.inf:
                break
            index = pair_priorities.index(max_priority)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        self._buildable[piece_id] = len(parts) == 1

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return 0 for each valid pair and infinity otherwise."""
        pair_keys = previous * self._size + pieces
        slots = pair_keys % self._REMEMBERED_PAIRS
        is_valid = self._verdicts[slots]
        cache_misses = np.flatnonzero(self._pairs[slots] != pair_keys)
        if len(cache_misses):
            inverse, new_keys = pd.factorize(pair_keys[cache_misses])
            results = self._admits(*np.divmod(new_keys, self._size))
            is_valid[cache_misses], new_slots = (
                results[inverse],
                new_keys % self._REMEMBERED_PAIRS,
            )
            self._pairs[new_slots], self._verdicts[new_slots] = new_keys, results
        return np.where(is_valid, 0, np.inf)

    def _admits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority, leftmost first; reject if one spans the boundary."""
        is_valid = self._buildable[right]
        pending = np.flatnonzero(is_valid)
        left_step = right_step = np.zeros(len(pending), np.intp)
        while len(pending):
            left_index = (left[pending], left_step)
            right_index = (right[pending], right_step)
            left_priority = self._priorities[left_index]
            right_priority = self._priorities[right_index]
            boundary_key = (
                self._tails[left_index].astype(np.int64) * self._size
                + self._heads[right_index]
            )
            boundary_priority = self._merge_priorities[
                self._merges.get_indexer(boundary_key)
            ]
            crosses_boundary = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_valid[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            pending = pending[active]
            advance_left = (left_priority >= right_priority)[active]
            left_step = left_step[active] + advance_left
            right_step = right_step[active] + ~advance_left
        return is_valid
