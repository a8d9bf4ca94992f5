"""Byte-pair encode a batch of words in a single trie traversal.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning
that encoding the pair's concatenated text returns the same two tokens. The encoding of a prefix is
therefore determined by its last token: the unique token that ends there and is compatible with the
last token of the preceding prefix. Words with a common prefix share this computation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

# Code point offset added to a word's last symbol when the vocabulary has an end-of-word suffix.
_WORD_END_SHIFT = 0x400

# The encoder clears its transition and candidate caches after this many words.
_WORD_CACHE_SIZE = 1_000_000

_WORD_START = -1


class MergeRules:
    """The tokens of a BPE vocabulary and the ranked merges that produce them."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ):
        self.marks_word_ends = bool(end_of_word_suffix)
        self.rank_of_pair: dict[tuple[int, int], int] = {}
        self.origin: dict[int, tuple[int, int, int]] = {}
        id_to_text = {
            token_id: text for text, token_id in vocab.items() if len(text) == 1
        }
        id_to_text |= {
            vocab[text + end_of_word_suffix]: self.symbols(text)
            for text in id_to_text.values()
        }

        merged_tokens = {left + right for left, right in merges}
        seen_tokens = {
            text for text, token_id in vocab.items() if token_id in id_to_text
        }
        for rank, (left, right) in enumerate(merges):
            if (
                len(merged_tokens) < len(merges)
                or left not in seen_tokens
                or right not in seen_tokens
            ):
                raise ValueError(
                    "every merge must make a new token from two earlier ones"
                )
            seen_tokens.add(left + right)
            token_id, pair = vocab[left + right], (vocab[left], vocab[right])
            # A merge is unreachable if an earlier merge always applies across the boundary between its tokens.
            if (
                pair[0] in id_to_text
                and pair[1] in id_to_text
                and self.compatible(pair)
            ):
                self.rank_of_pair[pair] = rank
                self.origin[token_id] = (rank, *pair)
                id_to_text[token_id] = id_to_text[pair[0]] + id_to_text[pair[1]]

        self.tokens = {text: token_id for token_id, text in id_to_text.items()}
        self.stems = {
            text[:length] for text in self.tokens for length in range(len(text))
        }

    def symbols(self, word: str) -> str:
        """Return the word's initial symbol sequence, before any merges."""
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)
            if self.marks_word_ends
            else word
        )

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Return whether encoding the pair's concatenated text yields the same two tokens.

        Undoes their merges in reverse rank order. The pair is incompatible if, at any step, the tokens at
        the boundary have a merge of their own that would apply earlier. Ties go to the leftmost merge.
        """
        left, right = pair
        rank_limit = math.inf
        while self.rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self.origin.get(left, (-1, None, None))
            right_rank, right_head, _ = self.origin.get(right, (-1, None, None))
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class _PredecessorCache(dict):
    """A lazily populated cache of whether a token is compatible with each preceding token."""

    def __init__(self, rules: MergeRules, token_id: int):
        self._rules, self._token = rules, token_id

    def __missing__(self, previous_id: int) -> bool:
        is_compatible = self[previous_id] = self._rules.compatible(
            (previous_id, self._token)
        )
        return is_compatible


class TrieEncoder:
    """Encodes sets of words.

    A lazily built automaton supplies the candidate tokens that end at each node. Its state is the
    longest suffix of the symbols read so far that is a proper prefix of some token.
    """

    def __init__(self, rules: MergeRules):
        self._rules, self._words_seen = rules, 0
        self._moves: dict[str, dict[str, tuple]] = {}
        self._candidates: dict[str, tuple[int, int, _PredecessorCache]] = {}

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word with its token ids. Words must be non-empty."""
        words = {self._rules.symbols(word): word for word in words}
        self._words_seen += len(words)
        if self._words_seen > _WORD_CACHE_SIZE:
            self._words_seen, self._moves, self._candidates = 0, {}, {}

        # Index n holds the last token of the first n symbols on the current path, and that token's length.
        last_token = [_WORD_START] * (1 + max(map(len, words), default=0))
        last_length = last_token.copy()
        stack = [
            (0, "", self._moves.setdefault("", {}), *edge)
            for edge in _build_trie(words).items()
        ]
        while stack:
            depth, state, transitions, symbols, node = stack.pop()
            is_leaf = type(node) is str
            for symbol in node[depth:] if is_leaf else symbols:
                depth += 1
                state, transitions, candidates = transitions.get(
                    symbol
                ) or self._new_move(state, symbol)
                for length, token_id, can_follow in candidates:
                    if can_follow[last_token[depth - length]]:
                        last_token[depth], last_length[depth] = token_id, length
                        break
            if is_leaf:
                token_ids = []
                while depth:
                    token_ids.append(last_token[depth])
                    depth -= last_length[depth]
                yield words[node], token_ids[::-1]
            else:
                stack += [
                    (depth, state, transitions, symbol, child)
                    for symbol, child in node.items()
                ]

    def _new_move(self, state: str, symbol: str) -> tuple:
        """Cache and return the next state, its transitions, and the tokens ending at `symbol`, longest first."""
        rules, text = self._rules, state + symbol
        suffixes = [text[start:] for start in range(len(text) + 1)]
        token_suffixes = [suffix for suffix in suffixes if suffix in rules.tokens]
        for suffix in token_suffixes:
            if suffix not in self._candidates:
                token_id = rules.tokens[suffix]
                self._candidates[suffix] = (
                    len(suffix),
                    token_id,
                    _PredecessorCache(rules, token_id),
                )
        next_state = next(suffix for suffix in suffixes if suffix in rules.stems)
        transition = (
            next_state,
            self._moves.setdefault(next_state, {}),
            [self._candidates[s] for s in token_suffixes],
        )
        self._moves[state][symbol] = transition
        return transition


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol. A branch with only one word stores that word as its leaf."""
    root: dict = {}
    for word in words:
        node = root
        for depth, symbol in enumerate(word, start=1):
            child = node.get(symbol)
            if child is None:
                break
            if type(child) is str:
                child = node[symbol] = {child[depth : depth + 1]: child}
            node = child
        else:
            symbol = ""
        node[symbol] = word
    return root
