"""A weighted finite-state grammar for detecting verbal attacks.

Five small transducers each track one feature of a clause. They are composed into a single transducer
that detects and scores clauses containing an attack in one pass over a text's symbols.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Token classes used by the grammar. `INSULT`, `THREAT` and `INTENDED_THREAT` are output-only."""

    WORD = 0
    ABUSE = auto()
    VIOLENCE = auto()
    INTENT = auto()
    EMPHASIS = auto()
    PERSON = auto()
    NEGATOR = auto()
    SPEAKER = auto()
    REPORTER = auto()
    QUOTE = auto()
    CLAUSE_END = auto()
    SENTENCE_END = auto()
    LINE_END = auto()
    INSULT = auto()
    THREAT = auto()
    INTENDED_THREAT = auto()


ATTACKS = (Symbol.INSULT, Symbol.THREAT, Symbol.INTENDED_THREAT)
BOUNDARIES = (Symbol.CLAUSE_END, Symbol.SENTENCE_END, Symbol.LINE_END)


@dataclass(frozen=True)
class AttackWeights:
    """Score multipliers for an attack in each context. A direct attack on a person has weight 1."""

    passing_insult: float = 0.9
    """Weight for abuse that is neither asserted nor intensified."""
    mere_violence: float = 0.25
    """Weight for a violent verb that is neither a stated intent nor a command."""
    unaimed_insult: float = 0.7
    unaimed_threat: float = 0.05
    negated: float = 0.1
    reported: float = 0.25
    reach: int = 3
    """Number of following words in the scope of a negation or stated intent."""


class Transducer:
    """A deterministic weighted transducer with a transition table over the states reachable from `start`.

    `rule` maps (state, input symbol) to (next state, output symbol, weight).
    """

    def __init__(
        self, start: Hashable, rule: Callable[..., tuple[Hashable, Symbol, float]]
    ):
        states, state_ids = [start], {start: 0}
        self.arcs: list[list[tuple[int, Symbol, float]]] = []
        for state in states:
            transitions = [rule(state, symbol) for symbol in Symbol]
            for next_state, _, _ in transitions:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self.arcs.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in transitions
                ]
            )

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, which reads this transducer's output. Their weights are multiplied."""

        def rule(states: tuple[int, int], symbol: Symbol):
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((0, 0), rule)


def _insult_transducer(weights: AttackWeights) -> Transducer:
    """Tag abuse as an insult, with full weight when asserted or intensified: "are such an idiot"."""

    def rule(is_emphasized: bool, symbol: Symbol):
        if symbol == Symbol.ABUSE:
            return True, Symbol.INSULT, 1.0 if is_emphasized else weights.passing_insult
        return symbol in (Symbol.EMPHASIS, Symbol.PERSON), symbol, 1.0

    return Transducer(False, rule)


def _threat_transducer(weights: AttackWeights) -> Transducer:
    """Tag a violent verb as a threat, with full weight after a stated intent or as a clause-initial command."""
    clause_start = -1

    def rule(remaining_scope: int, symbol: Symbol):
        if symbol == Symbol.VIOLENCE:
            return (
                0,
                Symbol.INTENDED_THREAT if remaining_scope > 0 else Symbol.THREAT,
                1.0 if remaining_scope else weights.mere_violence,
            )
        if symbol in (*BOUNDARIES, Symbol.QUOTE):
            return clause_start, symbol, 1.0
        return (
            weights.reach if symbol == Symbol.INTENT else max(remaining_scope - 1, 0),
            symbol,
            1.0,
        )

    return Transducer(clause_start, rule)


def _target_transducer(weights: AttackWeights) -> Transducer:
    """Downweight clauses that mention no person, most heavily when they contain only threats."""

    def rule(seen: Symbol | None, symbol: Symbol):
        if symbol in BOUNDARIES:
            untargeted_weights = dict.fromkeys(ATTACKS, weights.unaimed_threat) | {
                Symbol.INSULT: weights.unaimed_insult
            }
            return None, symbol, untargeted_weights.get(seen, 1.0)
        by_priority = (
            kind for kind in (Symbol.PERSON, *ATTACKS) if kind in (seen, symbol)
        )
        return next(by_priority, None), symbol, 1.0

    return Transducer(None, rule)


def _negation_transducer(weights: AttackWeights) -> Transducer:
    """Downweight attacks that closely follow a negation in the same clause.

    Emphasis does not consume the negation scope. Addressing a person right after the negator ends it: "no you idiot".
    """

    def rule(remaining_scope: int, symbol: Symbol):
        if symbol == Symbol.NEGATOR:
            return weights.reach, symbol, 1.0
        if symbol == Symbol.PERSON and remaining_scope == weights.reach:
            return 0, symbol, 1.0
        if symbol in (*ATTACKS, Symbol.EMPHASIS):
            return (
                remaining_scope,
                symbol,
                weights.negated if remaining_scope and symbol in ATTACKS else 1.0,
            )
        return 0 if symbol in BOUNDARIES else max(remaining_scope - 1, 0), symbol, 1.0

    return Transducer(0, rule)


def _reported_speech_transducer(weights: AttackWeights) -> Transducer:
    """Downweight attacks inside a single-line quotation or after a reporting verb in the same sentence.

    First-person reports ("I told you") keep full weight, since the writer still means them.
    """

    def rule(opener: Symbol | None, symbol: Symbol):
        if symbol in ATTACKS:
            return (
                (None, symbol, 1.0)
                if opener in (None, Symbol.SPEAKER)
                else (opener, symbol, weights.reported)
            )
        if opener == Symbol.QUOTE:
            return (
                None if symbol in (Symbol.QUOTE, Symbol.LINE_END) else opener,
                symbol,
                1.0,
            )
        if opener == Symbol.SPEAKER and symbol not in (Symbol.QUOTE, Symbol.SPEAKER):
            return None, symbol, 1.0
        if symbol in (Symbol.QUOTE, Symbol.REPORTER) or (
            symbol == Symbol.SPEAKER and opener is None
        ):
            return symbol, symbol, 1.0
        return (
            None if symbol in (Symbol.SENTENCE_END, Symbol.LINE_END) else opener,
            symbol,
            1.0,
        )

    return Transducer(None, rule)


def build_attack_grammar(weights: AttackWeights = AttackWeights()) -> Transducer:
    """Compose the five transducers into a single grammar."""
    factories = (
        _insult_transducer,
        _threat_transducer,
        _target_transducer,
        _negation_transducer,
        _reported_speech_transducer,
    )
    return reduce(Transducer.then, (factory(weights) for factory in factories))


class Clause(NamedTuple):
    """A clause containing an attack, with its character span, kind (insult or threat) and score."""

    start: int
    end: int
    kind: str
    score: float
    ambiguity: float
    """Minimum ambiguity among the clause's matched words."""


class Entry(NamedTuple):
    """A lexicon entry for a word or stem."""

    strength: float
    """Probability that an occurrence is an attack."""
    ambiguity: float = 0.0
    """Probability that an occurrence has a known benign sense."""

    @classmethod
    def from_counts(cls, toxic_count: float, innocent_uses: int) -> "Entry":
        """Build an entry from the number of toxic texts attributed to it and its uses in clean texts."""
        total = toxic_count + innocent_uses + 0.5
        return cls(toxic_count / total, innocent_uses / total)


def match_clauses(
    grammar: Transducer, tokens: Iterable[tuple[Symbol, Entry | None, int]]
) -> Iterator[Clause]:
    """Yield attack clauses from (symbol, entry, end offset) tokens. The last token must be a boundary.

    A match's probability is the word's strength times its arc weight; a stated intent rules out the benign
    sense. A clause's score is the probability that any match is an attack (noisy-OR) times the boundary weight.
    """
    arcs, state, start = grammar.arcs, 0, 0
    benign_prob, ambiguity, kind = 1.0, 1.0, "insult"
    for symbol, entry, end in tokens:
        state, output, weight = arcs[state][symbol]
        if entry:
            strength = (
                entry.strength / (1 - entry.ambiguity)
                if output == Symbol.INTENDED_THREAT
                else entry.strength
            )
            benign_prob = benign_prob * (1 - strength * weight)
            ambiguity = min(ambiguity, entry.ambiguity)
            kind = kind if output == Symbol.INSULT else "threat"
        elif output in BOUNDARIES:
            if benign_prob < 1:
                yield Clause(start, end, kind, (1 - benign_prob) * weight, ambiguity)
            start = end
            benign_prob = 1.0
            ambiguity = 1.0
            kind = "insult"
