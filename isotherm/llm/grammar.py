"""A pattern grammar for scoring abusive clauses, built by composing weighted finite-state transducers.

For each word, a transducer reads a token class and emits a token class and a weight. Composition multiplies the
weights that the transducers assign to a word, and a clause's score is the sum of its word weights.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Token(IntEnum):
    OTHER = 0
    FILLER = 1
    INTENSIFIER = 2
    INSULT = 3
    INTENT = 4
    VIOLENCE = 5
    PERSON = 6
    NEGATOR = 7
    REPORTER = 8
    # These two are emitted by the grammar when a pattern matches; no input word maps to them.
    ABUSE = 9
    THREAT = 10


# English cue words that mark clause structure. Words are split on apostrophes, hence "re", "ll" and "t".
ENGLISH_CUES = {
    Token.FILLER: "a an the am is are was were be being re s m to ever even just",
    Token.INTENSIFIER: "so such very really total totally complete completely absolute utter damn fucking",
    Token.INTENT: "will ll shall should gonna going want wanna must",
    Token.VIOLENCE: "kill murder shoot stab strangle hurt punch torture lynch",
    Token.PERSON: "you u your yourself yourselves he she they him her them",
    Token.NEGATOR: "not never no nor hardly t",
    Token.REPORTER: "said says wrote writes told called shouted yelled claimed quoted reported threatened",
}

_MATCH_TOKENS = (Token.ABUSE, Token.THREAT)


class Arc(NamedTuple):
    state: Hashable
    token: Token
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer with transitions `arcs[state][token]`. State 0 is initial; all are final."""

    arcs: list[list[Arc]]

    @classmethod
    def of(
        cls, initial_state: Hashable, transition: Callable[[Hashable, Token], Arc]
    ) -> "Transducer":
        """Build a transducer from a transition function by enumerating the states reachable from `initial_state`."""
        states, arcs = [initial_state], []
        for state in states:
            outgoing_arcs = [transition(state, token) for token in Token]
            states += dict.fromkeys(
                arc.state for arc in outgoing_arcs if arc.state not in states
            )
            arcs.append(
                [arc._replace(state=states.index(arc.state)) for arc in outgoing_arcs]
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(states: tuple[int, int], token: Token) -> Arc:
            first = self.arcs[states[0]][token]
            second = other.arcs[states[1]][first.token]
            return Arc(
                (first.state, second.state), second.token, first.weight * second.weight
            )

        return Transducer.of((0, 0), transition)

    def score(self, tokens: Iterable[int], severities: Iterable[float]) -> float:
        """Sum the arc weights along a clause's path, scaling each by the severity of its word."""
        state, total = 0, 0.0
        for token, severity in zip(tokens, severities):
            state, _, weight = self.arcs[state][token]
            total += weight * severity
        return total


def _insult_transition(intensified: bool, token: Token) -> Arc:
    """Emit ABUSE for an insult, with a higher weight after an intensifier."""
    if token == Token.INSULT:
        return Arc(False, Token.ABUSE, 1.25 if intensified else 1.0)
    return Arc(
        token == Token.INTENSIFIER or (intensified and token == Token.FILLER), token
    )


def _threat_transition(state: str, token: Token) -> Arc:
    """Emit THREAT when a person is the object of a violent verb, with a higher weight for intent or an imperative."""
    if token == Token.PERSON and state in ("verb", "intended verb"):
        return Arc("idle", Token.THREAT, 3.0 if state == "intended verb" else 0.25)
    if token == Token.VIOLENCE:
        return Arc("intended verb" if state in ("opening", "intent") else "verb", token)
    if state == "intent" and token in (Token.FILLER, Token.INTENSIFIER, Token.NEGATOR):
        return Arc(state, token)
    return Arc("intent" if token == Token.INTENT else "idle", token)


def _target_transition(aimed: bool, token: Token) -> Arc:
    """Double the weight of abuse that targets a person."""
    target_in_scope = aimed and token in (
        Token.FILLER,
        Token.INTENSIFIER,
        Token.NEGATOR,
        Token.ABUSE,
    )
    return Arc(
        token == Token.PERSON or target_in_scope,
        token,
        2.0 if aimed and token == Token.ABUSE else 1.0,
    )


def _negation_transition(negated: bool, token: Token) -> Arc:
    """Heavily downweight matches after a negator, until the next OTHER token ends the negation scope."""
    in_scope = token == Token.NEGATOR or (negated and token != Token.OTHER)
    return Arc(in_scope, token, 0.05 if negated and token in _MATCH_TOKENS else 1.0)


def _reported_speech_transition(reported: bool, token: Token) -> Arc:
    """Downweight matches after a reporting verb, treating the rest of the clause as reported speech."""
    return Arc(
        reported or token == Token.REPORTER,
        token,
        0.1 if reported and token in _MATCH_TOKENS else 1.0,
    )


def _match_filter_transition(state: None, token: Token) -> Arc:
    return Arc(state, token, float(token in _MATCH_TOKENS))


def clause_grammar() -> Transducer:
    cascade = [
        Transducer.of(False, _insult_transition),
        Transducer.of("opening", _threat_transition),
        Transducer.of(False, _target_transition),
        Transducer.of(False, _negation_transition),
        Transducer.of(False, _reported_speech_transition),
        Transducer.of(None, _match_filter_transition),
    ]
    return reduce(Transducer.compose, cascade)
