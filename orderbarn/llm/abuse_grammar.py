"""A grammar for detecting insults and threats, built by composing weighted finite-state transducers.

A lexicon maps words to symbols. Five small transducers each apply one rewriting and weighting rule, and their
composition applies all five in a single pass. A word's weights are multiplied across the transducers, then summed
over the words of a clause.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import cache, reduce


class Symbol(IntEnum):
    WORD = 0
    INSULT = auto()
    INTENSIFIER = auto()
    VIOLENCE = auto()
    # A violent verb that means "send" when it has two objects.
    SHOOTING = auto()
    ARTICLE = auto()
    # A word that can appear between a verb and its object, as in "all of you".
    LINK = auto()
    POSSESSIVE = auto()
    KIN = auto()
    SPEAKER = auto()
    ADDRESSEE = auto()
    TARGET = auto()
    # An object pronoun that precedes the verb, as in "ich werde dich töten".
    VICTIM = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    # Emitted by transducers, never by the lexicon.
    ABUSE = auto()
    THREAT = auto()


ATTACKS = (Symbol.ABUSE, Symbol.THREAT)
CLAUSE_DELIMITERS = (Symbol.PAUSE, Symbol.STOP)
VERBS = (Symbol.VIOLENCE, Symbol.SHOOTING)
_PERSON_SYMBOLS = (Symbol.ADDRESSEE, Symbol.TARGET, Symbol.VICTIM)

# Matches words (including apostrophes) and single punctuation marks. A quote directly after the end of a sentence
# is skipped so that it does not open a quotation in the next one.
TOKEN = r"""[\p{L}\p{M}]+(?:['’]\p{L}+)?|[.!?\n,;:]|(?<![.!?])["“”„«»]"""

# The built-in lexicon, for English, German, French and Spanish.
LEXICON = {
    Symbol.INSULT: """
        asshole bastard bitch cretin dumb idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid
        worthless abschaum arschloch dumm dummkopf trottel vollidiot abruti connard crétin imbécile salaud stupide
        cabrón estúpida estúpido gilipollas idiota imbécil""".split(),
    Symbol.INTENSIFIER: "absolute complete fucking total utter verdammter sale gros maldito puto".split(),
    Symbol.VIOLENCE: """
        kill lynch murder stab strangle erschießen töten umbringen égorger étrangler tuer apuñalar
        matar mataré""".split(),
    Symbol.SHOOTING: ["shoot"],
    Symbol.ARTICLE: "a an another my our some that the these this those".split(),
    Symbol.LINK: "all both each entire every last of one single whole".split(),
    Symbol.POSSESSIVE: "his their your".split(),
    Symbol.KIN: "brother children daughter family father friends husband kids mother sister son wife".split(),
    Symbol.SPEAKER: "i i've we we've ich wir j'ai je nous yo".split(),
    Symbol.ADDRESSEE: "you du toi tú".split(),
    Symbol.TARGET: "you're yourself he he's him she she's them they're dir tu eres usted".split(),
    Symbol.VICTIM: "dich euch te vous".split(),
    Symbol.NEGATION: """
        aren't don't isn't never no nobody not wasn't won't wouldn't kein keine nicht nie niemals jamais pas jamás
        nunca""".split(),
    Symbol.REPORT: """
        called claimed quoted reported said says shouted wrote nannte sagte schrieb dit écrit traité dijo escribió
        llamó""".split(),
    Symbol.QUOTE: list('"“”„«»'),
    Symbol.PAUSE: ", ; : but aber sondern mais pero".split(),
    Symbol.STOP: list(".!?\n"),
}

# Scope, in words, of a negator, an intensifier, a preverbal object pronoun and a first-person subject.
_NEGATION_REACH = 4
_INTENSIFIER_REACH = 2
_VICTIM_REACH = 3
_SPEAKER_REACH = 2
INTENSIFIED = 1.5
THREATENING = 2.0
NEGATED = 0.1
REPORTED = 0.25
UNAIMED = 0.5

# The (symbol, weight) pairs that an arc emits. An arc may defer a symbol for a later arc to emit.
Output = tuple[tuple[Symbol, float], ...]
Rule = Callable[[Hashable, Symbol], tuple[Hashable, Output]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with initial state 0. ``arcs[state][symbol]`` holds the next state and the output."""

    arcs: list[list[tuple[int, Output]]]

    @classmethod
    def of(cls, rule: Rule, initial_state: Hashable) -> "Transducer":
        """Build the transition table for a rule's reachable states, deduplicating identical arcs."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        arc_cache = {}
        for state in states:
            arcs.append([])
            for next_state, output in (rule(state, symbol) for symbol in Symbol):
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arc = state_ids[next_state], output
                arcs[-1].append(arc_cache.setdefault(arc, arc))
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this transducer's output into ``other``."""

        def apply_composed_rule(states: tuple[int, int], symbol: Symbol):
            (self_state, self_output), other_state, output = (
                self.arcs[states[0]][symbol],
                states[1],
                [],
            )
            for intermediate_symbol, self_weight in self_output:
                other_state, other_output = other.arcs[other_state][intermediate_symbol]
                output += [
                    (output_symbol, self_weight * other_weight)
                    for output_symbol, other_weight in other_output
                ]
            return (self_state, other_state), tuple(output)

        return Transducer.of(apply_composed_rule, (0, 0))

    def clause_scores(
        self, sentence: Iterable[tuple[Symbol, float]]
    ) -> Iterator[float]:
        """Yield the score of each matched clause, given (symbol, lexicon weight) pairs that end with a ``STOP``."""
        state, score = 0, 0.0
        for symbol, severity in sentence:
            state, output = self.arcs[state][symbol]
            for output_symbol, weight in output:
                if output_symbol in ATTACKS:
                    score += weight * (
                        severity if output_symbol == Symbol.ABUSE else 1.0
                    )
                elif score and output_symbol in CLAUSE_DELIMITERS:
                    yield score * weight
                    score = 0.0


def _write(symbol: Symbol, weight: float = 1.0) -> Output:
    return ((symbol, weight),)


def _decrement_scope(reach: int, symbol: Symbol) -> int:
    return 0 if symbol in CLAUSE_DELIMITERS else max(reach - 1, 0)


def _insult_rule(reach: int, symbol: Symbol):
    """Rewrite an insult as ``ABUSE``, with a higher weight if it follows an intensifier."""
    if symbol is Symbol.INSULT:
        return 0, _write(Symbol.ABUSE, INTENSIFIED if reach else 1.0)
    return (
        _INTENSIFIER_REACH
        if symbol is Symbol.INTENSIFIER
        else _decrement_scope(reach, symbol)
    ), _write(symbol)


def _threat_rule(state: tuple[Symbol | None, int], symbol: Symbol):
    """Emit ``THREAT`` for a violent verb only if its object is a person: "you", "all of you" or "your family".

    This excludes "kill your darlings" (a different object) and "shoot you an email" (the person is the recipient). The
    state holds the symbol awaiting an object and the remaining scope of a preverbal object pronoun.
    """
    pending, victim_reach = state
    threat = _write(Symbol.THREAT, THREATENING)
    deferred_output = ()
    if pending is Symbol.TARGET:
        pending = None
        deferred_output = _write(Symbol.TARGET) if symbol is Symbol.ARTICLE else threat
    if pending is Symbol.SHOOTING and symbol in _PERSON_SYMBOLS:
        return (Symbol.TARGET, 0), ()
    threat_objects = {
        Symbol.VIOLENCE: _PERSON_SYMBOLS,
        Symbol.POSSESSIVE: (Symbol.KIN,),
    }.get(pending, ())
    if symbol in threat_objects or (victim_reach and symbol in VERBS):
        return (None, 0), threat
    if symbol in VERBS or (symbol is Symbol.POSSESSIVE and pending in VERBS):
        pending = symbol
    elif symbol not in (Symbol.LINK, Symbol.INTENSIFIER):
        pending = None
    return (
        pending,
        (
            _VICTIM_REACH
            if symbol is Symbol.VICTIM
            else _decrement_scope(victim_reach, symbol)
        ),
    ), deferred_output + _write(symbol)


def _negation_rule(state: tuple[int, bool], symbol: Symbol):
    """Down-weight an attack shortly after a negator in the same clause. Direct address ("you idiot") is not negated."""
    reach, is_vocative = state
    is_negated = reach and (
        symbol is Symbol.THREAT or (symbol is Symbol.ABUSE and not is_vocative)
    )
    reach = (
        _NEGATION_REACH
        if symbol is Symbol.NEGATION
        else _decrement_scope(reach, symbol)
    )
    is_vocative = symbol is Symbol.ADDRESSEE or (
        is_vocative and symbol in (Symbol.INTENSIFIER, Symbol.ABUSE)
    )
    return (reach, is_vocative and reach > 0), _write(
        symbol, NEGATED if is_negated else 1.0
    )


def _reported_speech_rule(state: tuple[bool, bool, int], symbol: Symbol):
    """Down-weight an attack that is quoted, or that follows a non-first-person reporting verb in the same sentence."""
    is_reported, is_quoted, speaker_reach = state
    output = _write(
        symbol, REPORTED if (is_reported or is_quoted) and symbol in ATTACKS else 1.0
    )
    if symbol is Symbol.STOP:
        return (False, False, 0), output
    if is_reported or (symbol is Symbol.REPORT and not speaker_reach):
        return (True, False, 0), output
    speaker_reach = (
        _SPEAKER_REACH
        if symbol is Symbol.SPEAKER
        else max(speaker_reach - 1, 0) * (symbol is Symbol.WORD)
    )
    return (False, is_quoted != (symbol is Symbol.QUOTE), speaker_reach), output


def _target_rule(is_aimed: bool, symbol: Symbol):
    """Down-weight a clause unless its sentence has mentioned a person by the end of that clause."""
    output = _write(
        symbol, UNAIMED if symbol in CLAUSE_DELIMITERS and not is_aimed else 1.0
    )
    return (
        symbol is not Symbol.STOP
        and (
            is_aimed or symbol in (*_PERSON_SYMBOLS, Symbol.POSSESSIVE, Symbol.THREAT)
        ),
        output,
    )


CASCADE = (
    (_insult_rule, 0),
    (_threat_rule, (None, 0)),
    (_negation_rule, (0, False)),
    (_reported_speech_rule, (False, False, 0)),
    (_target_rule, False),
)


@cache
def compose_grammar() -> Transducer:
    return reduce(
        Transducer.compose,
        (Transducer.of(rule, initial_state) for rule, initial_state in CASCADE),
    )
