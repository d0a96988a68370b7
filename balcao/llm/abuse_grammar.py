"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

A lexicon maps each token to a symbol and a weight. The insult and threat transducers tag abusive
terms. The target transducer raises the score when the abuse is directed at someone, and the
negation and reported-speech transducers lower it when the abuse is negated or quoted. For example,
"you are trash" is toxic, while "take out the trash" and "you are not trash" are not.
"""

from functools import reduce
from typing import NamedTuple

from balcao.llm.transducers import Arc, Transducer

WORD = "word"
FILLER = "filler"
PAUSE = "pause"
END = "end"
QUOTE = "quote"
SLUR = "slur"
INTENSIFIER = "intensifier"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
# Output symbols emitted when a clause matches.
INSULT, THREAT, NEGATED, REPORTED = MATCHES = "insult", "threat", "negated", "reported"
ALPHABET = (
    *(
        WORD,
        FILLER,
        PAUSE,
        END,
        QUOTE,
        SLUR,
        INTENSIFIER,
        HARM,
        INTENT,
        TARGET,
        NEGATION,
        REPORT,
    ),
    *MATCHES,
)

# Weights are log-odds. A match's score starts at the prior and is toxic at zero or above.
PRIOR = -5.0
_INTENSIFIED = 3.0
_INTENDED = 2.0
_AIMED = 4.0
_DENIED = -12.0
_QUOTED = -11.0
# Window sizes, in words, for matching a target before and after an abusive term.
_TARGET_BEFORE, _TARGET_AFTER = 2, 1


class LexiconEntry(NamedTuple):
    """The grammar symbol and weight of a lowercase token."""

    symbol: str
    weight: float = 0.0


Lexicon = dict[str, LexiconEntry]

# English words grouped by lexicon entry. None of these insults is toxic without more context.
_ENGLISH_WORDS_BY_ENTRY = {
    LexiconEntry(
        SLUR, 3.0
    ): """asshole bastard bitch clown coward creep cretin disgusting dumb fool freak
        garbage idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid trash ugly
        useless vermin worthless""",
    LexiconEntry(
        HARM, 0.5
    ): "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    LexiconEntry(
        INTENSIFIER
    ): "absolute bloody complete damn filthy fucking goddamn total utter",
    LexiconEntry(INTENT): "'ll going gonna shall should wanna want will",
    LexiconEntry(TARGET): "he her him she them they u ya you your yourself yourselves",
    LexiconEntry(NEGATION): "'t cannot hardly neither never nobody nor not",
    LexiconEntry(
        REPORT
    ): "called claimed claims reported said says shouted told writes wrote yelled",
    LexiconEntry(
        FILLER
    ): "'m 're 's a all an are be ever is just me really so such to very was were",
    LexiconEntry(QUOTE): '" “ ”',
    LexiconEntry(PAUSE): ",",
    LexiconEntry(END): ". ! ? ;",
}
ENGLISH: Lexicon = {
    word: entry
    for entry, words in _ENGLISH_WORDS_BY_ENTRY.items()
    for word in words.split()
}


def _insult_transition(intensified: bool, symbol: str) -> Arc:
    if symbol == SLUR:
        return True, INSULT, _INTENSIFIED * intensified
    return symbol == INTENSIFIER, symbol, 0.0


def _threat_transition(intended: bool, symbol: str) -> Arc:
    if symbol == HARM:
        return False, THREAT, _INTENDED * intended
    in_intent_scope = intended and symbol in (FILLER, INTENSIFIER, NEGATION)
    return symbol == INTENT or in_intent_scope, symbol, 0.0


def _target_transition(state: int, symbol: str) -> Arc:
    """Track the remaining window: positive after a target, negative after untargeted abuse."""
    if symbol in MATCHES:
        return (state, symbol, _AIMED) if state > 0 else (-_TARGET_AFTER, symbol, 0.0)
    if symbol == TARGET:
        return _TARGET_BEFORE, symbol, _AIMED * (state < 0)
    if symbol == WORD:
        return state - (state > 0) + (state < 0), symbol, 0.0
    return 0 if symbol in (END, PAUSE, QUOTE) else state, symbol, 0.0


def _negation_transition(negated: bool, symbol: str) -> Arc:
    if symbol in MATCHES and negated:
        return True, NEGATED, _DENIED
    in_negation_scope = negated and symbol in (FILLER, INTENSIFIER, INTENT)
    return symbol == NEGATION or in_negation_scope, symbol, 0.0


def _reported_speech_transition(opened_by: str | None, symbol: str) -> Arc:
    """Downweight abuse in quotes, or from a reporting verb to the next comma or sentence end."""
    if symbol in (INSULT, THREAT) and opened_by:
        return opened_by, REPORTED, _QUOTED
    if opened_by == QUOTE:
        return None if symbol == QUOTE else QUOTE, symbol, 0.0
    if symbol in (QUOTE, REPORT):
        return symbol, symbol, 0.0
    return None if symbol in (END, PAUSE) else opened_by, symbol, 0.0


def build_cascade() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    initial_states = {
        _insult_transition: False,
        _threat_transition: False,
        _target_transition: 0,
        _negation_transition: False,
        _reported_speech_transition: None,
    }
    return [
        Transducer.from_rule(transition, initial_state, ALPHABET)
        for transition, initial_state in initial_states.items()
    ]


def build_grammar() -> Transducer:
    """Compose the cascade into a single transducer that makes one transition per token."""
    return reduce(Transducer.compose, build_cascade())
