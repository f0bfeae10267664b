"""Cheap, noisy labelling functions (voters) for toxicity detection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxledger.llm.terms import find_terms

# Limits the vote pattern table to 2**MAX_VOTERS rows.
MAX_VOTERS = 20

# Common abusive English terms by category; see the `terms` module for the `*` stem syntax.
LEXICONS = {
    "insults": "cretin dimwit fool halfwit idiot* imbecile jerk loser losers moron*".split(),
    "contempt": "despicable disgusting dumb pathetic repulsive stupid useless worthless".split(),
    "dehumanizing": "filth garbage parasite scum scumbag subhuman trash vermin".split(),
    "profanity": "asshole bastard bitch* bullshit fuck* shit shitty".split(),
}

# Regexes (RE2 syntax) for phrases associated with abuse.
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a waste of)\b",
    "dismissal": r"(?i)\b(?:drop dead|get lost|go to hell|shut up)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:hurt|kill) you|kill yourself)\b",
    "masked profanity": r"(?i)\b(?:a[*$]{2}hole|b[*!1]tch|f[*#@]+c?k|sh[*!1]t)",
}


class Lexicon(NamedTuple):
    """A voter that fires if any of `terms` match with a total weight of at least `min_weight`."""

    terms: Sequence[str]
    min_weight: float = 0.0


@dataclass(frozen=True)
class Voters:
    """Named lexicons and regex patterns. Each either votes "toxic" on a text or abstains."""

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if not 0 < len(self.names) <= MAX_VOTERS:
            raise ValueError(
                f"there may be 1 to {MAX_VOTERS} voters, learned ones included"
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask per text, where bit i is set if the voter `names[i]` fires."""
        lexicons = [
            pa.array(lexicon.terms, pa.string()) for lexicon in self.lexicons.values()
        ]
        matches = find_terms(texts, pa.chunked_array(lexicons, pa.string()).unique())
        votes = []
        for terms, lexicon in zip(lexicons, self.lexicons.values()):
            in_lexicon = np.asarray(pc.is_in(matches.vocabulary, terms))[matches.terms]
            weight = np.bincount(
                matches.texts, matches.weights * in_lexicon, len(texts)
            )
            votes.append((weight > 0) & (weight >= lexicon.min_weight))
        for pattern in self.patterns.values():
            votes.append(
                np.asarray(pc.match_substring_regex(texts, pattern).fill_null(False))
            )
        return pa.array((1 << np.arange(len(votes))) @ np.array(votes), pa.int32())


ENGLISH_VOTERS = Voters(
    {name: Lexicon(terms) for name, terms in LEXICONS.items()}, PATTERNS
)
