"""Lexicon and regex labeling functions that each cast a noisy vote on whether a text is toxic."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglathe.llm.words import as_numpy, sorted_distinct, split_terms

STEM_LENGTHS = range(4, 8)
STEM_MARK = "*"


@dataclass(frozen=True)
class Lexicon:
    """A voter that fires when a text contains at least `min_hits` distinct `cues`.

    A cue is a lowercase word, or a prefix of four to seven letters followed by `*`. `leaning` is the polarity:
    1 if a match indicates toxic text, -1 if it indicates non-toxic text, and 0 to learn it from the data.
    """

    name: str
    cues: Sequence[str]
    leaning: int = 1
    min_hits: int = 1


@dataclass(frozen=True)
class Pattern:
    """A voter that fires when a text contains a match for the RE2 expression `regex`."""

    name: str
    regex: str
    leaning: int = 1


Voter = Lexicon | Pattern

# Covers common English abuse, politeness and aggressive style. Other languages are learned from labels, or passed in.
DEFAULT_VOTERS = (
    Lexicon(
        "name_calling",
        "cretin dimwit dumbass fool idiot* imbecile jerk loser losers moron* scum scumbag".split(),
    ),
    Lexicon(
        "contempt",
        "brainless despicable disgusting dumb pathetic repulsive stupid vile worthless".split(),
    ),
    Lexicon(
        "profanity",
        "asshole bastard bitch* bullshit crap dickhead fuck* shit shitty wanker".split(),
    ),
    Lexicon(
        "courtesy",
        "appreciate grateful kindly please regards sorry thank thanks welcome".split(),
        leaning=-1,
    ),
    Pattern(
        "personal_attack",
        r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:dumb|fool|idiot|loser|moron|stupid)",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:drop dead|get lost|go to hell|nobody likes you|screw you|shut up)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:i(?:'ll| will) (?:beat|destroy|hurt|kill) you|kill yourself)\b",
    ),
    Pattern(
        "masked_word", r"(?i)\b(?:a[$*]{2}hole|b[!*1]tch|f[*#@]+c?k|id[!*1]ot|sh[!*1]t)"
    ),
    Pattern("shouting", r"[A-Z]{3,}[ !]+[A-Z]{3,}[ !]+[A-Z]{3,}", leaning=0),
    Pattern("exclaiming", r"[!?]{2}", leaning=0),
)


def compute_vote_masks(texts: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    """Return one bitmask per text, with bit `i` set if voter `i` fires."""
    cues = sorted(
        {cue for voter in voters if isinstance(voter, Lexicon) for cue in voter.cues}
    )
    text_ids, cue_ids = find_cues(texts, cues)
    votes = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        if isinstance(voter, Lexicon):
            in_lexicon = as_numpy(
                pc.is_in(pa.array(cues, pa.string()), pa.array(voter.cues, pa.string()))
            )
            is_match = (
                np.bincount(text_ids[in_lexicon[cue_ids]], minlength=len(texts))
                >= voter.min_hits
            )
        else:
            is_match = as_numpy(pc.match_substring_regex(texts, voter.regex))
        votes |= is_match.astype(np.int64) << bit
    return votes


def find_cues(texts: pa.Array, cues: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and cue indices of all distinct (text, cue) matches, sorted by text."""
    terms = split_terms(pc.utf8_lower(texts))
    cue_array = pa.array(cues, pa.string())
    pairs = []
    for forms in _terms_and_stems(terms.distinct):
        cue_ids = pc.index_in(forms, cue_array).fill_null(-1).to_numpy()
        hits = np.flatnonzero((cue_ids >= 0)[terms.codes])
        pairs.append((terms.owners(hits) << 32) + cue_ids[terms.codes[hits]])
    return np.divmod(sorted_distinct(np.concatenate(pairs)), 2**32)


def count_cues(texts: pa.Array, targets: np.ndarray) -> Iterator[dict]:
    """Yield batches with each `cue`, its document frequency (`texts`) and the sum of those texts' targets (`toxic`)."""
    terms = split_terms(pc.utf8_lower(texts))
    for forms in _terms_and_stems(terms.distinct):
        encoded = forms.dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()[terms.codes]
        text_ids, cue_ids = np.divmod(
            sorted_distinct(((terms.all_owners() << 32) + codes)[codes >= 0]), 2**32
        )
        counts = np.bincount(cue_ids)
        toxic_sums = np.bincount(cue_ids, targets[text_ids])
        seen = np.flatnonzero(counts)
        yield {
            "cue": encoded.dictionary.take(seen),
            "texts": counts[seen],
            "toxic": toxic_sums[seen].astype(np.float64),
        }


def _terms_and_stems(terms: pa.Array) -> Iterator[pa.Array]:
    """Yield the terms, then their prefix stems of each length, with null for terms that are too short."""
    yield terms
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, length), STEM_MARK, ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(terms), length), stems, None)
