"""Cheap, noisy labelling functions for toxicity: lexicons and regexes that vote or abstain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.arrays import offsets_to_group_ids
from eventlens.llm.texts import TextBatch

STEM_CHARS = 5

# Common abusive English terms. Lexicons for other languages are learned from labelled documents.
LEXICONS = {
    "insults": "cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron stupid",
    "contempt": "despicable disgusting filth pathetic scum subhuman vermin vile worthless",
    "profanity": "asshole bastard bitch bullshit crap fuck fucking piss shit",
}
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are)?(?: such| an?| so)* (?:idiot|moron|stupid|suck)",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat) (?:you|yourself)|go to hell|shut up|drop dead)\b",
    "masked word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|1d[i1!][o0]t|st[*#]+p[i1]d)",
    "shouting": r"(?:[A-Z]{2,}[ ,]+){2}[A-Z]{2,}!",
}

# A lexicon's "dense" voter requires one extra hit per this many words, which is rare by chance.
_WORDS_PER_DENSE_HIT = 200
_WORD_BYTE_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Terms:
    """A batch of texts tokenised into lowercase words and their stems, written as `stem*`."""

    def __init__(self, column: pa.Array):
        texts = TextBatch(
            pc.utf8_lower(pc.replace_substring_regex(column, _UNICODE_PUNCTUATION, " "))
        )
        tokens = texts.tokens(_WORD_BYTE_MASK)
        words = texts.strings(tokens).dictionary_encode()
        stems = pc.utf8_slice_codeunits(words.dictionary, 0, STEM_CHARS)
        stems = pc.binary_join_element_wise(stems, "*", "").dictionary_encode()
        codes = words.indices.to_numpy()
        doc_idx = offsets_to_group_ids(tokens.offsets)
        has_stem = (pc.utf8_length(words.dictionary).to_numpy() >= STEM_CHARS)[codes]
        stem_codes = len(words.dictionary) + stems.indices.to_numpy()[codes[has_stem]]

        self.word_counts = np.diff(tokens.offsets)
        self.distinct = pa.concat_arrays([words.dictionary, stems.dictionary])
        self._codes = np.concatenate((codes, stem_codes))
        self._owners = np.concatenate((doc_idx, doc_idx[has_stem]))

    def counts(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as parallel arrays of text index, `vocabulary` index and count."""
        term_idx = (
            pc.index_in(self.distinct, vocabulary).fill_null(-1).to_numpy()[self._codes]
        )
        hits = np.flatnonzero(term_idx >= 0)
        pairs, counts = np.unique(
            self._owners[hits] << 32 | term_idx[hits], return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class Voters:
    """Labelling functions: two per lexicon (term presence and density) and one per RE2 pattern."""

    lexicons: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            name: words.split() for name, words in LEXICONS.items()
        }
    )
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        lexicon_voters = (
            f"{name}, {kind}" for name in self.lexicons for kind in ("present", "dense")
        )
        return [*lexicon_voters, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def vote(self, column: pa.Array) -> np.ndarray:
        """Return a binary vote matrix with one row per text and columns in the order of `names`."""
        terms = Terms(column)
        vocabulary = pa.array(self.terms, "string")
        doc_idx, term_idx, counts = terms.counts(vocabulary)
        is_stem = pc.ends_with(vocabulary, "*").to_numpy(zero_copy_only=False)
        bins, votes = 2 * doc_idx + is_stem[term_idx], []
        for lexicon in self.lexicons.values():
            in_lexicon = pc.is_in(vocabulary, pa.array(lexicon, "string")).to_numpy(
                zero_copy_only=False
            )
            hits_by_kind = np.bincount(
                bins, counts * in_lexicon[term_idx], 2 * len(column)
            )
            # Avoid double-counting a word whose stem is also in the lexicon.
            hits = hits_by_kind.reshape(-1, 2).max(axis=1)
            votes += [hits > 0, (hits - 1) * _WORDS_PER_DENSE_HIT > terms.word_counts]
        for pattern in self.patterns.values():
            votes.append(
                pc.match_substring_regex(column, pattern).to_numpy(zero_copy_only=False)
            )
        return np.column_stack(votes).astype(np.int64)
