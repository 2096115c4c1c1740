"""License detection by sparse TF-IDF cosine similarity against full license texts and short notices."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrate.llm.batches import GOLDEN, find_run_offsets
from reelrate.llm.license_templates import NOTICES, ALL_RIGHTS_RESERVED, get_full_texts
from reelrate.llm.words import Words

UNRECOGNIZED = "NOASSERTION"

_MIN_SHARED_TERMS = (
    2  # avoids matching a line that only says "mit" (a German word) as a notice
)
# Legal span detection: consecutive template bigrams per run, maximum gap between runs, minimum span length in words.
_RUN_PAIRS = 4
_WIDEST_GAP = 16
_FEWEST_LEGAL_WORDS = 40
_TITLE_WORDS = 10

# Words that impose a condition. One with no counterpart in the template indicates a modified license.
_RESTRICTIVE_WORDS = "except forbidden must no not only prohibited shall unless"
# Patterns for license family names and Creative Commons options.
_LICENSE_NAME_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"general\W+public|\b[al]?gpl",
        r"affero|\bagpl",
        r"(?:lesser|library)\W+(?:general|gnu|gpl|public)|\blgpl",
        r"free\W+documentation|\bg?fdl",
        r"apache\W+(?:\d|licen|software\W+licen)",
        r"artistic\W+(?:\d|licen)",
        r"mozilla\W+public|\bmpl",
        r"(?:\b|0)bsd\b",
        r"\bmit\W+(?:0\b|licen)|identifier\W+mit\b",
        r"\bisc\W+licen|identifier\W+isc\b",
        r"\bunlicense\b",
        r"\bcc0\b",
        r"\bcc\W+by\b|commons\W+attribution|attribution\W+(?:\d|non\W?comm|no\W?deriv|share)",
        r"\bby\W+nc\b|attribution\W+non\W?commercial",
        r"\b(?:by|nc)\W+nd\b|\bno\W?deriv",
        r"\b(?:by|nc)\W+sa\b|share\W?alike",
    )
]
_VERSION = re.compile(r"(?<!\d)(?<!\d\.)\d(?:\.\d)?(?!\d)")


class _MatchRank(IntEnum):
    FULL_TEXT, CHANGED_TEXT, NOTICE, RENAMED_TEXT, CONTRADICTED, RESERVATION = range(6)


class _Match(NamedTuple):
    """A template match on the word span ``[start, end)``. ``reach`` is the span's dot product with the template."""

    rank: _MatchRank
    reach: float
    license: str
    score: float
    start: int
    end: int


class LicenseMatcher:
    """Match texts against ``(identifier, text)`` templates, requiring a cosine similarity of at least ``threshold``.

    Full texts are compared by bigrams with each whole license file and with each span of legal text in any
    file. Notices are compared by unigrams with every line, every paragraph and the whole text. IDF weights
    come from the templates alone, so a file's result doesn't depend on the other files.

    Full-text matches take precedence over notices. Ties go to the match that explains most of the file, then to
    the identifier that sorts first. The result is ``NOASSERTION`` if the license name or version differs from
    the template's, or if a restrictive word is added or removed. "All rights reserved" applies only as a fallback.

    Licenses quote one another, so in a license file a passage counts only if it starts in the header, before the
    first restrictive word. A leading license applies only if it is the whole file or others are bundled after it.
    """

    def __init__(
        self,
        notices: Sequence[tuple[str, str]] = NOTICES,
        texts: Sequence[tuple[str, str]] | None = None,
        threshold: float = 0.75,
    ) -> None:
        self.threshold = threshold
        self._notices = _TemplateIndex(notices, paired=False)
        self._texts = _TemplateIndex(
            get_full_texts() if texts is None else texts, paired=True
        )
        self._binding = Words(pa.array([_RESTRICTIVE_WORDS])).hashes
        self._stated = [
            (_find_license_names(text.lower()), _find_versions(text))
            for _, text in sorted(notices)
        ]
        # Require one of the notice's most license-specific terms; otherwise any "under the terms of" would match.
        has_term = self._notices.vectors > 0
        licenses = self._notices.licenses
        doc_freq = sum(
            (has_term[:, licenses == name].any(axis=1) for name in set(licenses)),
            np.zeros(len(has_term)),
        )
        specificity = has_term / np.maximum(doc_freq, 1)[:, None]
        self._is_telling = specificity == specificity.max(axis=0)

    def match(
        self, texts: pa.Array, is_license_file: Sequence[bool | None]
    ) -> pa.Array:
        """Return a ``license, score`` struct for each text."""
        words = Words(texts)
        matches = defaultdict(list)
        legal_starts = defaultdict(list)
        for start, end in _find_legal_spans(
            words, self._texts.rows(_pairs(words.hashes)) < len(self._texts.terms)
        ):
            legal_starts[words.owners[start]].append(start)
            matches[words.owners[start]] += self._text_matches(words, start, end, start)
        for found in self._notice_matches(words):
            matches[words.owners[found.start]].append(found)
        for index in np.flatnonzero(
            np.array(is_license_file, bool) & (words.counts > 0)
        ):
            start, end = words.offsets[index : index + 2]
            matches[index] = self._in_license_file(
                words, start, end, legal_starts[index], matches[index]
            )

        results = [(None, None)] * len(texts)
        full_text_ids = set(self._texts.licenses)
        for index, found in matches.items():
            if any(match.rank == _MatchRank.RENAMED_TEXT for match in found):
                # Trust the conflicting name only if that license has no full-text template.
                found = [
                    m
                    for m in found
                    if m.rank != _MatchRank.NOTICE or m.license not in full_text_ids
                ]
            if found:
                best = min(
                    found, key=lambda match: (match.rank, -match.reach, match.license)
                )
                results[index] = best.license, best.score
        return pa.array(
            results, pa.struct({"license": pa.string(), "score": pa.float64()})
        )

    def _in_license_file(
        self,
        words: Words,
        start: int,
        end: int,
        legal_starts: list[int],
        matches: list[_Match],
    ) -> list[_Match]:
        """Return the eligible passage ``matches`` of a license file, plus its whole-file match, if any."""
        header_end = (
            start
            + np.append(np.isin(words.hashes[start:end], self._binding), True).argmax()
        )
        last_start = max(
            [
                start,
                *legal_starts,
                *(m.start for m in matches if m.rank != _MatchRank.RESERVATION),
            ]
        )
        eligible = [
            match
            for match in matches
            if match.start < header_end
            and (match.rank != _MatchRank.FULL_TEXT or last_start >= match.end)
            and (
                match.rank != _MatchRank.RESERVATION
                or (header_end == end and not legal_starts)
            )
        ]
        return [
            *eligible,
            *self._text_matches(words, start, end, min(legal_starts, default=start)),
        ]

    def _text_matches(
        self, words: Words, start: int, end: int, legal_start: int
    ) -> Iterator[_Match]:
        """Yield the span's best full-text match if it meets the threshold. Legal text begins at ``legal_start``."""
        templates = self._texts
        hashes = words.hashes[start:end]
        terms, counts = np.unique(_pairs(hashes), return_counts=True)
        rows = templates.rows(terms)
        weights = (1 + np.log(counts)) * templates.idf[rows]
        products = weights @ templates.vectors[rows]
        if (
            not products.any()
            or (score := round(products.max() / np.linalg.norm(weights), 9))
            < self.threshold
        ):
            return
        spdx = templates.licenses[products.argmax()]
        template = templates.wordings[products.argmax()]
        first = max(
            min(start, legal_start - _RUN_PAIRS), words.offsets[words.owners[start]]
        )
        title = _get_span_text(words, first, min(legal_start + _TITLE_WORDS, end))
        expected = f"{spdx.lower()} license"
        names = _find_license_names(title)
        versions = _find_versions(title)
        covered = np.flatnonzero(_mark_shared_words(template, hashes))
        # The title or an appendix may be omitted, but nothing in between.
        if names and (
            names != _find_license_names(expected)
            or (versions and not versions >= _find_versions(expected))
        ):
            rank = _MatchRank.RENAMED_TEXT
        elif self._adds_term(hashes, template) or self._adds_term(
            template[covered[0] : _find_last_run_start(covered)], hashes
        ):
            rank = _MatchRank.CHANGED_TEXT
        else:
            rank = _MatchRank.FULL_TEXT
        yield _Match(
            rank,
            round(products.max(), 9),
            UNRECOGNIZED if rank else spdx,
            score,
            start,
            end,
        )

    def _adds_term(self, hashes: np.ndarray, other_hashes: np.ndarray) -> bool:
        return np.isin(
            hashes[~_mark_shared_words(hashes, other_hashes)], self._binding
        ).any()

    def _notice_matches(self, words: Words) -> Iterator[_Match]:
        encoded = pa.array(words.hashes).dictionary_encode()
        term_rows = self._notices.rows(encoded.dictionary)
        templates = self._notices
        newlines = np.flatnonzero(words.texts.bytes == ord("\n"))
        breaks_before = np.bincount(
            words.starts.searchsorted(newlines), minlength=len(words.starts) + 1
        )[:-1]
        for min_breaks in (1, 2, np.inf):
            is_start = (breaks_before >= min_breaks) | words.opens_text()
            bounds = np.flatnonzero(np.append(is_start, True))
            passage, term, frequency = _term_frequencies(
                np.cumsum(is_start) - 1, encoded.indices.to_numpy()
            )
            row = term_rows[term]
            weight = frequency * templates.idf[row]
            in_vocab = row < len(templates.terms)
            squared_norms = np.bincount(passage, weight**2)
            # Prune passages early: the cosine can't exceed the fraction of the norm that lies in template terms.
            is_candidate = (
                np.bincount(passage, weight**2 * in_vocab)
                >= self.threshold**2 * squared_norms - 1e-9
            )
            entries = np.flatnonzero(is_candidate[passage] & in_vocab)
            for group in np.split(entries, find_run_offsets(passage[entries])[1:])[:-1]:
                vectors = templates.vectors[row[group]]
                passage_id = passage[group[0]]
                eligible = self._is_telling[row[group]].any(axis=0) & (
                    (vectors > 0).sum(axis=0) >= _MIN_SHARED_TERMS
                )
                if eligible.any():
                    products = weight[group] @ vectors * eligible
                    norm = np.sqrt(squared_norms[passage_id])
                    yield from self._judged(
                        words, *bounds[passage_id : passage_id + 2], products, norm
                    )

    def _judged(
        self, words: Words, start: int, end: int, products: np.ndarray, length: float
    ) -> Iterator[_Match]:
        """Yield a passage's notice matches, marking those with a conflicting name or version as contradicted."""
        scores = np.round(products / length, 9)
        if not len(candidates := np.flatnonzero(scores >= self.threshold)):
            return
        text = _get_span_text(words, start, end)
        names = _find_license_names(text)
        versions = _find_versions(text)
        for template in candidates:
            spdx, (expected_names, expected_versions) = (
                self._notices.licenses[template],
                self._stated[template],
            )
            rank = (
                _MatchRank.RESERVATION
                if spdx == ALL_RIGHTS_RESERVED
                else _MatchRank.NOTICE
            )
            if names != expected_names or not versions >= expected_versions:
                spdx, rank = UNRECOGNIZED, _MatchRank.CONTRADICTED
            yield _Match(
                rank, round(products[template], 9), spdx, scores[template], start, end
            )


class _TemplateIndex:
    """Unit TF-IDF template vectors over unigrams or bigrams: one row per term, plus a zero row for unknown terms."""

    def __init__(self, templates: Sequence[tuple[str, str]], paired: bool) -> None:
        self.licenses = np.array([name for name, _ in sorted(templates)], object)
        words = Words(pa.array([text for _, text in sorted(templates)], pa.string()))
        self.wordings = np.split(words.hashes, words.offsets[1:-1])
        template_ids = words.owners
        hashes = words.hashes
        same_text = ~words.opens_text()[1:]
        if paired:
            template_ids = template_ids[1:][same_text]
            hashes = _pairs(hashes)[same_text]
        self.terms, term = np.unique(hashes, return_inverse=True)
        template, term, frequency = _term_frequencies(template_ids, term)
        idf = 1 + np.log((1 + len(templates)) / (1 + np.bincount(term)))
        # Out-of-vocabulary terms get the mean IDF; otherwise a project name would outweigh a short notice.
        self.idf = np.append(idf, idf[term].mean() if len(term) else 1)
        self.vectors = np.zeros((len(self.terms) + 1, len(templates)))
        self.vectors[term, template] = frequency * self.idf[term]
        self.vectors /= np.maximum(np.linalg.norm(self.vectors, axis=0), 1)

    def rows(self, hashes: np.ndarray | pa.Array) -> np.ndarray:
        return (
            pc.index_in(hashes, pa.array(self.terms))
            .fill_null(len(self.terms))
            .to_numpy()
        )


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * GOLDEN + hashes[1:]


def _term_frequencies(
    passages: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (passage, term) pairs with their sublinear term frequency, ``1 + log(count)``."""
    keys, counts = np.unique(passages << 32 | terms, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, 1 + np.log(counts)


def _find_run_starts(positions: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted ``positions`` that start a run of ``length`` consecutive values."""
    starts = positions[: max(len(positions) - length + 1, 0)]
    return starts[positions[length - 1 :] - starts == length - 1]


def _find_last_run_start(positions: np.ndarray) -> int:
    return _find_run_starts(positions, _FEWEST_LEGAL_WORDS).max(initial=0)


def _find_legal_spans(words: Words, in_vocab: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` word offsets of each span of legal text, given a mask of template bigrams."""
    runs = _find_run_starts(
        np.flatnonzero(in_vocab & ~words.opens_text()[1:]), _RUN_PAIRS
    )
    is_new_span = np.diff(runs, prepend=runs[:1]) > _WIDEST_GAP + _RUN_PAIRS
    # A year between runs indicates the copyright line of another license.
    years = np.flatnonzero(
        (words.ends - words.starts == 4)
        & (words.texts.bytes[words.ends - 1] <= ord("9"))
    )
    is_new_span[1:] |= years.searchsorted(runs[1:]) > years.searchsorted(
        runs[:-1] + _RUN_PAIRS + 1
    )
    offsets = find_run_offsets(np.cumsum(is_new_span) + words.owners[runs])
    starts = runs[offsets[:-1]]
    ends = runs[offsets[1:] - 1] + _RUN_PAIRS + 1
    is_long_enough = ends - starts >= _FEWEST_LEGAL_WORDS
    return zip(starts[is_long_enough].tolist(), ends[is_long_enough].tolist())


def _mark_shared_words(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a bigram also present in ``other_hashes``."""
    is_shared = np.isin(_pairs(hashes), _pairs(other_hashes))
    return (np.append(is_shared, False) | np.append(False, is_shared))[: len(hashes)]


def _get_span_text(words: Words, start: int, end: int) -> str:
    return (
        words.texts.bytes[words.starts[start] : words.ends[end - 1]]
        .tobytes()
        .decode(errors="replace")
    )


def _find_license_names(text: str) -> set[int]:
    return {
        index
        for index, pattern in enumerate(_LICENSE_NAME_PATTERNS)
        if pattern.search(text)
    }


def _find_versions(text: str) -> set[float]:
    return set(map(float, _VERSION.findall(text)))
