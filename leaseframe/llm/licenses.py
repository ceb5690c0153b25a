"""Detect license texts and notices by conditional compression.

The text around each keyword is a candidate block. It is compressed once without a dictionary and once with each
template as a Zstandard raw dictionary. The templates with the largest normalized size reduction are then aligned with
it word by word, which confirms or rejects them and yields an exact diff. The scan is a single pass without a shuffle.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import cache
from itertools import groupby
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from leaseframe.llm.tasks import Columns, annotate, document_id_columns
from leaseframe.llm.texts import Texts

# Every template must contain at least one of these keywords.
LICENSE_KEYWORDS = (
    b"licen",
    b"copyright",
    b"reserved",
    b"permission",
    b"unencumbered",
    b"commons",
    b"cc by",
    b"cc-by",
    b"cc0",
    b"gpl",
)
# Words that can be added or removed without changing the meaning of a template.
_STOP_WORDS = {b"the", b"a", b"version", b"v", b"license", b"gnu", b"http", b"https"}
# Patterns for a negation near the end of an unfinished sentence, and for phrases that restrict a license grant.
_NEGATION_PATTERN = re.compile(
    rb"(\b(not|cannot|never|no longer|neither|nor|none|nothing)|n('|\xe2\x80\x99)t)\b[^.!?]{0,40}\Z"
)
_RESTRICTION_PATTERN = re.compile(
    rb"\b(prohibited|forbidden|revoked|except|unless|non\W?commercial|(may|must|shall|do)\W+not"
    rb"|not\W+(allowed|permitted|for)|(no|only\W+for)\W+\w+\W+use|(use|purposes)\W+only)\b"
)
_CONTEXT_WINDOW_BYTES = 200
_MAX_NAME_WORDS = 8
# Captures words and numbers, skipping numbered-list markers.
_WORD_PATTERN = re.compile(rb"[.:;]\W{0,24}\d[.)](?=\s)|([a-z]+|\d+(?:\.\d+)*)")
# The fast strategy with a target length leaves literals uncompressed, so compressed sizes reflect only matches.
_ZSTD_PARAMS = dict(strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4)
_FINDING_SCHEMA = (
    "struct<license: string, start: long, stop: long, confirmed: boolean, reduction: double, "
    "missing: array<string>, added: array<string>>"
)


class LicenseFinding(NamedTuple):
    """A template match between two byte offsets, with the passages missing from or added to the text."""

    license: str
    start: int
    stop: int
    confirmed: bool
    reduction: float
    missing: list[str]
    added: list[str]


# A (cost, finding) pair. The more words match, the lower the cost.
Candidate = tuple[int, LicenseFinding]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_reduction: float = 0.15,
    tolerance: float = 0.1,
    keep_rows: bool = False,
) -> DataFrame:
    """Return each document's `doc_id`, its sorted distinct confirmed `licenses`, and all its `findings` in text order.

    A template is aligned if it saves at least `min_reduction` of the bytes it saves when compressing its own text.
    Case, punctuation, line breaks, list numbers, stop words such as "the", and names in placeholder slots never count
    as differences. Regardless of length, a template matches if at most `tolerance` of its words differ. The match is
    `confirmed` only if no words differ, its sentence does not negate it, and there is no nearby restriction such as
    "commercial use is prohibited".

    When findings overlap, the one that matches the most words is kept. Ties go to the confirmed finding, then to the
    license that sorts first. Null and empty texts have no findings. Duplicate rows, empty input and extra columns
    follow the package's conventions.
    """
    templates = tuple(templates)
    if without_keywords := [
        template.license
        for template in templates
        if not list(_find_keyword_offsets(template.text.encode().lower()))
    ]:
        raise ValueError(
            f"these templates hold no cue word and would never be found: {without_keywords}"
        )

    def scan_texts(texts: Texts) -> Columns:
        return [
            list(map(_get_scanner(templates, min_reduction, tolerance).scan, texts))
        ]

    findings_df = annotate(
        docs,
        document_id_columns(keep_rows),
        f"findings array<{_FINDING_SCHEMA}>",
        scan_texts,
    )
    licenses = F.expr(
        "array_sort(array_distinct(filter(findings, finding -> finding.confirmed).license))"
    )
    return findings_df.select(
        *findings_df.columns[:-1], licenses.alias("licenses"), "findings"
    )


class LicenseScanner:
    """Match texts against templates, using one compressor per template.

    Short templates are matched against small blocks, so that their small byte savings remain detectable.
    """

    def __init__(
        self,
        templates: Iterable[LicenseTemplate],
        min_reduction: float,
        tolerance: float,
    ):
        self._min_reduction = min_reduction
        self.wordings = sorted(
            (Wording(template, tolerance) for template in templates),
            key=lambda wording: wording.scale,
        )
        self._tiers = [
            list(tier)
            for _, tier in groupby(self.wordings, lambda wording: wording.scale)
        ]

    def scan(self, text: bytes) -> list[LicenseFinding]:
        """Return the license findings in a text."""
        text = text.lower()
        keyword_offsets = sorted(_find_keyword_offsets(text))
        candidates = []
        for tier in self._tiers if keyword_offsets else ():
            radius = max(len(wording.text) for wording in tier) * 3 // 2
            wordings = [
                wording for wording in tier if wording.fewest_bytes <= len(text)
            ]
            for _, bucket in groupby(
                keyword_offsets if wordings else (), lambda offset: offset // radius
            ):
                bucket_offsets = list(bucket)
                candidates += self._match(
                    wordings,
                    text,
                    max(bucket_offsets[0] - radius, 0),
                    bucket_offsets[-1] + radius,
                )
        return select_best_findings(text, candidates)

    def _match(
        self, wordings: list["Wording"], text: bytes, start: int, stop: int
    ) -> Iterator[Candidate]:
        words, spans = tokenize_words(text, start, stop)
        block = _join_words(words)
        distinct_words = set(words)
        baseline_size = len(_build_compressor(wordings[0].scale).compress(block))
        reductions = [
            (baseline_size - len(wording.compress(block))) / wording.own_saving
            for wording in wordings
        ]
        for reduction, wording in sorted(
            zip(reductions, wordings), key=lambda pair: -pair[0]
        ):
            if reduction < self._min_reduction:
                break
            if len(wording.telling - distinct_words) <= wording.allowance:
                yield from wording.occurrences(words, spans, reduction)


def select_best_findings(
    text: bytes, candidates: list[Candidate]
) -> list[LicenseFinding]:
    """Return the lowest-cost non-overlapping findings in text order, each validated against its surrounding text."""
    covered = bytearray(len(text) if candidates else 0)
    findings = []
    for _, finding in sorted(
        candidates, key=lambda pair: (pair[0], not pair[1].confirmed, pair[1])
    ):
        if covered.find(1, finding.start, finding.stop) < 0:
            covered[finding.start : finding.stop] = b"\1" * (
                finding.stop - finding.start
            )
            findings.append(finding)
    findings.sort(key=lambda finding: finding.start)
    context_starts = [0, *(finding.stop for finding in findings)]
    context_stops = [*(finding.start for finding in findings[1:]), len(text)]
    return [
        _validate_in_context(finding, text, start, stop)
        for finding, start, stop in zip(findings, context_starts, context_stops)
    ]


def _validate_in_context(
    finding: LicenseFinding, text: bytes, context_start: int, context_stop: int
) -> LicenseFinding:
    """Return the finding, marked unconfirmed if the surrounding text negates or restricts it.

    `context_start` and `context_stop` bound the text that no other finding covers.
    """
    before = text[
        max(context_start, finding.start - _CONTEXT_WINDOW_BYTES) : finding.start
    ]
    after = text[finding.stop : min(context_stop, finding.stop + _CONTEXT_WINDOW_BYTES)]
    is_restricted = finding.license != ALL_RIGHTS_RESERVED and any(
        map(_RESTRICTION_PATTERN.search, (before, after))
    )
    return finding._replace(
        confirmed=finding.confirmed
        and not is_restricted
        and not _NEGATION_PATTERN.search(before)
    )


class Wording:
    """A tokenized template, with a compressor whose tables are sized for 2^`scale` bytes of template text."""

    def __init__(self, template: LicenseTemplate, tolerance: float):
        self.license = template.license
        self.words = tokenize_words(template.text.encode().lower())[0]
        self._slots = [
            range(start, start + len(phrase))
            for phrase in (
                tokenize_words(slot.encode().lower())[0] for slot in template.slots
            )
            for start in range(len(self.words))
            if self.words[start : start + len(phrase)] == phrase
        ]
        fixed_words = [
            word
            for index, word in enumerate(self.words)
            if not any(index in slot for slot in self._slots)
        ]
        self.text = _join_words(self.words)
        self.telling = set(fixed_words) - _STOP_WORDS
        self.allowance = int(tolerance * len(self.words))
        lengths = sorted(
            (len(word) for word in fixed_words if word not in _STOP_WORDS), reverse=True
        )
        self.fewest_bytes = sum(lengths[self.allowance :])
        self.scale = max(-(-len(self.text).bit_length() // 4) * 4, 8)
        self.compress = _build_compressor(self.scale, self.text).compress
        self.own_saving = max(
            len(_build_compressor(self.scale).compress(self.text))
            - len(self.compress(self.text)),
            1,
        )

    def occurrences(
        self, words: list[bytes], spans: list[tuple[int, int]], reduction: float
    ) -> Iterator[Candidate]:
        """Yield a candidate for each alignment of the template with `words` that is within the tolerance."""
        anchor = SequenceMatcher(None, self.words, words).find_longest_match()
        if not anchor.size:
            return
        margin = self.allowance + 2 + _MAX_NAME_WORDS * len(self._slots)
        window_start = max(anchor.b - anchor.a - margin, 0)
        window_stop = anchor.b - anchor.a + len(self.words) + margin
        window = words[window_start:window_stop]
        opcodes = list(_align_words(self.words, window))
        equal_opcodes = [opcode for opcode in opcodes if opcode[0] == "equal"]
        start, stop = equal_opcodes[0][3], equal_opcodes[-1][4]
        edits = [
            (range(i1, i2), window[max(j1, start) : min(j2, stop)])
            for tag, i1, i2, j1, j2 in opcodes
            if tag != "equal"
        ]
        num_differences = sum(self._differing(*edit) for edit in edits)
        start, stop = window_start + start, window_start + stop
        if num_differences <= self.allowance:
            missing = [
                b" ".join(
                    self.words[template_range.start : template_range.stop]
                ).decode()
                for template_range, _ in edits
                if template_range
            ]
            added = [
                b" ".join(replacement).decode()
                for _, replacement in edits
                if replacement
            ]
            byte_span = spans[start][0], spans[stop - 1][1]
            finding = LicenseFinding(
                self.license, *byte_span, not num_differences, reduction, missing, added
            )
            yield num_differences - sum(
                opcode[2] - opcode[1] for opcode in equal_opcodes
            ), finding
        else:
            start, stop = anchor.b, anchor.b + anchor.size
        for remainder in (slice(start), slice(stop, None)):
            if len(self.telling.difference(words[remainder])) <= self.allowance:
                yield from self.occurrences(
                    words[remainder], spans[remainder], reduction
                )

    def _differing(self, template_range: range, replacement: list[bytes]) -> int:
        """Count the significant word differences when `replacement` replaces the words in `template_range`."""
        in_slot = any(
            slot.start <= template_range.start and template_range.stop <= slot.stop
            for slot in self._slots
        )
        name = _join_words(replacement)
        if (
            in_slot
            and len(replacement) <= _MAX_NAME_WORDS
            and not _RESTRICTION_PATTERN.search(name)
            and not _NEGATION_PATTERN.search(name)
        ):
            return 0
        return sum(
            word not in _STOP_WORDS
            for word in self.words[template_range.start : template_range.stop]
            + replacement
        )


def _align_words(
    template_words: list[bytes], text_words: list[bytes]
) -> Iterator[tuple[str, int, int, int, int]]:
    """Yield word-level diff opcodes. Frequent words are slow to match, so they do not seed matches in the first pass."""
    for tag, i1, i2, j1, j2 in SequenceMatcher(
        None, template_words, text_words
    ).get_opcodes():
        if tag == "replace":
            refined_opcodes = SequenceMatcher(
                None, template_words[i1:i2], text_words[j1:j2], autojunk=False
            ).get_opcodes()
            yield from (
                (tag, i1 + sub_i1, i1 + sub_i2, j1 + sub_j1, j1 + sub_j2)
                for tag, sub_i1, sub_i2, sub_j1, sub_j2 in refined_opcodes
            )
        else:
            yield tag, i1, i2, j1, j2


@cache
def _get_scanner(
    templates: tuple[LicenseTemplate, ...], min_reduction: float, tolerance: float
) -> LicenseScanner:
    return LicenseScanner(templates, min_reduction, tolerance)


@cache
def _build_compressor(
    scale: int, content: bytes | None = None
) -> zstandard.ZstdCompressor:
    dictionary = (
        zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        if content
        else None
    )
    parameters = zstandard.ZstdCompressionParameters(
        hash_log=max(scale, 12), window_log=scale + 4, **_ZSTD_PARAMS
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _find_keyword_offsets(text: bytes) -> Iterator[int]:
    for keyword in LICENSE_KEYWORDS:
        offset = -1
        while (offset := text.find(keyword, offset + 1)) >= 0:
            yield offset


def tokenize_words(
    text: bytes, start: int = 0, stop: int = sys.maxsize
) -> tuple[list[bytes], list[tuple[int, int]]]:
    """Return the normalized word and number tokens in a range of lowercase text, along with their byte spans."""
    matches = [match for match in _WORD_PATTERN.finditer(text, start, stop) if match[1]]
    words = [
        match[1]
        .replace(b"licenc", b"licens")
        .replace(b"gplv", b"gpl")
        .removesuffix(b".0")
        for match in matches
    ]
    return words, [match.span() for match in matches]


def _join_words(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])
