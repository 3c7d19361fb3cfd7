"""Rule-based PII detection, plus candidate and context pattern extraction for bootstrapping.

Every regex runs in linear time on any input.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

CONTEXT_CHARACTERS = 48


class Span(NamedTuple):
    """A range of code points, with an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ipv4_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


# Maps each PII kind to (required substring, regex, validator). The email regex also consumes local parts without
# a domain, to avoid rescanning from each of their characters.
RULES: dict[str, tuple[str, re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: bool(match[1]),
    ),
    "ip": (
        ".",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        _is_ipv4_address,
    ),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
LEARNED_KIND = "identifier"

_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9](?:[._@/-]?[A-Za-z0-9]|(?<=[0-9]) [0-9]){5,}+"
)
_IDENTIFIER_HINT_PATTERN = re.compile(r"@|[0-9](?:[^0-9]*+[0-9]){2}")
_WORD_PATTERN = re.compile(r"\w++(?:[._@/-]\w++)*+")
_CONTEXT_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]")


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost matches that pass validation, sorted by start and then by ``RULES`` order."""
    spans = [
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in RULES.items()
        if required_substring in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
    return _sort_by_start(spans)


def find_candidate_spans(text: str, excluded: list[Span]) -> Iterator[Span]:
    """Yield candidate identifiers outside the sorted ``excluded`` spans.

    A candidate has at least six characters and contains three digits or an @.
    """
    return (
        Span(LEARNED_KIND, *match.span())
        for match in _find_between_spans(_CANDIDATE_PATTERN, text, excluded)
        if _IDENTIFIER_HINT_PATTERN.search(match[0])
    )


def compile_literal_pattern(literals: Iterable[str]) -> re.Pattern | None:
    """Compile a regex matching the longest literal that does not split a word. Return None if there are no literals."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, literals), key=len, reverse=True))
    )
    boundary = r"(?!(?<=\w)\w)"
    return re.compile(f"{boundary}(?:{alternation}){boundary}") if alternation else None


def find_identifier_spans(text: str, seeds: re.Pattern | None) -> list[Span]:
    """Return rule, seed and candidate spans sorted by start. Each pass searches only the text not yet matched."""
    spans = find_rule_spans(text)
    if seeds:
        spans = _sort_by_start(
            [
                *spans,
                *(
                    Span(LEARNED_KIND, *match.span())
                    for match in _find_between_spans(seeds, text, spans)
                ),
            ]
        )
    return _sort_by_start([*spans, *find_candidate_spans(text, spans)])


def find_word_spans(text: str, seeds: re.Pattern | None) -> Iterator[Span]:
    """Yield words of any length and script not covered by :func:`find_identifier_spans`. 'j.doe_42' is one word."""
    return (
        Span(LEARNED_KIND, *match.span())
        for match in _find_between_spans(
            _WORD_PATTERN, text, find_identifier_spans(text, seeds)
        )
    )


class SlotMatcher:
    """Finds the words that fill the slots of context patterns, given each pattern's support (summed confidence).

    A pattern is pruned once it matches too many distinct words to reach ``min_confidence``, regardless of other texts.
    """

    def __init__(
        self,
        supports: dict[str, float],
        prior: float,
        min_confidence: float,
        seeds: re.Pattern | None,
    ):
        self._supports = supports
        self._prior = prior
        self._min_confidence = min_confidence
        self._seeds = seeds
        self.undecided: dict[str, set[str]] = {pattern: set() for pattern in supports}
        self._by_anchor: dict[str, list[str]] = {}
        for pattern in supports:
            self._by_anchor.setdefault(
                max(filter(str.isalpha, pattern.split()), key=len), []
            ).append(pattern)

    def new_words(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield the (pattern, word) pairs in the text that have not been seen before."""
        tokens = {"<>", *_tokenize_context(text)}
        anchors = {
            anchor
            for anchor in self._by_anchor.keys() & tokens
            if any(
                pattern in self.undecided and tokens.issuperset(pattern.split())
                for pattern in self._by_anchor[anchor]
            )
        }
        for span in find_word_spans(text, self._seeds) if anchors else ():
            context = text[
                max(0, span.start - CONTEXT_CHARACTERS) : span.end + CONTEXT_CHARACTERS
            ].lower()
            if any(anchor in context for anchor in anchors):
                yield from self._add(
                    text[span.start : span.end], extract_context_patterns(text, span)
                )

    def _add(self, word: str, patterns: list[str]) -> Iterator[tuple[str, str]]:
        for pattern in patterns:
            if pattern in self.undecided and word not in (
                words := self.undecided[pattern]
            ):
                words.add(word)
                yield pattern, word
                if (
                    self._supports[pattern] / (len(words) + self._prior)
                    < self._min_confidence
                ):
                    del self.undecided[pattern]


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the lexical patterns around a span, such as 'call me <>', using up to three tokens from the same line."""
    before = _tokenize_context(
        text[max(0, span.start - CONTEXT_CHARACTERS) : span.start].rpartition("\n")[2]
    )
    after = _tokenize_context(
        text[span.end : span.end + CONTEXT_CHARACTERS].partition("\n")[0]
    )
    windows = [
        (before[-1:], []),
        (before[-2:], []),
        (before[-3:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    return sorted(
        {
            " ".join([*left, "<>", *right])
            for left, right in windows
            if any(map(str.isalpha, left + right))
        }
    )


def _find_between_spans(
    pattern: re.Pattern, text: str, excluded: list[Span]
) -> Iterator[re.Match]:
    position = 0
    for _, start, end in [*excluded, Span("", len(text), len(text))]:
        yield from pattern.finditer(text, position, start)
        position = max(position, end)


def _sort_by_start(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span.start)


def _tokenize_context(text: str) -> list[str]:
    return _CONTEXT_TOKEN_PATTERN.findall(re.sub(r"\d+", "0", text.lower()))
