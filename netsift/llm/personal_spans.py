"""Rule-based PII detection, candidate span generation and feature extraction for one text. All scans are linear-time."""

import re
from collections import deque
from collections.abc import Iterator

import regex

# A span is (start, end, kind), in code points, end exclusive. Spans with the same start are sorted in PII_TYPES order.
Span = tuple[int, int, str]
BASE_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (*BASE_PII_TYPES, "ssn", "iban", "birthdate")

# The lookbehinds in the first two patterns avoid quadratic time by skipping only start positions that cannot match.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Permissive candidate patterns: obfuscated email addresses, IPv6 and defanged IPv4, IBANs and dates.
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.+-])(?=([\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{2,63}}){{1,4}}))"
)
_EMAIL_HINTS = ("@", "[at]", "(at)", " dot ")
_LOOSE_NUMBERS = {
    "ip": re.compile(
        r"(?<![\w:])(?:(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}|[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3})\b"
    ),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "birthdate": re.compile(r"\b[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}\b"),
}
_DIGIT_GROUP = re.compile(r"\([0-9]+\)|\+?[0-9]+")
_DIGIT_COUNTS_BY_TYPE = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "ssn": range(9, 10),
}
_MAX_GROUPS = 6

# Context keywords that indicate each PII type, or a non-PII number, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach courriel correo kontakt",
    "ip": "ip ipv6 host client address addr login from",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon handy téléphone portable teléfono móvil",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "birthdate": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
}
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in _CONTEXT_KEYWORDS.items()
}
_ALL_CONTEXT_KEYWORDS = frozenset().union(*_CONTEXT_KEYWORD_SETS.values())
_NON_PII_KEYWORDS = frozenset(
    "order invoice isbn version serial tracking ref sku part build ticket total price mac time published updated "
    "bestellung rechnung commande facture pedido factura".split()
)
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 40, 4
_DIGITS = re.compile("[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]\w*")
_NUMBER_BEFORE = re.compile(r"[0-9)][ ./:-]?\Z")
_NUMBER_AFTER = re.compile(r"[ ./:-]?[0-9(]")


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by PII type."""
    return sorted(spans, key=lambda span: (span[0], PII_TYPES.index(span[2])))


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def passes_mod97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def find_base_spans(text: str) -> list[Span]:
    """Return the rule-based spans: each PII type's leftmost non-overlapping matches, minus those that fail validation."""
    spans = (
        [(*match.span(), "email") for match in _EMAIL.finditer(text)]
        if "@" in text
        else []
    )
    if _DIGITS.search(text):
        for kind, pattern in ("ip", _IP), ("card", _CARD), ("phone", _PHONE):
            spans += [
                (*match.span(), kind)
                for match in pattern.finditer(text)
                if _is_valid(kind, match[0])
            ]
    return sort_spans(spans)


def _is_valid(kind: str, value: str) -> bool:
    groups = _DIGITS.findall(value)
    if kind == "ip":
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
    digits = "".join(groups)
    return (
        12 <= len(digits) <= 19 and passes_luhn(digits)
        if kind == "card"
        else 9 <= len(digits) <= 15
    )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield high-recall candidate spans. They may overlap, and the same range may appear under several PII types."""
    if any(hint in text for hint in _EMAIL_HINTS):
        yield from ((*match.span(1), "email") for match in _LOOSE_EMAIL.finditer(text))
    if not _DIGITS.search(text):
        return
    for kind, pattern in _LOOSE_NUMBERS.items():
        yield from ((*match.span(), kind) for match in pattern.finditer(text))
    # Emit each run of adjacent digit groups as a candidate for every PII type that allows its digit count.
    window, n_digits, previous_end = deque(maxlen=_MAX_GROUPS), 0, 0
    for group in _DIGIT_GROUP.finditer(text):
        if text[previous_end : group.start()] not in ("", " ", "-", ".", "/"):
            window.clear()
        window.append((group.start(), n_digits))
        n_digits, previous_end = n_digits + len(group[0].strip("+()")), group.end()
        for start, digits_before in window:
            yield from (
                (start, group.end(), kind)
                for kind, valid_counts in _DIGIT_COUNTS_BY_TYPE.items()
                if n_digits - digits_before in valid_counts
            )


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a span's feature vector: PII type, format, checksum validity, boundary flags and keyword proximity."""
    start, end, kind = span
    value = text[start:end]
    before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    after = text[end : end + _CONTEXT_CHARACTERS]
    groups = _DIGITS.findall(value)
    group_lengths = [len(group) for group in groups] or [0]
    context_words = (
        _LETTERS.findall(before.lower())[::-1][:_CONTEXT_WORDS],
        _LETTERS.findall(after.lower())[:_CONTEXT_WORDS],
    )
    return [
        *(kind == pii_type for pii_type in PII_TYPES),
        *(
            len(value),
            sum(group_lengths),
            len(groups),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *(
            value.count(separator)
            for separator in (" ", "-", ".", "/", ":", "::", "(", "[", "+", "@", "dot")
        ),
        value.lstrip("(").startswith("0"),
        kind == "card"
        and passes_luhn("".join(groups))
        or kind == "iban"
        and passes_mod97(value),
        before[-1:].isalnum() or after[:1].isalnum(),
        bool(_NUMBER_BEFORE.search(before[-2:]) or _NUMBER_AFTER.match(after)),
        *(
            _keyword_proximity(words, keywords)
            for words in context_words
            for keywords in (
                _CONTEXT_KEYWORD_SETS[kind],
                _ALL_CONTEXT_KEYWORDS,
                _NON_PII_KEYWORDS,
            )
        ),
    ]


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )
