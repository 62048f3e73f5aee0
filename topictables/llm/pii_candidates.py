"""Generate candidate PII spans with format and context features."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from ipaddress import ip_address

import pyarrow as pa
import pyarrow.compute as pc
import regex

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "ssn", "iban", "birth_date"]

CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "features": pa.list_(pa.float64()),
    }
)

# Context keywords for each PII kind in English, German, French and Spanish, then keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ["mail", "email", "contact", "write", "kontakt", "courriel", "correo"],
    "ip": ["ip", "host", "client", "address", "login", "adresse"],
    "card": ["card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"],
    "phone": [
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ],
    "ssn": ["ssn", "social", "taxpayer"],
    "iban": ["iban", "account", "bank", "konto", "compte", "cuenta"],
    "birth_date": [
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ],
}
NON_PII_KEYWORDS = [
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "posted",
    "serial",
    "sku",
    "total",
    "updated",
    "version",
]

_CONTEXT_CHARS = 32


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return regex.sub(r"[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_mod97(value: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ip_address(value).version == 6
    except ValueError:
        return False


def _is_card(value: str, min_digits: int = 14) -> bool:
    return min_digits <= len(digits := extract_digits(value)) <= 19 and passes_luhn(
        digits
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from matches of `pattern`. Well-formed matches of a base generator are always accepted.

    `pattern` must also be compatible with RE2, which prefilters the texts. `guard` prevents the search from
    restarting inside a run of characters where it has just failed, which would take quadratic time.
    """

    kind: str
    pattern: str
    is_well_formed: Callable[[str], bool] = bool
    is_base: bool = False
    guard: str = ""


_AT = r" ?(?:\[at\]|\(at\)| at |@) ?"
_DOT = r"(?: ?\[dot\] ?| ?\(dot\) ?| dot )"

CANDIDATE_GENERATORS = [
    CandidateGenerator(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        True,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))",
    ),
    CandidateGenerator(
        "ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", _is_ipv4, True, r"(?<![0-9])"
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])+", _is_card, True),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
        True,
    ),
    CandidateGenerator(
        "email",
        rf"\b[A-Za-z0-9._-]{{1,32}}{_AT}[A-Za-z0-9-]{{1,32}}(?:{_DOT}[A-Za-z0-9-]{{2,32}}){{1,3}}",
    ),
    CandidateGenerator(
        "ip", r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b", _is_ipv6
    ),
    CandidateGenerator(
        "card",
        r"\b[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,4}\b",
        lambda value: _is_card(value, 13),
    ),
    CandidateGenerator(
        "phone",
        r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
    ),
    CandidateGenerator(
        "ssn",
        r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b",
        lambda value: "001" <= value[:3] <= "899",
    ),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        lambda value: iban_mod97(value) == 1,
    ),
    CandidateGenerator(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
]


def propose(texts: pa.Array) -> pa.Array:
    """Return a list of `CANDIDATE_TYPE` structs for each text. Candidates from different generators may overlap."""
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for generator_idx, generator in enumerate(CANDIDATE_GENERATORS):
        pattern = regex.compile(generator.guard + generator.pattern, regex.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, generator.pattern)
        ).to_pylist():
            text = texts[row].as_py()
            for match in pattern.finditer(text):
                is_well_formed = bool(generator.is_well_formed(match[0]))
                generator_one_hot = [
                    generator_idx == i for i in range(len(CANDIDATE_GENERATORS))
                ]
                features = [
                    *generator_one_hot,
                    is_well_formed,
                    *_extract_format_features(match[0]),
                    *_extract_context_features(text, *match.span(), generator.kind),
                ]
                is_base = generator.is_base and is_well_formed
                candidates[row].append(
                    (generator.kind, *match.span(), is_base, list(map(float, features)))
                )
    return pa.array(candidates, pa.list_(CANDIDATE_TYPE))


def _extract_format_features(value: str) -> Iterator[float]:
    digits = extract_digits(value)
    group_lengths = [len(group) for group in regex.findall(r"[A-Za-z0-9]+", value)] or [
        0
    ]
    yield from (len(value), len(digits), len(set(digits)), int(digits[:1] or -1))
    yield from (
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
    )
    yield from (value.count(separator) for separator in " .-/:([")


def _extract_context_features(
    text: str, start: int, end: int, kind: str
) -> Iterator[float]:
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + 2]
    preceding_words = regex.findall(r"\p{L}+", before.lower())[::-1]
    for keywords in (CONTEXT_KEYWORDS[kind], NON_PII_KEYWORDS):
        yield next(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in keywords
            ),
            0,
        )
    for adjacent_chars in (before[::-1], after):
        yield adjacent_chars[:1].isalnum()
        yield adjacent_chars[1:2].isdigit()
