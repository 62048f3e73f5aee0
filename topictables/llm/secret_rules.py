"""Regex rules for secret detection."""

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regular expression.

    `pattern` must not match the empty string. A match is dropped if capture group `value_group` has
    fewer than `min_chars` characters. Texts that do not contain the literal `keyword` are skipped.
    """

    kind: str
    pattern: str
    keyword: str = ""
    value_group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of all fields, so any change to the rule triggers a rescan of blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", keyword="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*",
        keyword="-----BEGIN",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", keyword="_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", keyword="xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", keyword="_live_"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}", keyword="AIza"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", keyword=".eyJ"
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*", keyword="Bearer "),
    SecretRule(
        "url_password", r"(?<=://)[^\s:/@]{1,64}:[^\s/@]{3,128}(?=@)", keyword="://"
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
