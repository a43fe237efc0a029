"""Regex rules for detecting secrets in text."""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports leftmost, non-overlapping matches of the Java regular expression ``pattern``.

    A match is reported only if capture group ``secret_group`` has at least ``min_length`` characters; a rejected
    match still consumes its input. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so that editing a rule triggers a rescan."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8],
            "big",
            signed=True,
        )


# Credential assignments, access key IDs and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)

# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,35}-----)?",
    ),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "web_token",
        r"eyJh(?<![A-Za-z0-9_-]{5})[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}",
    ),
    SecretRule(
        "url_login",
        r"://[^\s:/@]{1,64}+:([^\s/@]{1,128}+)@",
        secret_group=1,
        min_length=6,
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
