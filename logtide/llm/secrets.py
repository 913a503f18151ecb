"""Finding credentials in text: three fixed patterns, plus strings that look random.

Beside assignments to secret-like names, cloud access keys and long hexadecimal strings, a candidate
string, or a hexadecimal run in it, is a secret if some window has a high Shannon entropy for its class of characters. The
entropy of a sliding window is updated from its character counts as one character enters and one leaves.
An allow-list holds back strings that only look random.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import with_text_columns
from logtide.llm.text import Chunk

KINDS = ("assign", "access", "hex", "entropy")  # ties at one start keep this order
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
HEX_RUN = re.compile(r"[0-9a-f]{20,}|[0-9A-F]{20,}")

#: Least entropy in bits of a window, by the class of characters that the whole string fits in.
#: A window of 20 characters has at most 4.3 bits. Of random strings of 32 characters, fewer than one in a hundred stay below.
ENTROPY = {"hexadecimal": 3.0, "lower": 3.5, "upper": 3.4, "mixed": 3.7}

#: Strings that are no secrets, however random they look.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"[A-Za-z]+([/_=-]+[A-Za-z]+)*[/_=-]*",  # words joined by signs
    r"[0-9/_=+-]+",  # numbers, dates and rules
    r"(?:[a-z]*[0-9]*|[0-9]+[a-z]{1,2})(?:[/_=+-](?:[a-z]*[0-9]*|[0-9]+[a-z]{1,2}))+",  # words and numbers joined by signs
    r"(?:[A-Z]*[0-9]*|[0-9]+[A-Z]{1,2})(?:[/_=+-](?:[A-Z]*[0-9]*|[0-9]+[A-Z]{1,2}))+",
    r"(?i:.*(example|sample|placeholder|dummy|changeme|x{6}|0123456789|abcdefgh).*)",
)


@dataclass(frozen=True)
class EntropyRule:
    """Candidates with a window of ``window`` characters at or above the entropy for their class are secrets."""

    window: int = 20
    least_bits: dict[str, float] = field(default_factory=lambda: dict(ENTROPY))
    allowed: tuple[str, ...] = ALLOWED


def window_entropy(text: str, window: int) -> float:
    """The largest Shannon entropy, in bits a character, of any ``window`` neighbouring characters."""
    size = min(window, len(text))
    if not size:
        return 0.0
    weight = [0.0] + [n * log2(n) for n in range(1, size + 1)]
    counts: dict[str, int] = {}
    total = 0.0  # of n * log2(n) over the counts n in the window
    for char in text[:size]:
        n = counts.get(char, 0)
        total += weight[n + 1] - weight[n]
        counts[char] = n + 1
    least = total
    for gone, char in zip(text, text[size:], strict=False):
        n = counts[gone]
        total += weight[n - 1] - weight[n]
        counts[gone] = n - 1
        n = counts.get(char, 0)
        total += weight[n + 1] - weight[n]
        counts[char] = n + 1
        least = min(least, total)
    return log2(size) - least / size


def character_class(text: str) -> str | None:
    """``hexadecimal``, ``lower``, ``upper`` or ``mixed`` by the letters beside digits, or None without digits."""
    if not any("0" <= c <= "9" for c in text):
        return None
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hexadecimal"
    return "lower" if text == text.lower() else "upper" if text == text.upper() else "mixed"


def looks_random(text: str, rule: EntropyRule, allowed: re.Pattern | None) -> bool:
    """Whether a string that is not allowed has a window with enough entropy for its class."""
    kind = character_class(text)
    return kind is not None and not (allowed and allowed.fullmatch(text)) and window_entropy(text, rule.window) >= rule.least_bits[kind]


def find_secrets(text: str, rule: EntropyRule, allowed: re.Pattern | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in code points, sorted by start, then in the order of KINDS.

    Entropy is tested on what the fixed patterns leave uncovered.
    """
    spans = []
    if ASSIGN_HINT.search(text):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    at = 0
    for start, end, _ in [*sorted(spans), (len(text), len(text), "")]:
        for m in CANDIDATE.finditer(text, at, max(at, start)):
            if allowed and allowed.fullmatch(m[0]):
                continue
            if any(looks_random(own, rule, allowed) for own in (m[0], *HEX_RUN.findall(m[0]))):
                spans.append((m.start(), m.end(), "entropy"))
        at = max(at, end)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """The text with each secret, or run of overlapping secrets, replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, *, text: str = "text", rule: EntropyRule = EntropyRule(), mark: str = "[secret]",
                 with_redacted: bool = True) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, stop), and ``redacted``, the text without them.

    A null text has no secrets and stays null. Positions count code points; ``stop`` is exclusive.
    """
    def compute(chunk: Chunk) -> dict:
        allowed = re.compile("|".join(f"(?:{x})" for x in rule.allowed)) if rule.allowed else None
        found, cleaned = [], []
        for start, length in zip(chunk.starts.tolist(), chunk.lengths.tolist(), strict=True):
            own = chunk.data[start:start + length].tobytes().decode("utf-8", "replace")
            spans = find_secrets(own, rule, allowed)
            found.append([{"kind": kind, "start": a, "stop": b} for a, b, kind in spans])
            cleaned.append(redact(own, spans, mark) if spans else None)
        return {"secrets": found, "redacted": cleaned} if with_redacted else {"secrets": found}

    ddl = "secrets array<struct<kind: string, start: bigint, stop: bigint>>" + ", redacted string" * with_redacted
    scanned = with_text_columns(docs, text, ddl, compute)
    return scanned.withColumn("redacted", F.coalesce("redacted", text)) if with_redacted else scanned
