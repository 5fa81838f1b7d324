"""Secrets in text, reported once their structure is confirmed.

Three plain patterns always count: a value assigned to a name such as
``password`` or ``api_key``, an access key id, and a long run of hex digits.
Other candidates look like noise, so they are decoded and parsed first:

* ``token`` -- three base64url parts whose first two decode to JSON objects,
  the first naming an algorithm (a signed token);
* ``key``   -- base64 or hex that decodes to a DER sequence whose nested
  lengths add up and which starts like a private key, or to a private key in
  the OpenSSH encoding.  The armour lines around a PEM block are included, and
  its line breaks may be escaped, as in JSON.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import by_row, landed

KINDS = ("assign", "access", "hex", "token", "key")

# ASCII matching keeps letters such as the long s from counting as an s.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
ARMOUR = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END \1PRIVATE KEY-----")
# Base64 whose first byte opens a DER sequence, or of an OpenSSH key block; JSON may escape slashes and plus signs.
BARE_KEY = re.compile(
    r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P]|b3BlbnNzaC1rZXkt)(?:[A-Za-z0-9+/]|\\+(?:/|u002[Bb])){28,}={0,2}"
)
ESCAPE = re.compile(r"\\+(?:u([0-9A-Fa-f]{4})|[nrt])")
OPENSSH = b"openssh-key-v1\x00"


def _decoded(text: str) -> bytes | None:
    """The bytes of base64 (either alphabet, padding optional, line breaks and
    other characters escaped as in JSON or not), or None."""
    if "\\" in text:
        text = ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else "", text).replace("\\", "")
    text = re.sub(r"\s+", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except ValueError:  # also for characters outside ASCII
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements of DER data, or None where the lengths
    don't add up exactly."""
    at, found = 0, []
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more], "big"), at + more
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes | None) -> bool:
    """Whether bytes are a private key: a DER sequence of a version number
    followed by numbers (RSA, DSA), a key string (EC) or an algorithm and a key
    string (PKCS #8), an encrypted PKCS #8 key, or an OpenSSH key block."""
    if not data:
        return False
    if data.startswith(OPENSSH):
        size = int.from_bytes(data[len(OPENSSH) : len(OPENSSH) + 4], "big")
        return 0 < size <= len(data) - len(OPENSSH) - 4
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags[:2] == [0x30, 0x04] and len(tags) == 2:
        # A digest has the same form, but its algorithm has no sequence of parameters.
        return [tag for tag, _ in _elements(parts[0][1]) or []] == [0x06, 0x30]
    if tags[:1] != [0x02] or len(parts[0][1]) != 1 or parts[0][1][0] > 1:
        return False
    return tags[1:2] == [0x04] or tags[1:3] == [0x30, 0x04] or (len(tags) >= 6 and set(tags[1:6]) == {0x02})


def _is_object(part: str, key: str | None = None) -> bool:
    try:
        value = json.loads(_decoded(part) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and (key is None or key in value)


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the three plain patterns, by kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def parsed_spans(text: str, hex_spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans of candidates whose decoded content is a signed token or a key."""
    found = [(*m.span(), "token") for m in TOKEN.finditer(text) if _is_object(m[1], "alg") and _is_object(m[2])]
    armoured = [m.span() for m in ARMOUR.finditer(text) if is_private_key(_decoded(m[2]))] if "-----BEGIN" in text else []
    bare = [m.span() for m in BARE_KEY.finditer(text) if is_private_key(_decoded(m[0]))]
    bare += [(a, b) for a, b, _ in hex_spans if (b - a) % 2 == 0 and is_private_key(bytes.fromhex(text[a:b]))]
    found += [(a, b, "key") for a, b in armoured]
    return found + [(a, b, "key") for a, b in bare if not any(x <= a and b <= y for x, y in armoured)]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text: (doc_id, n_assign, n_access, n_hex, base_sha256,
    spans).

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start
    and then kind; ``base_sha256`` is the digest of the same list without the
    kinds that needed parsing.  A null text counts as empty.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64())]
        + [("base_sha256", pa.string()), ("spans", pa.string())]
    )

    def scan(doc_id: int, text: str | None) -> tuple:
        text = text or ""
        plain = plain_spans(text)
        kinds = [kind for *_, kind in plain]
        parsed = parsed_spans(text, [s for s in plain if s[2] == "hex"])
        digest = hashlib.sha256(_joined(plain).encode()).hexdigest()
        return doc_id, *(kinds.count(k) for k in KINDS[:3]), digest, _joined(plain + parsed)

    return docs.select("doc_id", "text").mapInArrow(
        by_row(scan, schema),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and
    ``n_chars`` following the new text.  Overlapping secrets become one mark;
    texts without secrets, null texts and all other columns stay as they are.
    """

    def redact(text: str) -> str:
        plain = plain_spans(text)
        out, at = [], 0
        for start, end, _ in sorted(plain + parsed_spans(text, [s for s in plain if s[2] == "hex"])):
            if end <= at:
                continue
            if start >= at:
                out += [text[at:start], mark]
            at = end
        return "".join([*out, text[at:]]) if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t if t is None else redact(t) for t in part.column(place).to_pylist()]
                yield part.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    redacted = docs.mapInArrow(run, docs.schema)
    if "n_chars" not in docs.columns:
        return redacted
    size = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return redacted.withColumn("n_chars", size)


def find_secrets_at(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every landed document."""
    return find_secrets(landed(spark, folder, "documents"))
