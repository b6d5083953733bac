"""Find secrets in texts: pattern matches, and encoded keys and signed tokens that decode.

Passwords, access ids and long hex strings are reported where their pattern matches. Base64 and
hex strings that no pattern explains are decoded first and reported only if their structure is
that of a private key or token: nested lengths that add up around a version number and key
numbers, or around an algorithm and a nested key (DER), length-prefixed fields (OpenSSH), or a JSON
header that names a signing algorithm (signed web tokens). Public keys and certificates are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "pem", "der", "ssh", "token")
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_EITHER = re.compile(r"[0-9a-fA-F]{24,}")
ARMOUR = re.compile(r"-----(BEGIN|END) ([A-Z0-9 ]+)-----")
BREAK = r"(?:\s|\\+[nrt]|\\+(?=/))"  # line breaks, also as quoted strings write them, and escaped slashes
CHUNK = re.compile(BREAK + r"*+([A-Za-z0-9+/_-]++)")
#: Where the base64 of a DER sequence or an OpenSSH key can begin.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))(?:M[A-P](?=[A-Za-z0-9+/_-]{14})|b3BlbnNzaC1rZXktdjE)")
#: Object ids of password-based encryption, with which encrypted keys begin.
ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
MOST = 1 << 16  # no key is longer than this many bytes
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{12,})\.([A-Za-z0-9_-]{8,})\.[A-Za-z0-9_-]{16,}")


def _decode(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text[: len(text) - (len(text) % 4 == 1)] + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER elements that fill ``data`` exactly; None if they don't."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """One DER sequence that holds a private key: a version, then numbers or a string of octets
    (RSA, DSA, elliptic curves), or an algorithm and the octets of a nested or encrypted key."""
    outer = _fields(data) if data[:1] == b"\x30" and len(data) >= 24 else None
    parts = _fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not parts or any(tag & 0x20 and _fields(content) is None for tag, content in parts):
        return False
    tags = [tag for tag, _ in parts]
    if tags == [0x30, 0x04]:
        return (_fields(parts[0][1]) or [(0, b"")])[0][1].startswith(ENCRYPTION)
    if parts[0] not in ((0x02, b"\0"), (0x02, b"\1")) or len(parts) < 2:
        return False
    if tags[1:3] == [0x30, 0x04]:
        return (_fields(parts[1][1]) or [(0, b"")])[0][0] == 0x06
    if tags[1] == 0x04:
        return len(parts[1][1]) >= 16
    return len(parts) >= 3 and set(tags) <= {0x02, 0x30} and tags[1:3] == [0x02, 0x02] and max(len(n) for _, n in parts) >= 8


def _ssh_length(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` begins with; 0 if there is none."""
    if not data.startswith(b"openssh-key-v1\0"):
        return 0
    at, left, keys = 15, 3, None  # cipher, derivation and its options, then public keys and the private part
    while left:
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
        if not left and keys is None:
            keys = int.from_bytes(data[at : at + 4], "big")
            at, left = at + 4, keys + 1
        if at > len(data):
            return 0
    return at


def _encoded(text: str, start: int, size: int) -> tuple[bytes, int]:
    """Up to ``size`` bytes of base64 from ``start``, over line breaks, and where they end."""
    need, at, found = -(-size * 4 // 3), start, []
    while need > 0 and (chunk := CHUNK.match(text, at)):
        found.append(chunk[1][:need])
        at = chunk.start(1) + len(found[-1])
        need -= len(found[-1])
    return _decode("".join(found))[:size], at


def _key_at(text: str, start: int) -> tuple[str, int] | None:
    """Kind and end of the private key whose base64 begins at ``start``. Its own length says where
    it ends, so it may be wrapped and text may follow."""
    head = _decode(text[start : start + 16])
    if text[start] == "M":
        kind, width = "der", head[1] & 0x7F if head[1:2] > b"\x80" else 0
        size = 2 + width + (int.from_bytes(head[2 : 2 + width], "big") if width else head[1] if len(head) > 1 else 0)
    else:
        kind, size = "ssh", _ssh_length(_encoded(text, start, MOST)[0])
    if not 24 <= size <= MOST:
        return None
    data, end = _encoded(text, start, size)
    if len(data) < size or CHUNK.match(text, end) and not text[end].isspace() and text[end] != "\\":
        return None
    if kind == "der" and not is_private_key(data):
        return None
    while end < len(text) and text[end] == "=":
        end += 1
    return kind, end


def _is_armoured_key(label: str, body: str) -> bool:
    """Whether an armoured block holds a private key, after header lines such as a comment."""
    lines = re.sub(r"\\+/", "/", re.sub(r"(?:\\+[nrt])+", "\n", body)).split("\n")
    headers = [line for line in lines if ":" in line]
    data = _decode("".join(line for line in lines if ":" not in line))
    if any("ENCRYPTED" in line for line in headers):  # the whole key is a cipher's blocks
        return label.endswith("PRIVATE KEY") and len(data) >= 24 and len(data) % 8 == 0
    return is_private_key(data) or _ssh_length(data) > 0


def is_token_header(text: str) -> bool:
    """A JSON object that names a signing algorithm."""
    try:
        header = json.loads(_decode(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _armoured_keys(text: str) -> list[tuple[int, int]]:
    """Spans of the armoured blocks that hold a private key."""
    found, begun = [], None
    for mark in ARMOUR.finditer(text):
        if mark[1] == "BEGIN":
            begun = mark
        elif begun and begun[2] == mark[2]:
            if _is_armoured_key(mark[2], text[begun.end() : mark.start()]):
                found.append((begun.start(), mark.end()))
            begun = None
    return found


def find_secrets(text: str) -> list[dict]:
    """Spans in code points, ordered by start, then by kind as listed in ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    plain = [m.span() for m in HEX.finditer(text)]
    found += [("hex", *span) for span in plain]
    for start, end in {*plain, *(m.span() for m in HEX_EITHER.finditer(text))}:
        if text.startswith("30", start) and is_private_key(bytes.fromhex(text[start : end - (end - start) % 2])):
            found.append(("der", start, end))
    armoured = _armoured_keys(text) if "-----BEGIN " in text else []
    found += [("pem", *span) for span in armoured]
    if "." in text:
        found += [("token", *m.span()) for m in TOKEN.finditer(text) if is_token_header(m[1])]
    at = 0
    while m := KEY_START.search(text, at):
        at = m.start() + 1
        while armoured and armoured[0][1] <= m.start():
            armoured = armoured[1:]
        if armoured and armoured[0][0] < m.start():
            at = armoured[0][1]
        elif key := _key_at(text, m.start()):
            found.append((key[0], m.start(), key[1]))
            at = key[1]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def _secrets(texts: pa.Array) -> pa.Array:
    return pa.array((find_secrets(t.as_py() or "") for t in texts), type=_SPANS)


def secret_spans(docs: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each text as an array of (kind, start, end).

    NULL and empty texts have none. Repeated rows each get their own result; other columns pass
    through, except that one named ``output`` is replaced. Texts never leave the task that read
    them, so nothing is shuffled.
    """
    return docs.withColumn(output, F.arrow_udf(_secrets, SPANS)(F.col(text)))
