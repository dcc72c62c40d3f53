"""Find secrets in texts and confirm encoded ones by their structure.

Three patterns give plain findings: assignments to credential names, cloud access keys and long hexadecimal
runs. Long base64 and hexadecimal runs are also decoded, and are reported as keys or tokens only when what comes
out parses: nested lengths of an ASN.1 key that add up, the fields of an SSH key, or a signed token with a header
that names its algorithm. A key may begin on any line of a base64 run and ends where its own lengths say, so text or
another key on the next line does not hide it.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.tables import read_table

KINDS = ("assign", "access", "hex", "signed_token", "asn1_key", "ssh_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Runs are maximal, so asking for 24 characters equals dropping shorter runs.
HEX = re.compile(r"[0-9a-f]{24,}")
# Encoded keys may be written in either case.
HEX_KEY = re.compile(r"[0-9A-Fa-f]{24,}")
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
# Base64 over several lines, as in key files, counts as one run. Quoted text has its line breaks written out as \n.
LINE_BREAK = re.compile(r"\r?\n|(?:\\+r)?\\+n")
BASE64 = re.compile(rf"[A-Za-z0-9+/]{{40,}}(?:(?:{LINE_BREAK.pattern})[A-Za-z0-9+/]+)*={{0,2}}")
# What the base64 of a sequence, a public SSH key and an OpenSSH private key begins with.
KEY_STARTS = ("M", "AAAA", "b3BlbnNzaC1rZXktdjEA")
MIN_VALUE, MIN_ACCESS, MIN_ENCODED = 6, 20, 39
SSH_MAGIC = b"openssh-key-v1\0"
SSH_TYPES = (b"ssh-", b"ecdsa-", b"sk-")

SCHEMA = "doc_id long, kinds array<string>, starts array<long>, ends array<long>"


def _tlv(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the ASN.1 element at ``at``, if it ends by ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end:
            return None
        size, at = int.from_bytes(data[at:at + width]), at + width
    return (tag, at, at + size) if at + size <= end else None


def is_asn1_key(data: bytes) -> bool:
    """A sequence whose elements fill it exactly and that starts like a private or public key.

    Private keys start with a small version number; public ones with a sequence that names the algorithm.
    """
    outer = _tlv(data, 0, len(data))
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return False
    parts, at = [], outer[1]
    while at < outer[2]:
        part = _tlv(data, at, outer[2])
        if part is None:
            return False
        parts.append(part)
        at = part[2]
    if len(parts) < 2:
        return False
    tag, start, end = parts[0]
    if tag == 0x02:
        return end - start == 1 and data[start] <= 3 and parts[1][0] in (0x02, 0x04, 0x30)
    name = _tlv(data, start, end)
    return tag == 0x30 and parts[1][0] == 0x03 and name is not None and name[0] == 0x06


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key, or a public key whose length-prefixed fields fill it exactly."""
    if data.startswith(SSH_MAGIC):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4])
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith(SSH_TYPES)


def is_signed_token(text: str) -> bool:
    """Three base64url parts of which the first is a JSON object that names a signing algorithm."""
    head = text.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def key_kind(data: bytes) -> str | None:
    """The kind of key that ``data`` is, if any."""
    return "asn1_key" if is_asn1_key(data) else "ssh_key" if is_ssh_key(data) else None


def _decoded(run: str) -> bytes:
    """The bytes of unpadded base64; a last character that is too few for a byte is left out."""
    run = run[:-1] if len(run) % 4 == 1 else run
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _piece(run: str, first: int, at: int, size: int) -> bytes:
    """``size`` bytes from byte ``at`` on of the base64 that starts at ``first``; only that part is decoded."""
    skip = at // 3
    return _decoded(run[first + 4 * skip:first + (at + size + 2) // 3 * 4])[at - 3 * skip:][:size]


def _key_sizes(run: str, first: int) -> list[int]:
    """How many bytes a key at place ``first`` of a base64 run may have by its own lengths, the likeliest first."""
    head = _piece(run, first, 0, 18)
    if head[0] == 0x30:
        outer = _tlv(head, 0, 1 << 40)
        return [outer[2]] if outer else []
    private = head.startswith(SSH_MAGIC)
    if not private and not head[4:].startswith(SSH_TYPES):
        return []
    total, ends = (len(run) - first) * 3 // 4, []
    at, fields = (len(SSH_MAGIC), 3) if private else (0, total)
    while fields and at + 4 <= total:
        size = int.from_bytes(_piece(run, first, at, 4))
        # The next key of a list begins with its type again.
        if at + 4 + size > total or ends and not private and _piece(run, first, at + 4, min(size, 32)).startswith(SSH_TYPES):
            break
        at, fields = at + 4 + size, fields - 1
        ends.append(at)
        if private and len(ends) == 3:
            # The number of keys, then each public key and one private part.
            fields, at = int.from_bytes(_piece(run, first, at, 4)) + 1, at + 4
    if private:
        # A private key that was cut off still counts, with all that is there.
        return [at, total] if not fields else [total]
    return ends[:0:-1]


def encoded_keys(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """The keys in a base64 run of one or more lines, as ``(start, end, kind)``."""
    if text[start - 1:start] == "\\" and text[start] in "nrt":
        start += 1
    begins, ends = [start], []
    for gap in LINE_BREAK.finditer(text, start, end):
        ends.append(gap.start())
        begins.append(gap.end())
    ends.append(end)
    run = "".join(text[a:b] for a, b in zip(begins, ends)).rstrip("=")
    firsts = [0, *accumulate(b - a for a, b in zip(begins, ends))]
    firsts[-1] = len(run)
    line_ends = dict(zip(firsts[1:], ends))
    done = 0
    for begin, first in zip(begins, firsts):
        if first < done or not run.startswith(KEY_STARTS, first) or len(run) - first < MIN_ENCODED:
            continue
        for size in _key_sizes(run, first):
            last = first + -(-size * 4 // 3)
            if last in line_ends and (kind := key_kind(_decoded(run[first:last]))):
                yield begin, line_ends[last], kind
                done = last
                break


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """All findings as ``(start, end, kind)`` in code points, end exclusive, by start and then kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    plain = [m.span() for m in HEX.finditer(text)]
    found += [(*span, "hex") for span in plain]
    for start, end in {*plain, *(m.span() for m in HEX_KEY.finditer(text))}:
        if kind := key_kind(bytes.fromhex(text[start:end - (end - start) % 2])):
            found.append((start, end, kind))
    if "eyJ" in text:
        found += [(*m.span(), "signed_token") for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    for m in BASE64.finditer(text):
        found += encoded_keys(text, *m.span())
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and its findings as parallel arrays ``kinds, starts, ends``.

    Null and empty texts have no findings. Every document is scanned whole and by itself, so repeated rows and
    ties need no rule; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t) if t else [] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([[f[2] for f in row] for row in found], pa.list_(pa.string())),
                pa.array([[f[0] for f in row] for row in found], pa.list_(pa.int64())),
                pa.array([[f[1] for f in row] for row in found], pa.list_(pa.int64())),
            ], names=["doc_id", "kinds", "starts", "ends"])

    return docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).mapInArrow(scan, SCHEMA)


def scan_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The secrets of every document: counts per plain kind and all spans."""
    found = scan_secrets(read_table(spark, table_dir, "documents"))
    all_spans = F.arrays_zip("kinds", "starts", "ends")
    plain = F.filter(all_spans, lambda s: s["kinds"].isin(*KINDS[:3]))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(plain), 256).alias("base_sha256"),
                        joined(all_spans).alias("spans"))
