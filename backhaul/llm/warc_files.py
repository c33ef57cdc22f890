"""WARC record serialization, URL canonicalization and executor-side file I/O.

Records follow WARC 1.1 (ISO 28500), each compressed as a separate gzip member to allow random access. Tasks access
the archive directory through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Mapping
from functools import lru_cache
from urllib.parse import quote

from pyarrow import fs

_GZIP, _GZIP_LEVEL = 31, 4
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_MAX_KEY_LENGTH = 400
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(\d*))?(/[^?]*)?(?:\?(.*))?"
)


def target_uri(url: str | None) -> str:
    """Return a header-safe URL by percent-encoding everything except visible ASCII."""
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)


def url_key(url: str | None) -> str:
    """Build a SURT-style key that sorts by site: ``https://www.Example.org/a?y&x#top`` gives ``org,example)/a?x&y``.

    The scheme, credentials, leading www, default ports and fragment are dropped. Keys over the length limit are
    truncated and suffixed with a digest of the full key.
    """
    key = target_uri(url).lower().partition("#")[0] or _PLACEHOLDER_URL
    if url_match := _URL_PATTERN.fullmatch(key):
        host, port, path, query = url_match.groups("")
        site = ",".join(reversed(host.split("."))) + (
            "" if port in ("", "80", "443") else f":{port}"
        )
        key = f"{site}){path or '/'}" + (
            f"?{'&'.join(sorted(query.split('&')))}" if query else ""
        )
    return (
        key
        if len(key) <= _MAX_KEY_LENGTH
        else key[:_MAX_KEY_LENGTH] + hashlib.sha256(key.encode()).hexdigest()
    )


def record_id(page_id: int | None, url: str | None, payload_digest: str) -> str:
    """Return a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri(url)} {payload_digest}').urn}>"


def digest_label(payload: bytes) -> str:
    """The value of ``WARC-Payload-Digest``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def format_record(fields: Mapping[str, object], payload: bytes) -> bytes:
    """Serialize a WARC record, omitting fields that are None. Revisit records have HTTP headers but no payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = (
        http_header
        + _BLANK_LINE
        + (b"" if fields["WARC-Type"] == "revisit" else payload)
    )
    all_fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into header fields and payload. Raise ``ValueError`` on a length or digest mismatch."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    payload = rest[:length].partition(_BLANK_LINE)[2]
    is_digest_valid = (
        fields["WARC-Type"] == "revisit"
        or digest_label(payload) == fields["WARC-Payload-Digest"]
    )
    if not (
        version.startswith("WARC/") and rest[length:] == _BLANK_LINE and is_digest_valid
    ):
        raise ValueError(f"The record {fields.get('WARC-Record-ID')} is damaged.")
    return fields, payload


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)


class MemberWriter:
    """Appends gzip members to a hidden temporary file, then moves it to a content-addressed name when complete.

    This way readers never see a partial file, and a retried task can't change data that an index already references.
    """

    def __init__(self, archive_dir: str):
        self._files, self._folder = _resolve_filesystem(archive_dir)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._content = hashlib.sha256()
        self.size = 0
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Write one gzip member and return its offset and length."""
        member = zlib.compress(content, _GZIP_LEVEL, _GZIP)
        self._stream.write(member)
        self._content.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, prefix: str, suffix: str) -> str:
        """Close and rename the temporary file, and return its final name."""
        self._stream.close()
        filename = f"{prefix}-{self._content.hexdigest()[:16]}{suffix}"
        self._files.move(self._draft, f"{self._folder}/{filename}")
        return filename


class MemberReader:
    """Reads individual gzip members by byte range, with small LRU caches for open files and members."""

    def __init__(self, archive_dir: str):
        filesystem, path = _resolve_filesystem(archive_dir)
        self._open = lru_cache(4)(
            lambda filename: filesystem.open_input_file(f"{path}/{filename}")
        )
        self.read = lru_cache(2)(self._read)

    def _read(self, filename: str, offset: int, length: int) -> bytes:
        return zlib.decompress(self._open(filename).read_at(length, offset), _GZIP)
