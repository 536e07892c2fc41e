"""Web archives of individually compressed records that share a Zstandard dictionary.

Web pages repeat each other's markup, so a dictionary trained on them makes small records
much smaller while each can still be read alone.  Every archive starts with the dictionary
in a skippable frame, as the Zstandard convention for WARC files has it.  Payloads that
occur again are stored once and referred to by revisit records.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base 32."""
    return b32encode(sha1(payload).digest()).decode()


def record(page: str | None, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One WARC record: a revisit if ``original`` names the page that holds the payload."""
    name = lambda x: f"<{uuid5(NAMESPACE_URL, f'page:{x}').urn}>"
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": name(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page}",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Payload-Length": len(payload),
    }
    if page is not None:
        fields["Page-Id"] = page
    if original is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": name(original), "Page-Refers-To": original}
    block = HTTP_HEAD + (payload if original is None else b"")
    fields["Content-Length"] = len(block)
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def train(samples: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; plain sample text if there is too little to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    dictionary_size: int = 1 << 16,
    sample_bytes: int = 8 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one record per row into archives under ``folder``; return ``path, records`` of each.

    Of rows with equal payloads the one with the largest ``page_id`` is stored and the others
    refer to it.  Payloads are text; null counts as empty.  Rows repeated with the same id
    are all stored.  The dictionary is trained on a random sample of records of about
    ``sample_bytes``.

    Each task writes an archive of its own name, and only those returned are complete: a task
    that fails or runs twice leaves a file that no row names.  Every executor must be able to
    write to ``folder``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(page_id).alias("page"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("digest")
    )
    # Only payloads that occur again are looked up; their counts are summed before moving.
    again = rows.groupBy("digest").agg(F.max("page").alias("holder"), F.count("*").alias("n")).where("n > 1")
    original = F.when(~F.col("page").eqNullSafe(F.col("holder")), F.col("holder"))
    joined = rows.join(again, "digest", "left").select(
        F.col("page").cast("string"), "url", "payload", original.cast("string").alias("original")
    )

    def records(batch: pa.RecordBatch) -> Iterator[bytes]:
        for page, target, content, first in zip(*(batch.column(i) for i in range(4))):
            yield record(page.as_py(), target.as_py(), content.as_py(), first.as_py(), date)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [r for batch in batches for r in records(batch)]
        yield pa.RecordBatch.from_pydict({"dictionary": pa.array([train(samples, dictionary_size)], pa.binary())})

    total = rows.agg(F.sum(F.octet_length("payload") + 600)).first()[0] or 1
    sample = rows.sample(min(1.0, sample_bytes / total), seed=5)
    sample = sample.select(F.col("page").cast("string"), "url", "payload", F.lit(None).cast("string").alias("original"))
    learned = sample.repartition(1).mapInArrow(learn, "dictionary binary").collect()
    dictionary = bytes(learned[0][0]) if learned else b""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press, count = zstandard.ZstdCompressor(level=level, dict_data=shared), 0
        with store.open_output_stream(path, compression=None) as out:
            if dictionary:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            while batch is not None:
                for one in records(batch):
                    out.write(press.compress(one))
                    count += 1
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    return joined.mapInArrow(write, "path string, records long").checkpoint()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record of an opened archive, one at a time."""
    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", start)[1]))
    else:
        stream.seek(0)
    plain = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True)
    buffer = b""

    def take(size: int) -> bytes:
        nonlocal buffer
        while len(buffer) < size and (more := plain.read(max(1 << 16, size - len(buffer)))):
            buffer += more
        if len(buffer) < size:
            raise ValueError("the archive ends within a record")
        taken, buffer = buffer[:size], buffer[size:]
        return taken

    while buffer or (buffer := plain.read(1 << 16)):
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not (more := plain.read(1 << 16)):
                raise ValueError("the archive ends within a record")
            buffer += more
        head = take(end + 4).decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in head if line)
        block = take(int(fields["Content-Length"]) + 4)[:-4]
        yield fields, block.partition(b"\r\n\r\n")[2]


def read_archives(archives: DataFrame, root: str, payloads: bool = True) -> DataFrame:
    """The records of the archives named in column ``path``, on the file system of ``root``.

    Returns ``page_id`` and ``refers_to`` (strings), ``url, record_type, payload_bytes,
    payload_digest`` and, if asked for, ``payload`` (binary; null for revisits).  The digest of
    a stored payload is computed anew; one that differs from its record's raises an error.
    """
    fields = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string()]

    def row(head: dict[str, str], payload: bytes) -> tuple:
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        stored = head["WARC-Type"] == "response"
        if stored and payload_digest(payload) != digest:
            raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
        size = len(payload) if stored else int(head["Payload-Length"])
        known = (head.get("Page-Id"), head["WARC-Target-URI"], head["WARC-Type"], head.get("Page-Refers-To"), size, digest)
        return (*known, payload if stored else None) if payloads else known

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(root)
        names = [f.split(" ")[0] for f in fields.split(", ")] + ["payload"] * payloads
        types = kinds + [pa.binary()] * payloads

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_file(path) as stream:
                    for head, payload in read_records(stream):
                        rows.append(row(head, payload))
                        held += len(payload) * payloads + 200
                        if held > 1 << 23:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, fields + ", payload binary" * payloads)
